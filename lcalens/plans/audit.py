"""Checks of the quarterly files before they are merged.

Per-file counts are aggregated on the file tag with map-side combine, so a
file holding a large share of all rows is pre-aggregated in every task
before any shuffle. Unparseable cells are kept in a quarantine table so the
ingest can null them and still report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lcalens.functions.parsing import is_unparseable, null_tokens_to_null
from lcalens.operators.conform import conform_rows, typed_field
from lcalens.operators.dedup import version_summary
from lcalens.runtime import scratch_dir, stored
from lcalens.schema import DATE_FIELDS, EXTRA_RAW_FIELDS, NUMBER_FIELDS, TARGET_FIELDS
from lcalens.sources.headers import header_mapping, schema_drift
from lcalens.sources.tables import read_disclosures, read_sheet_headers, read_sources


def checked_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with their fields typed, and in ``bad_cells`` every date or numeric cell that doesn't parse, as written.

    A cell is unparseable when it holds text that is not a null token and
    still parses to null. ``written_case`` is the case number as written.
    """
    fields = DATE_FIELDS + NUMBER_FIELDS
    typed = raw.select("row_id", "source_tag", F.col("case_number").alias("written_case"),
                       *[F.col(f).alias(f"_raw_{f}") for f in fields], *[typed_field(f) for f in TARGET_FIELDS])
    cells = F.array(*[
        F.when(is_unparseable(f"_raw_{f}", f), F.struct(F.lit(f).alias("field"), F.col(f"_raw_{f}").alias("raw_value")))
        for f in fields
    ])
    return typed.select("row_id", "source_tag", "written_case", *TARGET_FIELDS, F.array_compact(cells).alias("bad_cells"))


def quarantined_cells(checked: DataFrame) -> DataFrame:
    """One row per unparseable cell of ``checked_rows``."""
    return checked.select("row_id", "source_tag", F.col("written_case").alias("case_number"), F.explode("bad_cells").alias("_c")).select(
        "row_id", "source_tag", "case_number", "_c.field", "_c.raw_value")


def _with_bad_flags(raw: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus, per date and numeric field, the raw text and a flag for an unparseable value.

    A cell is unparseable when it holds text that is not a null token and
    still parses to null.
    """
    fields = DATE_FIELDS + NUMBER_FIELDS
    return raw.select(*keep, *fields, *[is_unparseable(f, typed_field(f)).alias(f"_bad_{f}") for f in fields])


def quarantine_of(raw: DataFrame) -> DataFrame:
    """One row per raw date or numeric cell that holds a value but does not parse."""
    flagged = _with_bad_flags(raw, ["row_id", "source_tag", "case_number"])
    cells = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value"), F.col(f"_bad_{f}").alias("bad"))
        for f in DATE_FIELDS + NUMBER_FIELDS
    ])
    return flagged.select("row_id", "source_tag", "case_number",
                          F.explode(F.filter(cells, lambda c: c["bad"])).alias("_c")).select(
        "row_id", "source_tag", "case_number", F.col("_c.field").alias("field"), F.col("_c.raw_value").alias("raw_value")
    )


def repeated_rows_of(raw: DataFrame) -> DataFrame:
    """Per file, rows equal to an earlier row of the same file in every field (nulls equal).

    Rows are first counted per (file, 64-bit hash of all fields), which
    shuffles a hash and a count per row instead of the row's text. Only rows
    whose hash occurs more than once are candidates; they are written, so that
    Spark knows their size when it plans the join, matched back and grouped on
    their full text, so hash collisions never count as repeats.
    """
    fields = [*TARGET_FIELDS, *EXTRA_RAW_FIELDS]
    hashed = raw.select("source_tag", *fields, F.xxhash64("source_tag", *fields).alias("_h"))
    candidates = (
        hashed.groupBy("source_tag", "_h").agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") > 1).select("source_tag", "_h")
    )
    matched = hashed.join(stored(candidates, "repeated-hashes"), ["source_tag", "_h"])
    return (
        matched.groupBy("source_tag", "_h", *fields).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("source_tag").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    )


def file_counts_of(raw: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Per file present in ``raw``: rows, null and distinct keys, repeated rows, unparseable values.

    ``repeated_rows`` counts rows equal to an earlier row of the same file in
    every field (nulls equal). Cells are not parsed again if ``checked`` holds
    the stored ``checked_rows`` of ``raw``.
    """
    key = null_tokens_to_null("case_number")
    if checked is None:
        flagged = _with_bad_flags(raw, ["source_tag", "case_number"])
        any_bad_date = F.greatest(*[F.col(f"_bad_{f}").cast("int") for f in DATE_FIELDS]) == 1
        bad_wage = F.col("_bad_wage_rate_of_pay_from")
    else:
        flagged, bad = checked, F.col("bad_cells.field")
        any_bad_date = F.arrays_overlap(bad, F.array(*map(F.lit, DATE_FIELDS)))
        bad_wage = F.array_contains(bad, "wage_rate_of_pay_from")
    per_file = flagged.groupBy("source_tag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(key.isNull(), F.lit(1))).alias("null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count(F.when(any_bad_date, F.lit(1))).alias("bad_dates"),
        F.count(F.when(bad_wage, F.lit(1))).alias("bad_wages"),
    )
    repeats = repeated_rows_of(raw)
    return per_file.join(repeats, "source_tag", "left")


def load_audit_of(raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Per file of the load list: the counts of ``file_counts_of`` and ``won``.

    ``won`` counts the file's rows that represent their case after
    deduplication over all files; files without rows get zeros.
    """
    won = (
        version_summary(conform_rows(raw.select("row_id", "source_tag", *TARGET_FIELDS), sources))
        .groupBy("source_tag").agg(F.count(F.lit(1)).alias("won"))
    )
    files = sources.select("source_tag", F.col("load_order").cast("int").alias("load_order"))
    counts = ["rows", "null_keys", "distinct_keys", "repeated_rows", "bad_dates", "bad_wages", "won"]
    out = files.join(file_counts_of(raw), "source_tag", "left").join(won, "source_tag", "left")
    return out.select(
        "source_tag", "load_order", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


# ---- Jobs over a folder of input tables ---------------------------------------

def source_header_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell normalized and mapped to its target field."""
    return header_mapping(read_sheet_headers(spark, tables_dir))


def source_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, missing target fields and extra headers."""
    return schema_drift(header_mapping(read_sheet_headers(spark, tables_dir)), read_sources(spark, tables_dir))


def source_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file validation counts of the raw rows."""
    return load_audit_of(read_disclosures(spark, tables_dir, extra=True), read_sources(spark, tables_dir))


def bad_value_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unparseable date and numeric cells as a table and return it."""
    path = f"{(out_dir or scratch_dir(spark, 'quarantine')).rstrip('/')}/bad_value_quarantine"
    quarantine_of(read_disclosures(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
