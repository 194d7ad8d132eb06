"""Batch ingest of quarterly disclosure files into the clean filing table.

Pipeline: read raw rows, attach each file's load order, conform the 38 fields
to their types, keep the winning version of each case, derive the helper
columns and store the result as Parquet (partitioned by fiscal year) and CSV.
The functions taking ``(spark, tables_dir)`` read the input tables from a
folder of Parquet tables and return a DataFrame; the others are the
DataFrame-level building blocks they compose.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lcalens.functions import calendar as cal
from lcalens.functions.text import location_label
from lcalens.functions.wages import annualize_wage
from lcalens.operators.conform import (
    conform_for_ranking, conform_rest, conform_rows, parsed_dates, parsed_numbers, type_ranking_fields,
)
from lcalens.operators.dedup import (
    latest_stored_versions, latest_versions, recency, release_changes, revision_history, superseded, version_summary,
)
from lcalens.operators.enrich import enrich, ensure_derived, to_clean
from lcalens.operators.ordering import number_rows
from lcalens.plans.audit import quarantine_of
from lcalens.runtime import checkpoint_root, scratch_dir, stored, table_path
from lcalens.schema import ENRICHED_SCHEMA, EXTRA_RAW_FIELDS, TARGET_FIELDS
from lcalens.sources.clean_store import (
    load_filings, read_clean_parquet, write_clean_csv, write_clean_parquet,
)
from lcalens.sources.files import exists, move, state_of
from lcalens.sources.tables import read_disclosures, read_sources
from lcalens.sources.workbooks import decode_workbooks

log = logging.getLogger(__name__)


# ---- DataFrame building blocks ------------------------------------------------

def typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw rows conformed to the typed schema, with file tag and load order."""
    return conform_rows(read_disclosures(spark, tables_dir), read_sources(spark, tables_dir))


def clean_filings_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 45-column clean table (one row per case), computed without writing it.

    Only the ranking fields are parsed before the deduplication shuffle; the
    other fields are parsed on the winning rows after it.
    """
    ranked = conform_for_ranking(read_disclosures(spark, tables_dir), read_sources(spark, tables_dir))
    return to_clean(conform_rest(latest_stored_versions(ranked)))


def clean_workbook_filings(workbooks: DataFrame) -> DataFrame:
    """The clean table from workbooks: ``workbook_id``, ``source_tag`` and ``content``.

    Of versions that are equally recent, that of the higher ``workbook_id``
    wins, then the one further down its sheet. Workbooks are dealt over the
    tasks first, as few fit into one.
    """
    files = workbooks.select(F.col("workbook_id").alias("load_order"), "source_tag", "content").repartition("load_order")
    rows = decode_workbooks(files, TARGET_FIELDS).withColumnRenamed("sheet_row", "row_id")
    return to_clean(conform_rest(latest_versions(type_ranking_fields(rows))))


def _report_table_path(spark: SparkSession, tables_dir: str) -> str:
    state = state_of(spark, table_path(tables_dir, "lca_disclosures"), table_path(tables_dir, "disclosure_sources"))
    return f"{checkpoint_root(spark).rstrip('/')}/filings-{state}"


def report_table(spark: SparkSession, tables_dir: str) -> str:
    """Location of the stored table that reports read: cleaned on the first call, then reused.

    It holds the clean filings with normalized names and annual wage, in one
    folder per fiscal year, and lies in the session's shared checkpoint folder
    under a name that stands for the state of the input files. So changed
    inputs are cleaned anew, and a run that ends early leaves nothing in its place.
    """
    path = _report_table_path(spark, tables_dir)
    if not exists(spark, path):
        finished = scratch_dir(spark, "filings")
        write_clean_parquet(enrich(clean_filings_frame(spark, tables_dir)), finished)
        move(spark, finished, path)
    return path


def enriched_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean table with normalized names and annual wage, the input of every report."""
    return read_clean_parquet(spark, report_table(spark, tables_dir), ENRICHED_SCHEMA)


def enriched_columns_of(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Some ``columns`` of ``enriched_filings``, for a report that reads few of them.

    They come from the stored table if there is one. Otherwise only what they
    need is read, moved and stored, not whole filings.
    """
    if exists(spark, _report_table_path(spark, tables_dir)):
        return enriched_filings(spark, tables_dir).select(*columns)
    return stored(enrich(clean_filings_frame(spark, tables_dir)).select(*columns), "filing-columns")


def open_filings(spark: SparkSession, path: str) -> DataFrame:
    """A stored clean table of any age, ready for reports: whatever helper columns it lacks are derived.

    Columns whose source is absent too stay absent; the request jobs do without them.
    """
    return ensure_derived(spark.read.parquet(path))


@dataclass(frozen=True)
class EtlResult:
    parquet_path: str
    csv_path: str
    rows: int


def run_etl(spark: SparkSession, tables_dir: str, out_dir: str) -> EtlResult:
    """Run the whole ingest over the files of the load list and store the result twice.

    Cells that hold a value but can't be parsed are null in the clean table
    and stand, as written, in the table ``bad_value_quarantine`` beside it.
    """
    result = store_clean(clean_filings_frame(spark, tables_dir), out_dir)
    quarantine_of(read_disclosures(spark, tables_dir)).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/bad_value_quarantine")
    return result


def store_clean(clean: DataFrame, out_dir: str) -> EtlResult:
    """Overwrite both copies of the clean table, and report its row count in the log and a table beside them.

    The Parquet copy is written first, partitioned by fiscal year, while an
    observation counts the rows after deduplication; the CSV copy is then
    written from the stored Parquet so the deduplication runs once.
    """
    out = out_dir.rstrip("/")
    parquet_path, csv_path = f"{out}/lca_merged_clean.parquet", f"{out}/lca_merged_clean.csv"
    obs = Observation("clean_rows")
    write_clean_parquet(clean.observe(obs, F.count(F.lit(1)).alias("rows")), parquet_path)
    rows = int(obs.get["rows"])
    log.info("%d filings after deduplication in %s", rows, out)
    spark = clean.sparkSession
    spark.range(1).select(F.lit(rows).cast("long").alias("rows")).write.mode("overwrite").json(f"{out}/row_count")
    write_clean_csv(read_clean_parquet(spark, parquet_path), csv_path)
    return EtlResult(parquet_path, csv_path, rows)


# ---- Jobs over a folder of input tables ---------------------------------------

def tagged_source_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's rows conformed to the 38 typed fields and stacked, duplicates kept."""
    return typed_rows(spark, tables_dir)


def filing_dates_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five date fields of every raw row parsed into timestamps."""
    return parsed_dates(read_disclosures(spark, tables_dir))


def filing_numbers_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven numeric fields of every raw row parsed into doubles."""
    return parsed_numbers(read_disclosures(spark, tables_dir))


def latest_version_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner row id and file per case number, with the number of raw versions."""
    return version_summary(typed_rows(spark, tables_dir))


def latest_version_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``latest_version_per_case``, but dated versions win and keyless rows are dropped."""
    return version_summary(typed_rows(spark, tables_dir), strict=True)


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row that lost to another version of its case, with its replacement."""
    return superseded(typed_rows(spark, tables_dir))


def case_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions, files and status changes of every case filed more than once."""
    return revision_history(typed_rows(spark, tables_dir))


def release_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quarterly file of the load list changed in the clean table: cases added or revised, and in which fields."""
    sources = read_sources(spark, tables_dir)
    listed = read_disclosures(spark, tables_dir).join(sources, "source_tag", "left_semi")
    return release_changes(conform_rows(listed, sources), [f for f in TARGET_FIELDS if f != "case_number"])


def lca_clean_filings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the batch ingest, store both copies, and return the stored clean table.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    result = run_etl(spark, tables_dir, out_dir or scratch_dir(spark, "clean"))
    return read_clean_parquet(spark, result.parquet_path)


def workbook_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingest over a table of published workbooks, store both copies, and return the stored clean table."""
    workbooks = spark.read.parquet(table_path(tables_dir, "workbook_files"))
    result = store_clean(clean_workbook_filings(workbooks), out_dir or scratch_dir(spark, "workbook-ingest"))
    return read_clean_parquet(spark, result.parquet_path)


def workbook_sheet_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sheet of every published workbook as text rows: file name, sheet row and the filing fields."""
    files = spark.read.parquet(table_path(tables_dir, "workbook_files")).select("file_name", "content")
    return decode_workbooks(files.repartition("file_name"), [*TARGET_FIELDS, *EXTRA_RAW_FIELDS])


def filing_calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary date, calendar and fiscal years, month key, fiscal quarter and labels."""
    c = enriched_filings(spark, tables_dir)
    return c.select(
        "case_number", "primary_date", "received_year", "received_month", "fiscal_year",
        cal.fiscal_quarter("primary_date").alias("fiscal_quarter"),
        cal.fiscal_label("fiscal_year").alias("fy_label"),
        cal.date_label("primary_date").alias("primary_date_str"),
    )


def location_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksite and employer location labels, 'city, state'."""
    c = enriched_filings(spark, tables_dir)
    return c.select(
        "case_number",
        location_label("worksite_city", "worksite_state").alias("worksite_location"),
        location_label("employer_city", "employer_state").alias("employer_location"),
    )


def normalized_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized employer name, job title and occupation title."""
    c = enriched_filings(spark, tables_dir)
    return c.select(
        "case_number", "employer_name_norm", "job_title_norm", "soc_title_norm",
    )


def annual_wage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual wage from the pay unit, by the standard rules and with the bi-weekly correction."""
    c = enriched_filings(spark, tables_dir)
    return c.select(
        "case_number", "wage_annual_from",
        annualize_wage("wage_rate_of_pay_from", "wage_unit_of_pay", fix_biweekly=True).alias("wage_annual_fixed"),
    )


def stored_order(clean: DataFrame) -> DataFrame:
    """``case_number``, ``recency`` and 1-based ``position`` in stored order.

    Stored order is oldest recency first, undated last, then case number
    ascending with null last.
    """
    keyed = clean.select("case_number", recency().cast("timestamp_ntz").alias("recency"))
    return number_rows(
        keyed, [F.col("recency").asc_nulls_last(), F.col("case_number").asc_nulls_last()]
    )


def stored_row_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every clean filing in the order that previews and exports inherit."""
    return stored_order(enriched_filings(spark, tables_dir))


def clean_filings_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the clean table twice, then load it back preferring Parquet over CSV."""
    result = run_etl(spark, tables_dir, out_dir or scratch_dir(spark, "reload"))
    return load_filings(spark, result.parquet_path, result.csv_path)
