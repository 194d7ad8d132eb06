"""Header cells of the quarterly files and how they map to the target fields."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lcalens.functions.patterns import strip_text
from lcalens.schema import TARGET_FIELDS


def normalize_header(c) -> F.Column:
    """Header text stripped of outer whitespace and upper-cased; inner spaces and underscores stay."""
    return F.upper(strip_text(c))


def _target_lookup() -> F.Column:
    # Upper-case header text -> lower-case target field, evaluated as a literal map.
    return F.create_map(*chain.from_iterable((F.lit(f.upper()), F.lit(f)) for f in TARGET_FIELDS))


def header_mapping(headers: DataFrame) -> DataFrame:
    """One row per header cell: its normalized text, the target it maps to, and flags.

    ``colliding`` marks a header whose normalized text another header of the
    same file shares; ``extra`` marks a header that maps to no target.
    """
    normalized = headers.select(
        "source_tag", "col_pos", "header_text", normalize_header("header_text").alias("normalized")
    )
    same = Window.partitionBy("source_tag", "normalized")
    return normalized.select(
        "source_tag", "col_pos", "header_text", "normalized",
        F.element_at(_target_lookup(), F.col("normalized")).alias("target"),
        (F.count(F.lit(1)).over(same) > 1).alias("colliding"),
    ).withColumn("extra", F.col("target").isNull())


def schema_drift(mapping: DataFrame, sources: DataFrame) -> DataFrame:
    """Per file of the load list, target fields its header lacks and headers that map to nothing."""
    files = sources.select("source_tag", F.col("load_order").cast("int").alias("load_order"))
    expected = files.select(
        "source_tag", "load_order", F.explode(F.array(*[F.lit(f) for f in TARGET_FIELDS])).alias("field")
    )
    present = mapping.where(F.col("target").isNotNull()).select("source_tag", F.col("target").alias("field")).distinct()
    missing = expected.join(present, ["source_tag", "field"], "left_anti").withColumn("status", F.lit("missing"))
    extras = (
        mapping.where(F.col("extra")).select("source_tag", F.col("normalized").alias("field")).distinct()
        .join(files, "source_tag").withColumn("status", F.lit("extra"))
    )
    cols = ["source_tag", "load_order", "field", "status"]
    return missing.select(*cols).unionByName(extras.select(*cols))
