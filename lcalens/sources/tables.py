"""Readers of the input tables.

Each reader selects only the columns a job needs, so the Parquet scan prunes
the rest, and leaves filters to Catalyst so they reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lcalens.runtime import table_path
from lcalens.schema import EXTRA_RAW_FIELDS, TARGET_FIELDS


def read_disclosures(spark: SparkSession, base: str, extra: bool = False) -> DataFrame:
    """Raw disclosure rows: row id, file tag and the 38 fields as cell text."""
    cols = ["row_id", "source_tag"] + TARGET_FIELDS + (EXTRA_RAW_FIELDS if extra else [])
    return spark.read.parquet(table_path(base, "lca_disclosures")).select(*cols)


def read_sources(spark: SparkSession, base: str) -> DataFrame:
    """The load list: one row per quarterly file with its load order."""
    return spark.read.parquet(table_path(base, "disclosure_sources")).select(
        "source_tag", "load_order", "file_name", "fiscal_year", "fiscal_quarter", "released_at"
    )


def read_sheet_headers(spark: SparkSession, base: str) -> DataFrame:
    """Header cells of every quarterly file."""
    return spark.read.parquet(table_path(base, "sheet_headers")).select(
        F.col("source_tag"), F.col("col_pos").cast("int"), F.col("header_text")
    )


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    """Saved report requests."""
    return spark.read.parquet(table_path(base, "report_requests")).select(
        "request_id", "submitted_at", "year_mode", "year", "worksite_state",
        "employer_query", "job_query", "job_picks", "soc_prefix", "soc_picks",
    )
