"""The stored clean table: a Parquet copy partitioned by fiscal year and a CSV copy.

Readers restore the declared column order and types, so a table read back
from either copy equals the table that was written. Paths may be any Hadoop
file-system URI.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lcalens.schema import CLEAN_SCHEMA

# Text layout of timestamps in the CSV copy.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# CSV options that keep quotes, commas, line breaks and outer spaces intact.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_clean_parquet(df: DataFrame, path: str) -> None:
    """Overwrite the Snappy Parquet copy, partitioned by ``fiscal_year``.

    Undated filings land in the null partition. Rows are not repartitioned by
    year first, which would send a whole year to one task.
    """
    (df.write.mode("overwrite").option("compression", "snappy")
       .partitionBy("fiscal_year").parquet(path))


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV copy, with a header in every part file."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def conform_to_schema(df: DataFrame, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Select the declared columns by name, in order, at their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_clean_parquet(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read the Parquet copy; the partition column moves back to its declared place."""
    # A table without rows has no files that could tell the schema.
    return conform_to_schema(spark.read.schema(schema).parquet(path), schema)


def read_clean_csv(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read the CSV copy by header name and parse each column to its declared type.

    Values are read as text first: a schema given to the CSV reader would bind
    columns by position, not by header name.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(CSV_TIMESTAMP_FORMAT))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def load_filings(spark: SparkSession, parquet_path: str, csv_path: str,
                 schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read the clean table from Parquet when that copy exists, else from CSV."""
    try:
        return read_clean_parquet(spark, parquet_path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    return read_clean_csv(spark, csv_path, schema)
