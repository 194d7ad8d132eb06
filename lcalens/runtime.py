"""Session-level helpers: shared scratch folders and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the SparkContext if set, else from ``spark.checkpoint.dir``,
    else a folder inside the session's warehouse, which all executors share
    as well. Never a machine-local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lcalens-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared checkpoint folder and read back.

    Later jobs read only the columns and rows they need, and Spark plans their
    joins by the real size of the files instead of an estimate.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(base: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{base.rstrip('/')}/{name}.parquet"
