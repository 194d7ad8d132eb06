"""Intermediate tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lcalens.runtime import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the cluster's shared checkpoint folder and read back.

    Later jobs read the files, so a lost executor costs no recomputation of ``df``.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
