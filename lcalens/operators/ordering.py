"""Gap-free positions in a global sort order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lcalens.runtime import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Append a 1-based ``name`` column that numbers rows in ``order``.

    The sort is range-partitioned across tasks. The sorted rows are
    checkpointed to the shared checkpoint folder with their partition id and
    in-partition index, so the per-partition counts and the final numbering
    read the same materialized order and survive the loss of an executor.
    Partition offsets are a running sum over one row per partition, a table
    whose size is bounded by the partition count, which is then broadcast.
    The order must be total (ties would number arbitrarily).
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long"))
        .drop("_part", "_idx", "_offset")
    )
