"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(df: DataFrame, group: str, order: list[Column | str], bin_col: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` that come before a row in ``order``.

    ``bin_col`` cuts each group into consecutive ranges of ``order``. Ranges
    are summed first, and only rows of one range are sorted together, so a
    group of any size is spread over many tasks. The rows themselves are
    exchanged once. ``group`` and ``bin_col`` must not be null.
    """
    sums = df.groupBy(group, bin_col).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, bin_col, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, bin_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, [group, bin_col])
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_offset")
    )
