"""Exact medians of groups of any size.

Spark's ``median`` keeps every distinct value of a group in memory on one task.
Here the values of a group are counted in narrow ranges first, which takes a
few thousand counts however many values there are. The running total of these
counts tells which range holds the middle; only the values in that range are
then put in order. The result uses the same interpolation as ``median``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per unit of the logarithm: each spans about 0.2% of its values.
RANGES_PER_E = 512


def value_range(value: Column) -> Column:
    """Number of the range that holds a value; it never falls as values grow. Null for null."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES_PER_E)


def join_groups(left: DataFrame, right: DataFrame, group_cols: list[str], how: str = "inner") -> DataFrame:
    """Join on the group columns, in which nulls count as equal; ``right`` adds its other columns."""
    renamed = right.withColumnsRenamed({c: f"_r_{c}" for c in group_cols})
    same = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in group_cols])
    return left.join(renamed, same, how).drop(*[f"_r_{c}" for c in group_cols])


def join_counts(counts: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """``join_groups`` of value counts with facts about their ranges, in which only the ranges are held in memory.

    Counts may have many more rows than the files they come from suggest, so
    Spark must not choose to send them to every task.
    """
    return join_groups(counts, ranges.hint("shuffle_hash"), keys)


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows per (group, value) as ``n``, nulls included, combined before they are exchanged."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n"))


def grouped_medians(df: DataFrame, group_cols: list[str], value_col: str, median_name: str = "median",
                    counted: dict[str, Column] | None = None) -> DataFrame:
    """``medians_of_counts`` of a table that is not counted yet; it is read once or twice."""
    return medians_of_counts(value_counts(df, group_cols, value_col), group_cols, value_col, median_name, counted)


def medians_of_counts(counts: DataFrame, group_cols: list[str], value_col: str, median_name: str = "median",
                      counted: dict[str, Column] | None = None) -> DataFrame:
    """Per group: ``rows``, ``values`` (non-null count) and the exact median of ``value_col``.

    ``counts`` has one row per group and value with its number of rows ``n``.
    The median of a group without values is null. ``counted`` may name further
    counts: each is the number of the group's rows whose value meets a condition.
    """
    counted = counted or {}
    counts = counts.select(*group_cols, value_col, "n", value_range(F.col(value_col)).alias("_range"))
    ranges = counts.groupBy(*group_cols, "_range").agg(
        F.sum("n").alias("_n"), *[F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in counted.items()]
    )
    known = F.when(F.col("_range").isNotNull(), F.col("_n")).otherwise(0)
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # The two middle positions, which are one if the number of values is odd.
    placed = ranges.select(
        "*", F.coalesce(F.sum(known).over(earlier), F.lit(0)).alias("_below"), F.sum(known).over(group).alias("_values")
    ).withColumns({"_lower": F.floor((F.col("_values") - 1) / 2), "_upper": F.floor(F.col("_values") / 2)})
    summary = placed.groupBy(*group_cols).agg(
        F.sum("_n").alias("rows"), F.max("_values").alias("values"), *[F.sum(name).alias(name) for name in counted]
    )
    middle = placed.where(
        F.col("_range").isNotNull() & (F.col("_below") <= F.col("_upper")) & (F.col("_lower") < F.col("_below") + F.col("_n"))
    ).select(*group_cols, "_range", "_below", "_lower", "_upper")

    inside = Window.partitionBy(*group_cols, "_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    refined = join_counts(counts, middle, [*group_cols, "_range"]).withColumn(
        "_start", F.col("_below") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    )

    def at(position: str) -> Column:
        holds = (F.col("_start") <= F.col(position)) & (F.col(position) < F.col("_start") + F.col("n"))
        return F.max(F.when(holds, F.col(value_col)))

    medians = refined.groupBy(*group_cols).agg(((at("_lower") + at("_upper")) / 2).cast("double").alias(median_name))
    return join_groups(summary, medians, group_cols, "left").select(*group_cols, "rows", "values", median_name, *counted)


def counts_below(counts: DataFrame, group_cols: list[str], value_col: str, name: str = "below") -> DataFrame:
    """``counts`` of ``value_counts`` with the number of the group's rows that have a smaller value.

    Ranges of values are summed first, so that a task puts only the values of
    one range in order. Values must not be null.
    """
    keys = [*group_cols, "_range"]
    counts = counts.withColumn("_range", value_range(F.col(value_col)))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy(*keys).agg(F.sum("n").alias("_n")).select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return join_counts(counts, starts, keys).withColumn(
        name, F.col("_start") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    ).drop("_range", "_start")
