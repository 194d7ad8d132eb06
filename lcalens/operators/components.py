"""Connected components of links between any sortable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcalens.runtime import stored


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node that has a link to another.

    ``links`` has the columns ``a`` and ``b``. In every round each node hands
    its greater neighbours over to its least one, and then its lesser ones, so
    components turn into stars in a number of rounds that grows with the
    logarithm of their size. Links are stored after each round.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        sides = pairs.union(pairs.select("low", "high")).toDF("node", "near")
        least = sides.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("least"))
        handed = sides.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = handed.groupBy("node").agg(F.min("near").alias("least"))
        lesser = handed.join(least, "node").where("near != least").select("near", "least")
        pairs = stored(least.union(lesser).distinct().toDF("high", "low"), "links")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return pairs.toDF("node", "root").union(pairs.select("low", "low").distinct())
