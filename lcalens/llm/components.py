"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcalens.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node with an edge.

    ``edges`` has long columns ``a`` and ``b``. Alternates two steps until no
    edge moves: every node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones. The number of rounds grows with the
    logarithm of the component size, and minima are combined before each
    shuffle, so a node with very many neighbours is no bottleneck.
    """
    now = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(now)
    while True:
        both = now.union(now.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(smallest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smallest).distinct()
        )
        now = written(small, "edges")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
