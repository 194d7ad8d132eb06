"""Cut a corpus into shards of nearly equal size, in the order of a key.

Histogram sort. Bytes are counted exactly between evenly spaced probe keys; a
probe interval that holds a shard boundary is probed again, more finely, until
every splitter is within the tolerance. Only then are rows exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcalens.llm.running_totals import total_before

FIRST_BITS, MORE_BITS = 12, 8
# Key ranges within which the rows of a shard are numbered.
RANGE_BITS = 16


def find_splitters(sized: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """The keys at which shards 1 to ``n_shards - 1`` begin.

    ``sized`` has long columns ``_key`` and ``_size``. The bytes below each
    splitter differ from an equal share by at most ``tolerance`` of a shard,
    or by the rows of a single key if those weigh more.
    """
    total = sized.agg(F.sum("_size")).first()[0] or 0
    # A boundary that is still open: its share of bytes, the interval that holds it, the bytes below that interval.
    wanted = {shard: total * shard / n_shards for shard in range(1, n_shards)}
    interval = dict.fromkeys(wanted, None)
    below = dict.fromkeys(wanted, 0)
    found: dict[int, int] = {}
    bits, step = FIRST_BITS, 0
    while len(found) < len(wanted):
        probes = sized.withColumn("_probe", F.shiftright("_key", 64 - bits))
        if step:
            outer = sorted({interval[s] for s in wanted if s not in found})
            probes = probes.filter(F.shiftright("_probe", step).isin(outer))
        counts = sorted(map(tuple, probes.groupBy("_probe").agg(F.sum("_size")).collect()))
        for shard in [s for s in wanted if s not in found]:
            low, edge = below[shard], None
            for probe, size in counts:
                if interval[shard] is not None and probe >> step != interval[shard]:
                    continue
                edge = probe
                if low + size >= wanted[shard]:
                    break
                low += size
            if edge is None:  # no rows at all
                found[shard] = (1 << 63) - 1
                continue
            start_error, end_error = wanted[shard] - low, low + size - wanted[shard]
            if min(start_error, end_error) <= tolerance * total / n_shards or bits == 64:
                key = (edge if start_error <= end_error else edge + 1) << (64 - bits)
                found[shard] = min(key, (1 << 63) - 1)
            interval[shard], below[shard] = edge, low
        step = min(MORE_BITS, 64 - bits)
        bits += step
    return [found[s] for s in sorted(found)]


def shard_by_size(
    docs: DataFrame, size: Column, key: Column, n_shards: int = 16, tolerance: float = 0.001, ties: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards - 1``) and ``slot`` (0, 1, … within the shard).

    Shards are consecutive ranges of the long ``key`` with nearly equal sums of
    ``size``; slots follow the key, then the columns ``ties``. Rows with equal
    keys stay in one shard, so give a key that tells rows apart. Existing
    columns called ``shard`` or ``slot`` are replaced.
    """
    rows = docs.drop("shard", "slot").withColumns({"_key": key, "_size": size})
    splitters = find_splitters(rows.select("_key", "_size"), n_shards, tolerance)
    shard = sum((F.col("_key") >= F.lit(s)).cast("int") for s in splitters) if splitters else F.lit(0)
    placed = rows.withColumns({"shard": shard, "_range": F.shiftright("_key", 64 - RANGE_BITS)})
    return total_before(placed, "shard", ["_key", *(ties or [])], "_range", F.lit(1), "slot").drop("_key", "_size", "_range")
