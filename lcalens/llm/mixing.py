"""Mix the sources of a corpus to target weights.

Efraimidis-Spirakis sampling. Each document draws an exponential key that is
divided by its quality weight. Within a source, documents are taken in the
order of their keys until the running total of their words meets the budget;
a budget above the source's size first takes every document in whole epochs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lcalens.llm.running_totals import total_before

WORD = r"[^\x20\x09-\x0D]+"
# Ranges per unit of the logarithm of a key. Whatever the weights, no range holds more than 0.04% of the documents of one weight.
RANGES_PER_E = 1024
# Bytes of source names up to which every task gets the targets of all sources.
MOST_NAME_BYTES = 16 << 20


def source_targets(
    sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get ``weights`` in turn and split
    ``share`` times all words by weight. No source gives more than ``most``
    times its size; what it can't give is split among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, free = share * sum(sizes.values()), set(names)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in names if s in free and unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            free.remove(s)
    return targets


def word_count(text: str) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Weight of a document between 0.05 and 1: the share of its characters that are no markup or filler symbols, to the fourth power."""
    plain = F.length(F.regexp_replace(text, r"[#*$%&|<>!]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(F.pow(plain, F.lit(4.0)), F.lit(1.0)), F.lit(0.05))


def mix_sources(
    docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17,
    size: Column | None = None, quality: Column | None = None,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, replacing columns of those names.

    ``size`` counts the words of a text (null: 0) unless it is given, ``source_size`` and
    ``target`` are those of the document's source (see ``source_targets``).
    ``copies`` says how often the mix takes the document: the whole epochs
    that its source needs, and one more if the sampling picks it. The words
    taken differ from the target by at most half of one document. Documents of
    higher ``quality`` are more likely to be picked; by default that is
    ``text_quality``, and values that are null or below 0.05 count as 0.05. The draw
    depends on ``seed``, id and text only, so reruns agree; repeated rows draw
    alike. One row per source is held on the driver.
    """
    quality = text_quality(F.col(text_col)) if quality is None else F.greatest(quality, F.lit(0.05))
    rows = docs.withColumns({"size": word_count(text_col) if size is None else size, "_quality": quality})
    rows = rows.drop("source_size", "target", "copies")
    sizes = {r[0]: r[1] for r in rows.groupBy(source_col).agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    plan = docs.sparkSession.createDataFrame(
        [(i, s, sizes[s], float(targets[s])) for i, s in enumerate(names)],
        "_source_no int, _source string, source_size long, target double",
    )
    if sum(len((s or "").encode()) for s in names) <= MOST_NAME_BYTES:
        plan = F.broadcast(plan)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, text_col), 11) + 0.5) / float(1 << 53)
    rows = (
        rows.join(plan, F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("_key", -F.log(draw) / F.col("_quality"))
        .withColumn("_range", F.floor(F.log(F.greatest("_key", F.lit(1e-20))) * RANGES_PER_E).cast("int"))
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - epochs * F.col("source_size")
    picked = (F.col("_before") + F.col("size") / 2 <= budget) & (F.col("size") > 0)
    return (
        total_before(rows, "_source_no", ["_key", id_col], "_range", F.col("size"), "_before")
        .withColumn("copies", (epochs + picked.cast("int")).cast("int"))
        .drop("_source_no", "_key", "_range", "_before", "_quality")
    )
