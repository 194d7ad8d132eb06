"""Find documents that hold passages of benchmark items, even with some words replaced.

Spaced-seed hashing. Fixed masks pick some of every few consecutive words and
ignore the others; equal picks in a document and an item are a hit, which a
replaced word in an ignored place does not hide. Each hit fixes how the item
lies over the document, and the words around it are compared in place.

The hashes of the benchmark are folded into a bit table of fixed size, which
tells nearly all document positions apart from hits before anything is joined.
The table only saves work: positions that pass it are joined by their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places, from a seed's first word, that a mask compares. Whichever quarter of the words of a passage
# of ``LEAST_WORDS`` to 20 words is replaced, one of these masks fits between the replaced ones.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 2, 3, 4, 5), (0, 1, 2, 6, 7), (0, 1, 3, 7, 8))
# Shorter items match only as a whole: one mask then takes all of their words.
LEAST_WORDS = 9
# Longs in the bit table: 1 MB.
TABLE_LONGS = 1 << 17


def text_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _mask_name(mask: tuple[int, ...]) -> int:
    return sum(1 << place for place in mask)


def _seeds(words: DataFrame, masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """``words`` rows with every position (``pos``) and seed hash (``seed``), one row per mask that fits there."""
    span = min(max(m) for m in masks) + 1
    starts = F.when(F.size("words") >= span, F.sequence(F.lit(0), F.size("words") - span))
    # The outer form keeps the optimizer from testing the list of starts before, which would split every text twice.
    placed = words.withColumn("pos", F.explode_outer(starts)).filter("pos is not null")
    seeds = [
        F.when(F.col("pos") + max(mask) < F.size("words"), F.xxhash64(F.lit(_mask_name(mask)), *[F.get("words", F.col("pos") + o) for o in mask]))
        for mask in masks
    ]
    seeded = placed.select(*[c for c in placed.columns if c != "words"], F.explode(F.array(*seeds)).alias("seed"))
    return seeded.filter("seed is not null")


def _bit_table(seeds: DataFrame) -> DataFrame:
    """One row with an array of ``TABLE_LONGS`` longs in which the bit of every seed is set."""
    set_bits = seeds.groupBy(_slot("seed").alias("slot")).agg(F.bit_or(_bit("seed")).alias("bits"))
    slots = seeds.sparkSession.range(TABLE_LONGS).withColumnRenamed("id", "slot").join(set_bits, "slot", "left")
    ordered = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return slots.agg(F.transform(ordered, lambda x: x["bits"]))


def _slot(seed: str) -> Column:
    return F.shiftrightunsigned(seed, 6).bitwiseAND(TABLE_LONGS - 1)


def _bit(seed: str) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.col(seed).bitwiseAND(63).cast("int"))


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 20, least: float = 0.75, shortest: int = 1,
) -> DataFrame:
    """``id_col``, ``item_col`` and ``matching`` for each document that holds a passage of an item.

    A passage is a run of ``window`` words of the item, or the whole item if
    it is shorter, of which at least the share ``least`` stands in the document
    in the same places; ``matching`` is the highest such share. Case and
    punctuation are ignored. Of items of fewer than nine words, all words must
    stand in the document in a row. Items of fewer than ``shortest`` words match
    nothing, as do null and empty texts. With the default ``window`` and
    ``least``, no such passage is missed.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("doc", "text"))
    items = benchmark.select(F.col(item_col).alias("item"), text_words(F.col(item_text_col)).alias("item_words"))
    items = items.filter(F.size("item_words") >= shortest)
    sized = items.select("item", F.size("item_words").alias("length"), F.col("item_words").alias("words"))
    # At most eight lengths; documents are only searched for those that occur.
    short = [r["length"] for r in sized.filter(F.col("length").between(1, LEAST_WORDS - 1)).select("length").distinct().collect()]
    item_seeds = _seeds(sized.filter(F.col("length") >= LEAST_WORDS))
    for length in short:
        item_seeds = item_seeds.union(_seeds(sized.filter(F.col("length") == length), (tuple(range(length)),)))

    masks = tuple(dict.fromkeys([*MASKS, *[tuple(range(length)) for length in short]]))
    positions = _seeds(texts.select("key", text_words(F.col("text")).alias("words")), masks)
    hits = positions.filter(F.get(_bit_table(item_seeds).scalar(), _slot("seed").cast("int")).bitwiseAND(_bit("seed")) != 0)
    overlaps = (
        hits.join(item_seeds.withColumnRenamed("pos", "item_pos"), "seed")
        .select("key", "item", "length", (F.col("pos") - F.col("item_pos")).alias("start"))
        # A short item may stand in a document very often; its first place is enough.
        .groupBy("key", "item", "length", F.when(F.col("length") >= LEAST_WORDS, F.col("start")).alias("each")).agg(F.min("start").alias("start"))
        .groupBy("key").agg(F.collect_list(F.struct("item", "length", "start")).alias("overlaps"))
    )
    # The part of the document under the item; places before its first word stay empty.
    start, length = F.col("overlap.start"), F.col("overlap.length")
    under = F.concat(
        F.array_repeat(F.lit(""), F.greatest(-start, F.lit(0))),
        F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(length + F.least(start, F.lit(0)), F.lit(0))),
    )
    placed = (
        texts.join(overlaps, "key").select("doc", text_words(F.col("text")).alias("words"), F.explode("overlaps").alias("overlap"))
        .select("doc", F.col("overlap.item").alias("item"), under.alias("under"))
    )
    same = F.transform("item_words", lambda w, i: (w == F.coalesce(F.get("under", i), F.lit(""))).cast("int"))
    width = F.least(F.size("same"), F.lit(window))
    share = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("same") - width + 1),
        lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda a, b: a + b),
    )) / width
    return (
        placed.join(items.withColumnRenamed("item", "same_item"), F.col("item").eqNullSafe(F.col("same_item")))
        .select("doc", "item", same.alias("same"))
        .select("doc", "item", share.alias("matching")).filter(F.col("matching") >= least)
        .groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col)).agg(F.max("matching").alias("matching"))
    )
