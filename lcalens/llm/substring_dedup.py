"""Remove word windows that repeat an earlier part of the corpus.

Fixed-block anchors. Every text is cut into non-overlapping blocks of half a
window; any repeated window holds at least one whole block of its own text.
The blocks are the index. Each rolling run of the same length is a probe. A
block that some other run equals is extended: the windows around it are hashed
in full, and of equal windows only the first in corpus order stays, so the
removed windows add up to the maximal exact repeats.

Only hashes and positions are exchanged between tasks, packed in arrays per
hash bucket (as many buckets as shuffle partitions). Equal hashes are merged
before they leave a task, so a passage that a third of the corpus shares costs
a bucket a few entries per task. Exact copies of a text are found first and
take no part in the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcalens.llm.words import Words, mix, span_hashes, window_starts, word_chunks

LAST = (1 << 63) - 1


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Every document without the words of windows that also start earlier.

    A window is ``window`` consecutive words of one document; earlier means a
    smaller id, or the same document and a smaller position. Windows are
    judged on the input. Returns ``id_col``, ``n_words``, ``n_removed`` and
    ``kept_text`` (kept words joined by one space), one row per input row.

    Null texts have no words. Rows without an id come after all others, and
    rows that share an id are ordered by a hash of their text; a row repeated
    with the same id and text is one document and gets one result.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = window // 2
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("rank"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    first_copies = (
        rows.groupBy(F.md5("text").alias("print")).agg(F.min("rank").alias("rank"))
        .groupBy("rank").agg(F.collect_list("print").alias("prints"))
    )
    texts = rows.join(first_copies, "rank", "left").select(
        "rank", "text", F.hash("text").alias("tag"),
        F.coalesce(F.array_contains("prints", F.md5("text")), F.lit(False)).alias("is_first"),
    )
    firsts = texts.filter("is_first").select("rank", "tag", "text")

    probes = firsts.mapInArrow(lambda b: _probe_batches(b, block, window, buckets), "bucket int, anchors array<int>")
    shared = probes.groupBy("bucket").applyInArrow(_shared_anchors, "anchor long")
    index = firsts.mapInArrow(lambda b: _index_batches(b, block, window, buckets), "anchor long, rank long, block int")
    hits = index.join(shared, "anchor", "left_semi").groupBy("rank").agg(F.collect_set("block").alias("blocks"))

    candidates = firsts.join(hits, "rank").mapInArrow(
        lambda b: _window_batches(b, block, window, buckets),
        "bucket int, hash array<long>, more array<int>, owner array<int>, pos array<int>, rank array<long>, tag array<int>",
    )
    winners = (
        candidates.groupBy("bucket").applyInArrow(_first_windows, "rank long, tag int, pos int")
        .groupBy("rank").agg(F.collect_list(F.struct("tag", "pos")).alias("first_windows"))
    )
    kept = texts.join(hits, "rank", "left").join(winners, "rank", "left").mapInArrow(
        lambda b: _kept_batches(b, block, window), "rank long, n_words long, n_removed long, kept_text string"
    )
    id_type = docs.schema[id_col].dataType
    return kept.select(
        F.when(F.col("rank") != LAST, F.col("rank")).cast(id_type).alias(id_col), "n_words", "n_removed", "kept_text"
    )


def _anchors(words: Words, block: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of ``block`` words in rows that hold a window."""
    starts = window_starts(words.bounds, block)
    starts = starts[np.repeat(words.counts >= window, np.maximum(words.counts - block + 1, 0))]
    return starts, span_hashes(words.hashes(), starts, starts + block)


def _on_grid(words: Words, starts: np.ndarray, block: int) -> np.ndarray:
    return (starts - np.repeat(words.bounds[:-1], words.counts)[starts]) % block == 0


def _split(h: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and the 31 bits that tell hashes of one bucket apart.

    Unrelated runs may agree in these; that only adds candidates, which the full window hash settles.
    """
    return (h % np.uint64(buckets)).astype(np.int32), (h >> np.uint64(33)).astype(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _probe_batches(batches: Iterator[pa.RecordBatch], block: int, window: int, buckets: int):
    for batch in batches:
        found = []
        for words in word_chunks(batch.column("text")):
            starts, h = _anchors(words, block, window)
            bucket, rest = _split(h, buckets)
            found.append(np.unique(bucket.astype(np.int64) << 32 | rest << 1 | _on_grid(words, starts, block), return_counts=True))
        if not found:
            continue
        # Per anchor at most two entries leave the task: enough to tell that it repeats, and whether it is indexed.
        keys = np.concatenate([np.repeat(k, np.minimum(n, 2)) for k, n in found])
        keys.sort()
        anchor = keys >> 1
        edge = np.ones(len(keys), dtype=bool)
        edge[1:-1] = (anchor[1:-1] != anchor[:-2]) | (anchor[1:-1] != anchor[2:])
        keys = keys[edge]
        bounds = np.searchsorted(keys >> 32, np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(bounds))
        yield pa.RecordBatch.from_arrays(
            [pa.array(full, pa.int32()), _lists((keys & 0xFFFFFFFF).astype(np.uint32).view(np.int32), np.append(bounds[full], len(keys)))],
            ["bucket", "anchors"],
        )


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Indexed anchors that occur more than once in the corpus."""
    keys = np.concatenate([c.flatten().to_numpy() for c in table.column("anchors").chunks]).view(np.uint32)
    keys = np.sort(keys)
    anchor, first, n = np.unique(keys >> 1, return_index=True, return_counts=True)
    indexed = keys[first + n - 1] & 1 == 1
    bucket = table.column("bucket")[0].as_py()
    return pa.table({"anchor": (np.int64(bucket) << 32) | anchor[(n > 1) & indexed].astype(np.int64)})


def _index_batches(batches: Iterator[pa.RecordBatch], block: int, window: int, buckets: int):
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        for words in word_chunks(batch.column("text")):
            starts, h = _anchors(words, block, window)
            grid = _on_grid(words, starts, block)
            starts = starts[grid]
            bucket, rest = _split(h[grid], buckets)
            row = words.rows()[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int64) << 32 | rest), pa.array(rank[words.first_row + row]),
                 pa.array((starts - words.bounds[row]) // block, pa.int32())],
                ["anchor", "rank", "block"],
            )


def _candidate_starts(words: Words, blocks: pa.ListArray, block: int, window: int) -> np.ndarray:
    """Start words of the windows that hold a whole indexed block with a hit."""
    blocks = blocks.slice(words.first_row, len(words.counts))
    row = np.repeat(np.arange(len(blocks)), blocks.value_lengths().fill_null(0).to_numpy())
    at = words.bounds[row] + blocks.flatten().to_numpy() * block
    inside = at + block <= words.bounds[row + 1]
    change = np.zeros(words.bounds[-1] + 2, dtype=np.int32)
    np.add.at(change, np.maximum(at[inside] + block - window, words.bounds[row[inside]]), 1)
    np.add.at(change, at[inside] + 1, -1)
    starts = window_starts(words.bounds, window)
    return starts[np.cumsum(change)[starts] > 0]


def _window_batches(batches: Iterator[pa.RecordBatch], block: int, window: int, buckets: int):
    for batch in batches:
        owner, pos, h, more = [], [], [], []
        for words in word_chunks(batch.column("text")):
            starts = _candidate_starts(words, batch.column("blocks"), block, window)
            hashes, row = words.hashes(), words.rows()[starts]
            owner.append(words.first_row + row)
            pos.append(starts - words.bounds[row])
            h.append(span_hashes(hashes, starts, starts + window))
            more.append(span_hashes(mix(hashes, 3), starts, starts + window) >> np.uint64(32))
        if not owner:
            continue
        owner, pos, h, more = (np.concatenate(x) for x in (owner, pos, h, more))
        rank, tag = batch.column("rank").to_numpy(), batch.column("tag").to_numpy()
        keep = _first_of_equal(h, more, rank[owner], tag[owner], pos)
        keep = keep[np.argsort(h[keep] % np.uint64(buckets), kind="stable")]
        owner, pos, h, more = owner[keep], pos[keep], h[keep], more[keep]
        bounds = np.searchsorted(h % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
        for bucket in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[bucket], bounds[bucket + 1])
            rows, local = np.unique(owner[part], return_inverse=True)
            columns = [h[part].view(np.int64), more[part].astype(np.uint32).view(np.int32), local.astype(np.int32),
                       pos[part].astype(np.int32), rank[rows], tag[rows]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket], pa.int32()), *[_lists(c, np.array([0, len(c)])) for c in columns]],
                ["bucket", "hash", "more", "owner", "pos", "rank", "tag"],
            )


def _first_of_equal(h, more, rank, tag, pos) -> np.ndarray:
    """Indexes of the first window in corpus order among those with equal hashes."""
    order = np.lexsort((pos, tag, rank, more, h))
    first = np.ones(len(order), dtype=bool)
    first[1:] = (h[order[1:]] != h[order[:-1]]) | (more[order[1:]] != more[order[:-1]])
    return order[first]


def _first_windows(table: pa.Table) -> pa.Table:
    flat = {c: [x.flatten().to_numpy() for x in table.column(c).chunks] for c in table.column_names if c != "bucket"}
    h, more, pos = (np.concatenate(flat[c]) for c in ("hash", "more", "pos"))
    # Owners count from 0 in each row; shift them to index the joined rank and tag lists.
    windows = np.concatenate([x.value_lengths().to_numpy() for x in table.column("owner").chunks])
    documents = np.concatenate([x.value_lengths().to_numpy() for x in table.column("rank").chunks])
    owner = np.concatenate(flat["owner"]) + np.repeat(np.cumsum(documents) - documents, windows)
    rank, tag = np.concatenate(flat["rank"]), np.concatenate(flat["tag"])
    keep = _first_of_equal(h, more, rank[owner], tag[owner], pos)
    return pa.table({"rank": rank[owner[keep]], "tag": tag[owner[keep]], "pos": pos[keep]})


def _kept_batches(batches: Iterator[pa.RecordBatch], block: int, window: int):
    for batch in batches:
        first = batch.column("is_first").to_pylist()
        tags = batch.column("tag").to_pylist()
        for words in word_chunks(batch.column("text")):
            removed = np.zeros(words.bounds[-1] + 1, dtype=np.int32)
            starts = _candidate_starts(words, batch.column("blocks"), block, window)
            repeated = np.zeros(words.bounds[-1] + 1, dtype=bool)
            repeated[starts] = True
            for i in range(len(words.counts)):
                row, begin, end = words.first_row + i, words.bounds[i], words.bounds[i + 1]
                if not first[row]:  # a copy of an earlier text: every window starts earlier
                    repeated[begin: max(begin, end - window + 1)] = True
                elif (lists := batch.column("first_windows")[row]).is_valid:
                    own = lists.values.field("tag").to_numpy() == tags[row]
                    repeated[begin + lists.values.field("pos").to_numpy()[own]] = False
            at = np.flatnonzero(repeated)
            removed[at] += 1
            removed[: len(removed)] -= np.bincount(at + window, minlength=len(removed))[: len(removed)].astype(np.int32)
            keep = np.cumsum(removed)[:-1] == 0
            yield _kept_rows(batch, words, keep)


def _kept_rows(batch: pa.RecordBatch, words: Words, keep: np.ndarray) -> pa.RecordBatch:
    data = words.data.tobytes()
    texts, dropped = [], []
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        stay = begin + np.flatnonzero(keep[begin:end])
        dropped.append(end - begin - len(stay))
        texts.append(b" ".join([data[a:b] for a, b in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
    rank = batch.column("rank").slice(words.first_row, len(texts))
    return pa.RecordBatch.from_arrays(
        [rank, pa.array(words.counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
        ["rank", "n_words", "n_removed", "kept_text"],
    )
