"""Judge documents by the passages that they repeat within themselves.

Suffix-array repetition. The word suffixes of each text are sorted by prefix
doubling, and neighbours in that order give the longest common prefixes. Each
interval of suffixes with a common prefix is a maximal repeated word sequence;
the union of their places is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lcalens.llm.words import Words, byte_class, find_words, span_hashes, text_chunks, window_starts
from lcalens.llm.words import _VALUES as BYTE_VALUES

SYMBOLS = byte_class(b"#*$%&|<>")

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_words long, longest_repeat long"
)


def measure_repetition(docs: DataFrame, text_col: str = "text", least_words: int = 10) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``, replacing any columns of those names.

    ``repeated_words`` counts the words inside repeated sequences of at least
    ``least_words`` words, all occurrences included; ``longest_repeat`` is the
    length of the longest one. ``n_repeat_words`` does the same for windows of
    three words, ``n_dup_lines`` counts lines equal to an earlier line. A null
    text counts as empty.
    """
    names = [part.split()[0] for part in MEASURES.split(", ")]
    keep = [c for c in docs.columns if c not in names]
    schema = docs.select(*keep).schema
    for part in MEASURES.split(", "):
        schema = schema.add(*part.split())
    return docs.select(*keep).mapInArrow(lambda b: _measure_batches(b, text_col, least_words), schema)


def judge_repetition(
    docs: DataFrame, text_col: str = "text", least_words: int = 10,
    most_repeated: float = 0.3, most_longest: float = 0.2, min_words: int = 50,
) -> DataFrame:
    """``measure_repetition`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than half of them
    in repeated three-word windows. ``kept``: not that, at most the share
    ``most_repeated`` of the words in repeated sequences, and no repeated
    sequence longer than the share ``most_longest`` of the text.
    """
    words = F.col("n_words")
    return (
        measure_repetition(docs, text_col, least_words)
        .withColumn("base_failed", (words < min_words) | (100 * F.col("n_repeat_words") > 50 * words))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("repeated_words") <= most_repeated * words)
            & (F.col("longest_repeat") <= most_longest * words),
        )
    )


def longest_repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest sequence that starts there and also elsewhere in its row."""
    n = len(hashes)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = np.append(np.repeat(bounds[1:], np.diff(bounds)), n)
    order = np.lexsort((hashes, row))
    new = np.ones(n, bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    # rank: where a suffix's group of equal prefixes begins in the suffix array.
    rank = np.full(n + 1, -1, np.int32)
    begin = np.flatnonzero(new)
    rank[order] = np.repeat(begin, np.diff(np.append(begin, n)))
    levels, step = [rank], 1
    open_slots = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_slots):
        suffix = order[open_slots]
        after = suffix + step
        follow = np.where(after < end[suffix], rank[np.minimum(after, n)], -1)
        sort = np.lexsort((follow, rank[suffix]))
        suffix, follow, group = suffix[sort], follow[sort], rank[suffix][sort]
        order[open_slots] = suffix
        new = np.ones(len(suffix), bool)
        new[1:] = (follow[1:] != follow[:-1]) | (group[1:] != group[:-1])
        begin = np.flatnonzero(new)
        rank = rank.copy()
        rank[suffix] = np.repeat(open_slots[begin], np.diff(np.append(begin, len(suffix))))
        levels.append(rank)
        open_slots = open_slots[~(new & np.append(new[1:], True))]
        step *= 2
    # Common prefix of neighbours: add up the powers of two over which they agree.
    a, b = order[:-1], order[1:]
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(a + common, n)] == levels[level][np.minimum(b + common, n)]
        same &= (a + common < end[a]) & (b + common < end[b])
        common[same] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the union of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def _duplicate_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their row."""
    if not len(words.data):
        return np.zeros(len(words.counts), np.int64)
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends = ends - ((ends > starts) & (words.data[ends - 1] == 10))
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    row = np.searchsorted(words.offsets, starts, side="right") - 1
    lines = np.stack([row.astype(np.uint64), span_hashes(BYTE_VALUES[words.data], starts, ends)], axis=1)
    different = np.unique(lines, axis=0)[:, 0].astype(np.int64) if len(lines) else row
    n = len(words.counts)
    return np.bincount(row, minlength=n) - np.bincount(different, minlength=n)


def _repeat_words(hashes: np.ndarray, words: Words, width: int = 3) -> np.ndarray:
    """Which words lie in windows found at least twice in their row."""
    starts = window_starts(words.bounds, width)
    h, row = span_hashes(hashes, starts, starts + width), words.rows()[starts]
    order = np.lexsort((h, row))
    same = (h[order[1:]] == h[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return covered(starts[twice], starts[twice] + width, len(hashes))


def _measure_batches(batches: Iterator[pa.RecordBatch], text_col: str, least_words: int):
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(text_col)):
            words = find_words(data, offsets, first_row=row)
            hashes = words.hashes()
            longest = longest_repeats(hashes, words.bounds)
            long = np.flatnonzero(longest >= least_words)
            repeated = covered(long, long + longest[long], len(hashes))
            most = np.zeros(len(words.counts), np.int64)
            np.maximum.at(most, words.rows()[long], longest[long])
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            measures = [
                words.counts, _per_row(characters[words.ends] - characters[words.starts], words.bounds),
                _per_row(SYMBOLS[data], offsets), _duplicate_lines(words),
                _per_row(_repeat_words(hashes, words), words.bounds), _per_row(repeated, words.bounds), most,
            ]
            yield pa.RecordBatch.from_arrays(
                [c.slice(row, len(words.counts)) for c in batch.columns] + [pa.array(m, pa.int64()) for m in measures],
                batch.schema.names + [part.split()[0] for part in MEASURES.split(", ")],
            )
