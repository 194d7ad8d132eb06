"""Find credentials in texts: well-known patterns, and values that are hard to guess.

Password guess cost. A value that follows a credential word is cut into words,
dates, repeats, keyboard walks and single characters so that an attacker who
tries the cheapest kinds first needs the fewest guesses. Values that stay
expensive are secrets; "password: required" is not. How soon a word is tried
follows from how often the corpus itself uses it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lcalens.llm.tables import written

VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGNMENT = re.compile(
    rf"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({VALUE}+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
# A credential word, what may stand between it and its value, and the value.
CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)"""
    r"""["']?\x20*(?:=>|[:=]|\x20is\x20)\x20*["']?([!-~]{8,})""", re.ASCII
)
KINDS = ("assign", "access", "hex", "guess")

# Words that attackers try first, the most common first.
COMMON_WORDS = (
    "password pass secret admin login welcome letmein master hello dragon monkey shadow sunshine princess football "
    "baseball superman batman summer winter spring autumn love test guest user root default changeme example demo "
    "token key access private public required optional none null true false value string name your this that the "
    "and for with from not enter reset forgot protected server service system database company office home qwerty "
    "abc iloveyou trustno freedom whatever computer internet security account email"
).split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def _next_keys() -> dict[str, str]:
    """Each key's neighbours on its row."""
    return {c: row[max(i - 1, 0): i] + row[i + 1: i + 2] for row in KEYBOARD_ROWS for i, c in enumerate(row)}


NEXT_KEYS = _next_keys()
WORD_COST = {w: log10(i + 2) for i, w in enumerate(COMMON_WORDS)}
LONGEST_WORD = 20


def learn_words(docs: DataFrame, text_col: str = "text", most: int = 20_000) -> dict[str, float]:
    """Cost of each word: the logarithm of its place when common passwords, then the corpus's ``most`` frequent words are tried.

    Words are runs of 3 to 20 letters a-z in any document. Those that occur
    once are no words that anyone would try. Of words that are equally
    frequent, all are taken or none, so there may be fewer than ``most``.
    """
    words = docs.select(F.explode(F.split(F.lower(text_col), "[^a-z]+")).alias("word"))
    counts = words.where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").count().where("count > 1")
    counts = written(counts, "word-counts")
    # How many words have each count tells where to stop, so that no more than the words wanted reach the driver.
    least, taken = None, 0
    for count, equal in sorted(map(tuple, counts.groupBy("count").agg(F.count("*").alias("equal")).collect()), reverse=True):
        taken += equal
        if taken > most:
            break
        least = count
    frequent = counts.where(F.col("count") >= least).collect() if least else []
    ranked = dict.fromkeys([*COMMON_WORDS, *[r["word"] for r in sorted(frequent, key=lambda r: (-r["count"], r["word"]))]])
    return {w: log10(i + 2) for i, w in enumerate(ranked)}


def _character_cost(c: str) -> float:
    return 1.0 if c.isdigit() else log10(26) if c.isalpha() else log10(33)


def guess_cost(value: str, words: dict[str, float] = WORD_COST) -> float:
    """Logarithm to base 10 of the guesses that find ``value``, over its cheapest segmentation."""
    low, n = value.lower(), len(value)
    best = [0.0] + [float("inf")] * n
    repeat = walk = 0  # where the current run of one character, and the current keyboard walk, began
    dates = {m.end(): m.start() for m in DATE.finditer(value)}
    for end in range(1, n + 1):
        options = [best[end - 1] + _character_cost(value[end - 1])]
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            if (cost := words.get(low[start:end])) is not None:
                # Capital letters double the guesses.
                options.append(best[start] + cost + (value[start:end] != low[start:end]) * log10(2))
        if end > 1 and value[end - 1] != value[end - 2]:
            repeat = end - 1
        if end - repeat >= 3:
            options.append(best[repeat] + _character_cost(value[repeat]) + log10(end - repeat))
        if end > 1 and low[end - 1] not in NEXT_KEYS.get(low[end - 2], ""):
            walk = end - 1
        if end - walk >= 3:
            options.append(best[walk] + log10(len(NEXT_KEYS) * 2 * (end - walk)))
        if end in dates:
            options.append(best[dates[end]] + log10(366 * 120))
        best[end] = min(options)
    return best[n]


def context_values(text: str, words: dict[str, float] = WORD_COST) -> list[tuple[int, int, float]]:
    """(start, end, guess cost) of every value of eight or more characters that follows a credential word."""
    found = []
    for m in CONTEXT.finditer(text):
        value = m[1].rstrip("\"'.,;:!?)*#&%$")
        if len(value) >= 8:
            found.append((m.start(1), m.start(1) + len(value), guess_cost(value, words)))
    return found


def _covered(spans: list[tuple[str, int, int]], start: int, end: int) -> bool:
    """Whether one of some spans, which don't overlap and stand in order, holds all from ``start`` to ``end``."""
    at = bisect_right(spans, start, key=lambda s: s[1])
    return at > 0 and end <= spans[at - 1][2]


def find_spans(text: str | None, least_cost: float = 10.0, values: list[tuple[int, int, float]] | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then kind as in ``KINDS``.

    ``assign`` spans hold the credential word and its value of six or more
    characters; ``guess`` spans hold only a value that costs ``least_cost`` or
    more to guess, and are left out where another span covers them. ``values``
    may give those of ``context_values``.
    """
    if not text:
        return []
    known = [
        [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6],
        [("access", *m.span()) for m in ACCESS_KEY.finditer(text)],
        [("hex", *m.span()) for m in HEX_KEY.finditer(text)],
    ]
    hard = [
        ("guess", start, end) for start, end, cost in (context_values(text) if values is None else values)
        if cost >= least_cost and not any(_covered(spans, start, end) for spans in known)
    ]
    return sorted(sum(known, hard), key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_cost: float = 10.0, words: dict[str, float] | None = None
) -> DataFrame:
    """``id_col``, ``secrets`` and ``values`` for every row; both are empty for a null or harmless text.

    ``secrets`` is an array of (kind, start, end), see ``find_spans``;
    ``values`` one of (start, end, cost) with every value after a credential
    word, also those that are easy to guess or part of a known pattern.
    ``words`` gives the cost of words (see ``learn_words``).
    """
    known_words = words or WORD_COST

    def search(batches: Iterator[pa.RecordBatch]):
        place = [("start", pa.int32()), ("end", pa.int32())]
        spans_type, values_type = pa.list_(pa.struct([("kind", pa.string()), *place])), pa.list_(pa.struct([*place, ("cost", pa.float64())]))
        for batch in batches:
            spans, scored = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                values = context_values(text, known_words)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in find_spans(text, least_cost, values)])
                scored.append([{"start": a, "end": b, "cost": c} for a, b, c in values])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type), pa.array(scored, values_type)], [id_col, "secrets", "values"])

    found = T.StructType.fromDDL("secrets array<struct<kind: string, start: int, end: int>>, values array<struct<start: int, end: int, cost: double>>")
    return docs.select(id_col, text_col).mapInArrow(search, T.StructType([*docs.select(id_col).schema.fields, *found.fields]))
