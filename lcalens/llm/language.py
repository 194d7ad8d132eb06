"""Language of every word and document, also where a text switches languages.

Linear-chain conditional random field. A word's features are its affixes, its
byte trigrams and the word itself, looked up in a lexicon learned from the
training texts. Learned transitions connect neighbouring words of a line, and
forward-backward gives each word's probability for each language. A document's
language is the one that its words support most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lcalens.llm.words import _VALUES as BYTE_VALUES
from lcalens.llm.words import LETTER_BYTES, LOWER, Words, span_hashes, word_chunks

# Feature templates: whole words, prefixes and suffixes of 2 and 3 bytes, and trigrams, each with its own slots.
SLOTS = 1 << 15
TEMPLATES = 6


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # template and slot x language
    transitions: np.ndarray  # from language x to language


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Five slots per word; and the slots of all trigrams with the word that holds each."""
    data = LOWER[words.data]
    values, a, b = BYTE_VALUES[data], words.starts, words.ends
    spans = [(a, b), (a, np.minimum(a + 2, b)), (a, np.minimum(a + 3, b)), (np.maximum(b - 2, a), b), (np.maximum(b - 3, a), b)]
    slots = [(span_hashes(values, x, y) % np.uint64(SLOTS)).astype(np.int32) + i * SLOTS for i, (x, y) in enumerate(spans)]
    n = np.maximum(b - a - 2, 0)
    owner = np.repeat(np.arange(len(a), dtype=np.int32), n)
    at = np.repeat(a - (np.cumsum(n) - n), n) + np.arange(n.sum())
    wide = data.astype(np.uint32)
    grams = (wide[at] << np.uint32(16) | wide[at + 1] << np.uint32(8) | wide[at + 2]) * np.uint32(2654435761)
    return np.stack(slots, axis=1), (grams >> np.uint32(17)).astype(np.int32) + 5 * SLOTS, owner


def _scores(weights: np.ndarray, slots: np.ndarray, grams: np.ndarray, owner: np.ndarray) -> np.ndarray:
    total = weights[slots[:, 0]]
    for i in range(1, slots.shape[1]):
        total = total + weights[slots[:, i]]
    if len(owner):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        total[owner[first]] += np.add.reduceat(weights[grams], first, axis=0)
    return total


def _lines(words: Words) -> np.ndarray:
    """Index of the first word of every line with a word; lines end with their row."""
    line = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
    row = words.rows()
    return np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (row[1:] != row[:-1])])) if len(row) else row


def word_probabilities(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all lines at once: each word's language probabilities, and expected transitions.

    ``first`` has the index of each line's first word.
    """
    n, k = scores.shape
    local = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    step = np.exp(transitions).astype(np.float32)
    length = np.diff(np.append(first, n))
    order = np.argsort(-length, kind="stable")
    start, length = first[order], length[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    forward, backward = np.empty_like(local), np.ones_like(local)
    moves = np.zeros((k, k))
    for t, lines in enumerate(active):
        at = start[:lines] + t
        a = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
        forward[at] = a / a.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = start[: active[t]] + t
        b = local[at] * backward[at]
        before = b @ step.T
        scale = before.sum(axis=1, keepdims=True)
        backward[at - 1] = before / scale
        both = forward[at - 1][:, :, None] * step * b[:, None, :]
        moves += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    marginal = forward * backward
    return marginal / marginal.sum(axis=1, keepdims=True), moves


def fit_language_model(texts: list[str], labels: list[str], rounds: int = 25, rate: float = 0.3, decay: float = 1e-4) -> LanguageModel:
    """Maximize the likelihood of the texts' languages, every word labelled with that of its text."""
    languages = sorted(set(labels))
    parts = []
    for words in word_chunks(pa.array(texts, pa.string()), LETTER_BYTES):
        if not words.bounds[-1]:
            continue
        truth = np.repeat([languages.index(x) for x in labels[words.first_row: words.first_row + len(words.counts)]], words.counts)
        parts.append((*_features(words), _lines(words), truth))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((TEMPLATES * SLOTS, k), np.float32), np.zeros((k, k)))
    squares, move_squares = np.full(model.weights.shape, 1e-8, np.float32), np.full((k, k), 1e-8)
    for _ in range(rounds):
        for slots, grams, owner, first, truth in parts:
            p, moves = word_probabilities(_scores(model.weights, slots, grams, owner), first, model.transitions)
            error = np.eye(k, dtype=np.float32)[truth] - p
            slope = np.empty_like(model.weights)
            for label in range(k):
                e = error[:, label]
                slope[:, label] = np.bincount(np.append(slots.T.ravel(), grams), np.append(np.tile(e, slots.shape[1]), e[owner]), len(slope))
            slope = slope / len(truth) - decay * model.weights
            inner = np.setdiff1d(np.arange(1, len(truth)), first)
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
            move_slope = (seen - moves) / len(truth) - 0.01 * model.transitions
            squares += slope**2
            move_squares += move_slope**2
            model.weights += rate * slope / np.sqrt(squares)
            model.transitions += rate * move_slope / np.sqrt(move_squares)
    return model


def labelled_sample(docs: DataFrame, text_col: str, label_col: str, per_label: int, longest: int = 20_000) -> list[tuple[str, str]]:
    """(text, label) of about ``per_label`` different texts for each label, the same on every run.

    Only texts of 1 to ``longest`` characters are drawn, which bounds what the driver holds.
    """
    rows = docs.filter(F.col(label_col).isNotNull() & F.length(text_col).between(1, longest))
    # Copies of a text are drawn together, so they count once.
    sizes = rows.select(label_col, F.xxhash64(text_col)).distinct().groupBy(label_col).count().collect()
    draw = F.pmod(F.xxhash64(F.lit(5), text_col), F.lit(1_000_000))
    wanted = [(F.col(label_col) == label) & (draw < int(1_000_000 * per_label / n) + 1) for label, n in sizes]
    if not wanted:
        return []
    chosen = wanted[0]
    for w in wanted[1:]:
        chosen = chosen | w
    drawn = rows.filter(chosen).select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("text"), "text"))
    bounded = drawn.withColumn("rank", rank).filter(F.col("rank") <= 2 * per_label)
    return sorted(map(tuple, bounded.select("text", "label").collect()))


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of those names.

    ``score`` is the mean probability of the language over the text's words.
    A null text, or one without a letter, is ``und`` with score 0; so is every
    text if there is no model.
    """
    keep = [c for c in docs.columns if c not in ("lang_pred", "score", "_letters")]
    rows = docs.select(*keep, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            letters = batch.column("_letters").to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), "und", object), np.zeros(len(batch))
            for words in word_chunks(batch.column(text_col), LETTER_BYTES) if model else ():
                if not words.bounds[-1]:
                    continue
                p, _ = word_probabilities(_scores(model.weights, *_features(words)), _lines(words), model.transitions)
                total = np.concatenate([np.zeros((1, p.shape[1])), np.cumsum(p, axis=0, dtype=np.float64)])
                support = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(words.counts, 1)[:, None]
                rows = np.flatnonzero((words.counts > 0) & letters[words.first_row: words.first_row + len(words.counts)])
                best = support[rows].argmax(axis=1)
                names[words.first_row + rows] = np.array(model.languages, object)[best]
                scores[words.first_row + rows] = np.clip(support[rows, best], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(names, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"]
            )

    return rows.mapInArrow(predict, schema)


def is_held_out(id_col: str | Column) -> Column:
    """A third of all documents, chosen by id, from which no model learns."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))
