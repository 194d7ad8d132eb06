"""Predict the toxicity categories of documents with a chain of linear models.

Classifier chains. One logistic model per category, in a fixed order; each also
sees the probabilities that the models before it gave. For training, these come
from models that did not see the document, so that later models learn how far
earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lcalens.llm.words import LETTER_BYTES, mix, word_chunks

FOLDS = 4
STEM_BYTES = 6


@dataclass
class ToxicityChain:
    categories: list[str]
    vocabulary: np.ndarray  # sorted word hashes
    weights: list[np.ndarray]  # per category: bias, words, earlier categories
    thresholds: list[float]


def _word_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word counts, row, hash) with each row's distinct words, and the stems that several of its words share.

    Case and punctuation don't count. A stem is a word's first ``STEM_BYTES``
    bytes; two words that share one and three that do are separate features.
    """
    for words in word_chunks(column, LETTER_BYTES):
        row, h, _ = _distinct(words.rows(), words.hashes(fold_case=True))
        stems = replace(words, ends=np.minimum(words.starts + STEM_BYTES, words.ends))
        stem_row, stem, times = _distinct(words.rows(), stems.hashes(fold_case=True))
        rows, found = [row], [h]
        for least in (2, 3):
            rows.append(stem_row[times >= least])
            found.append(mix(stem[times >= least], 10 + least))
        row, h = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((h, row))
        yield words.first_row, words.counts, row[order], h[order]


def _distinct(row: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs with how often each occurs."""
    order = np.lexsort((h, row))
    h, row = h[order], row[order]
    first = np.flatnonzero(np.append(True, (h[1:] != h[:-1]) | (row[1:] != row[:-1]))) if len(h) else np.zeros(0, int)
    return row[first], h[first], np.diff(np.append(first, len(h)))


def labelled_word_sets(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str, text_col: str, most_rows: int) -> pa.Table:
    """Word hashes and labels of at most ``most_rows`` labelled documents, the same on every run."""
    known = labels.groupBy(id_col).agg(*[F.max(c).alias(c) for c in categories]).dropna()
    sample = known.orderBy(F.xxhash64(F.lit(3), id_col), id_col).limit(most_rows)
    rows = docs.select(id_col, text_col).join(sample, id_col).dropDuplicates([id_col])

    def sets(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for first, counts, row, h in _word_sets(batch.column(text_col)):
                bounds = pa.array(np.searchsorted(row, np.arange(len(counts) + 1)), pa.int32())
                lists = pa.ListArray.from_arrays(bounds, pa.array(h.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(first, len(counts)) for c in (id_col, *categories)] + [lists], [id_col, *categories, "words"]
                )

    schema = rows.select(id_col, *categories).schema.add("words", ArrayType(LongType()))
    return rows.mapInArrow(sets, schema).orderBy(id_col).toArrow()


def _fit(row: np.ndarray, column: np.ndarray, value: np.ndarray, truth: np.ndarray, width: int, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression with an L2 penalty by accelerated gradient steps; column 0 is the bias."""
    n = len(truth)
    # The largest row bounds the curvature.
    rate = 1 / (0.25 * np.bincount(row, value**2, n).max(initial=1) * n + penalty)
    w = ahead = np.zeros(width)
    pace = 1.0
    cost = np.full(width, penalty)
    cost[0] = 0
    for _ in range(600):
        p = 1 / (1 + np.exp(-np.bincount(row, ahead[column] * value, n)))
        new = ahead - rate * 50 * (np.bincount(column, (p - truth)[row] * value, width) + cost * ahead)
        new_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = new + (pace - 1) / new_pace * (new - w)
        w, pace = new, new_pace
    return w


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p))


def choose_vocabulary(row: np.ndarray, h: np.ndarray, truths: np.ndarray, size: int, least_rows: int = 3) -> np.ndarray:
    """The words whose presence differs most between documents with and without a category."""
    words, at = np.unique(h, return_inverse=True)
    n = np.bincount(at, minlength=len(words)).astype(float)
    best = np.zeros(len(words))
    for truth in truths.T:
        expected = n * truth.mean()
        seen = np.bincount(at, truth[row], len(words))
        best = np.maximum(best, (seen - expected) ** 2 / np.maximum(expected * (1 - truth.mean()), 1e-9))
    best[n < least_rows] = 0
    return np.sort(words[np.argsort(-best, kind="stable")[:size]])


def fit_toxicity_chain(rows: pa.Table, categories: list[str], vocabulary_size: int = 300) -> ToxicityChain:
    """Fit the chain on rows with ``words`` (hashes) and a 0/1 value per category, in the order given."""
    truths = np.stack([rows.column(c).to_numpy() > 0 for c in categories], axis=1).astype(float)
    words = rows.column("words").combine_chunks()
    row = np.repeat(np.arange(len(rows)), words.value_lengths().to_numpy(zero_copy_only=False))
    h = words.flatten().to_numpy().view(np.uint64)
    fold = (mix(np.arange(len(rows), dtype=np.uint64), 12) % np.uint64(FOLDS)).astype(int)
    vocabulary = choose_vocabulary(row, h, truths, vocabulary_size) if len(rows) else np.zeros(0, np.uint64)
    column = np.searchsorted(vocabulary, h)
    known = (column < len(vocabulary)) & (vocabulary[np.minimum(column, len(vocabulary) - 1)] == h) if len(vocabulary) else np.zeros(len(h), bool)
    n, width = len(rows), 1 + len(vocabulary) + len(categories)
    row = np.concatenate([np.arange(n), row[known]])
    column = np.concatenate([np.zeros(n, int), column[known] + 1])
    value = np.ones(len(row))
    chain = ToxicityChain(categories, vocabulary, [], [])
    for i, truth in enumerate(truths.T):
        chain.weights.append(_fit(row, column, value, truth, width) if n else np.zeros(width))
        unseen = np.zeros(n)
        for f in range(FOLDS):
            train = fold[row] != f
            # Rows of the fold stay in place but have no entries and therefore no influence.
            w = _fit(row[train], column[train], value[train], truth, width)
            unseen[fold == f] = 1 / (1 + np.exp(-np.bincount(row, w[column] * value, n)))[fold == f]
        chain.thresholds.append(_best_threshold(unseen, truth))
        row = np.append(row, np.arange(n))
        column = np.append(column, np.full(n, 1 + len(vocabulary) + i))
        value = np.append(value, _logit(unseen))
    return chain


def _best_threshold(p: np.ndarray, truth: np.ndarray) -> float:
    """The threshold between 0.3 and 0.9 with the highest F1 score on documents that the model did not see."""
    options = np.linspace(0.3, 0.9, 25)
    scores = [2 * (truth * (p >= t)).sum() / max(truth.sum() + (p >= t).sum(), 1) for t in options]
    best = np.flatnonzero(np.isclose(scores, max(scores)))
    return float(options[best[len(best) // 2]])


def predict_toxicity(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """``docs`` with ``<category>_probability`` and a boolean ``is_<category>`` for each category of the chain.

    Columns of these names are replaced. A null or empty text has no words and gets the models' base rates.
    """
    names = [n for c in chain.categories for n in (f"{c}_probability", f"is_{c}")]
    keep = [c for c in docs.columns if c not in names]
    schema = docs.select(*keep).schema
    for name in names:
        schema = schema.add(name, "boolean" if name.startswith("is_") else "double")

    def predict(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for first, counts, row, h in _word_sets(batch.column(text_col)):
                column = np.minimum(np.searchsorted(chain.vocabulary, h), max(len(chain.vocabulary) - 1, 0))
                known = chain.vocabulary[column] == h if len(chain.vocabulary) else np.zeros(len(h), bool)
                row, column = row[known], column[known] + 1
                out, earlier = [], []
                for w, threshold in zip(chain.weights, chain.thresholds):
                    z = w[0] + np.bincount(row, w[column], len(counts))
                    for i, p in enumerate(earlier):
                        z = z + w[1 + len(chain.vocabulary) + i] * _logit(p)
                    p = 1 / (1 + np.exp(-z))
                    earlier.append(p)
                    out += [pa.array(p), pa.array(p >= threshold)]
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(first, len(counts)) for c in keep] + out, [*keep, *names])

    return docs.select(*keep).mapInArrow(predict, schema)
