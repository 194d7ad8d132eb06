"""Whiten embeddings: turn them into uncorrelated components of equal spread.

Shifted CholeskyQR. The centred vectors are the rows of a tall matrix. Each
pass over them sums its Gram matrix, and the Cholesky factor of that matrix
makes the columns orthogonal by a triangular solve. The first factor is of a
slightly shifted Gram matrix, so that nearly dependent columns do no harm; the
passes that follow remove what the shift left over. The product of the factors
has the singular values and directions of the whole matrix, which no machine
ever holds: tasks return one small matrix each.

Vectors hold whole numbers, so their sums are exact and centring loses nothing,
however far the vectors lie from the origin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Passes after which the factors are taken as they are.
MOST_PASSES = 6
# Columns count as orthogonal when their Gram matrix differs from the identity by no more than this.
ORTHOGONAL = 1e-12
# Below this share of the largest singular value, a direction has no spread of its own.
LEAST_SPREAD = 1e-12
# A Gram matrix with eigenvalues further apart than this is shifted before it is factored.
WIDE = 1e-8
# Entries of vectors that a task works on at a time.
BLOCK_ENTRIES = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """What a fit found: ``rows`` vectors, their ``sums`` per dimension, and the components by falling variance."""

    rows: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        # The whole part of the mean is taken off before anything is rounded.
        whole = np.array([s // self.rows for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return (vectors - whole) - rest

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances))


def finite_vectors(vector: str) -> Column:
    """True for vectors without null, NaN or infinite entries; a null vector gives null."""
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def _blocks(vectors: pa.Array, length: int) -> Iterator[np.ndarray]:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    step = max(1, BLOCK_ENTRIES // length)
    for at in range(0, len(values), step):
        yield values[at: at + step]


def _total(vectors: DataFrame, length: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over blocks of all vectors, as a flat array of ``kind`` (long or double)."""
    def sums(batches: Iterator[pa.RecordBatch]):
        total = None
        for batch in batches:
            for block in _blocks(batch.column(0), length):
                part = measure(block).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(sums, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(map(tuple, cells.collect()))])


def _gram(vectors: DataFrame, length: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(block: np.ndarray) -> np.ndarray:
        changed = change(block)
        return changed.T @ changed

    cells = _total(vectors, length, products, "double")
    return cells.reshape(round(len(cells) ** 0.5), -1)


def _factor(gram: np.ndarray, shifted: bool, rows: int) -> np.ndarray:
    size, largest = len(gram), np.linalg.norm(gram, 2)
    shift = 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps / 2 * largest if shifted else 0.0
    return np.linalg.cholesky(gram + min(shift, largest) * np.eye(size)).T


def comparable_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """``rows`` whose vector has the most frequent length (of equally frequent ones the greatest), and that length."""
    lengths = rows.groupBy(F.size(vector).alias("length")).count().filter("length > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = common["length"] if common else 0
    return rows.filter(F.size(vector) == length) if length else rows.limit(0), length


def fit_whitening(rows: DataFrame, vector: str, most: int | None = None) -> Whitening:
    """The ``most`` components (default: all) with the greatest variance, fitted to every row.

    ``vector`` is an array of longs without nulls, of one length (see
    ``comparable_vectors``). Repeated rows count as often as they occur.
    Directions in which the vectors don't differ are no components, so equal
    vectors, a single one, or an empty table give none. The table is read once
    per pass; pass one that is cheap to read.
    """
    first = rows.select(F.size(vector)).first()
    vectors, length = rows.select(vector), first[0] if first else 0
    if not length:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    totals = _total(vectors, length, lambda b: np.append(b.sum(axis=0), len(b)), "long")
    count, sums = int(totals[-1]), [int(s) for s in totals[:-1]]
    plain = Whitening(count, sums, np.eye(length), np.ones(length), float(length))

    gram = _gram(vectors, length, plain.centred)
    spread = np.trace(gram)
    if spread == 0:
        return Whitening(count, sums, np.zeros((length, 0)), np.zeros(0), 0.0)
    factor = _factor(gram, True, count)
    for _ in range(MOST_PASSES - 1):
        gram = _gram(vectors, length, lambda b, r=factor: np.linalg.solve(r.T, plain.centred(b).T).T)
        sizes = np.linalg.eigvalsh(gram)
        # What has no spread at all stays zero in every pass.
        real = sizes[sizes > np.finfo(float).eps ** 2]
        if np.abs(real - 1).max() <= ORTHOGONAL * length:
            break
        factor = _factor(gram, sizes[0] < WIDE * sizes[-1], count) @ factor
    _, values, directions = np.linalg.svd(factor)
    found = min(int((values > LEAST_SPREAD * values[0]).sum()), most or length)
    return Whitening(count, sums, directions[:found].T, values[:found] ** 2 / count, spread / count)


def whitening_error(rows: DataFrame, vector: str, fit: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: the largest difference of an entry."""
    if not len(fit.variances):
        return 0.0
    # A column of ones adds the sums of the components, which give their means.
    sums = _gram(rows.select(vector), len(fit.sums), lambda b: np.column_stack([fit.project(b), np.ones(len(b))])) / fit.rows
    means = sums[-1, :-1]
    return float(np.abs(sums[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max())


def whiten(rows: DataFrame, vector: str, fit: Whitening) -> DataFrame:
    """``rows`` with the array ``whitened``, replacing a column of that name: one double per component of the fit."""
    rows = rows.select(*[c for c in rows.columns if c != "whitened"])
    at, length, found = rows.columns.index(vector), len(fit.sums), len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            blocks = [fit.project(b) for b in _blocks(batch.column(at), length)] if found else []
            values = np.concatenate(blocks).ravel() if blocks else np.zeros(0)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(values))], [*batch.schema.names, "whitened"]
            )

    return rows.mapInArrow(project, T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
