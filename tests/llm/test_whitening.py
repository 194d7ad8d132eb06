"""Whitened components against NumPy's eigenvectors of the covariance matrix, on vectors that the test makes up."""

import os

import numpy as np
from pyspark.sql import functions as F

from lcalens.llm.queries import whitened_embeddings
from lcalens.llm.whitening import comparable_vectors, fit_whitening, whiten, whitening_error

COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def check(found: list, x: np.ndarray, most: int) -> None:
    """Compare rows of the query with the components of ``x``, one row per vector id."""
    n = len(x)
    centred = (n * x - x.sum(axis=0)).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    wanted = centred @ vectors / np.sqrt(values)
    got = np.zeros_like(wanted)
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n
        assert r["deviation"] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert np.isclose(r["explained"], values[r["component"] - 1] / np.trace(centred.T @ centred / n), rtol=1e-9)
        assert r["identity_error"] < 1e-10
    assert len(found) == wanted.size
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.abs(got * signs - wanted).max() < 1e-8


def test_components_are_those_of_the_covariance_matrix(spark, scratch):
    draw = np.random.default_rng(3)
    spread = np.geomspace(3, 0.3, 40)
    vectors = (draw.normal(size=(400, 40)) * spread).astype(np.float32)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    # Made-up faults: no vector, a missing entry, and entries that are no finite numbers.
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] + [0.0] * 39), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    table.repartition(4).write.parquet(os.path.join(scratch, "embeddings.parquet"))
    found = whitened_embeddings(spark, scratch)
    assert found.columns == COLUMNS
    check(found.collect(), np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000, 32)


def whole(spark, x: np.ndarray):
    return spark.createDataFrame([(i, [int(c) for c in v]) for i, v in enumerate(x)], "id long, v array<long>").repartition(3)


def test_directions_without_spread_are_no_components(spark):
    draw = np.random.default_rng(5)
    x = draw.integers(-50, 50, size=(200, 6)) + 10**12
    # One dimension never changes, and one is the sum of two others.
    x[:, 2] = 7
    x[:, 5] = x[:, 0] + x[:, 1]
    rows = whole(spark, x)
    fit = fit_whitening(rows, "v")
    assert len(fit.variances) == 4
    assert whitening_error(rows, "v", fit) < 1e-10


def test_very_uneven_spreads_are_told_apart(spark):
    draw = np.random.default_rng(6)
    x = np.round(draw.normal(size=(500, 5)) * [1e9, 1e6, 1e4, 100, 3]).astype(np.int64)
    rows = whole(spark, x)
    fit = fit_whitening(rows, "v")
    assert len(fit.variances) == 5 and whitening_error(rows, "v", fit) < 1e-6
    assert np.allclose(np.sqrt(fit.variances), x.std(axis=0), rtol=0.2)


def test_equal_single_and_missing_vectors_have_no_components(spark, scratch):
    for x in (np.full((5, 3), 9), np.full((1, 3), 9)):
        rows = whole(spark, x)
        fit = fit_whitening(rows, "v")
        assert len(fit.variances) == 0 and whitening_error(rows, "v", fit) == 0
        assert [r["whitened"] for r in whiten(rows, "v", fit).collect()] == [[]] * len(x)
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(os.path.join(scratch, "embeddings.parquet"))
    found = whitened_embeddings(spark, scratch)
    assert found.columns == COLUMNS and found.collect() == []


def test_repeated_rows_lengths_and_clashing_names(spark):
    rows = spark.createDataFrame([([1, 2],), ([1, 2],), ([4, 0],), ([3],), ([1, 2, 3],)], "v array<long>").withColumn("whitened", F.lit("x"))
    same, length = comparable_vectors(rows, "v")
    assert length == 2
    fit = fit_whitening(same, "v")
    assert fit.rows == 3 and fit.sums == [6, 4]
    found = sorted((r["v"], r["whitened"][0]) for r in whiten(same, "v", fit).collect())
    assert found[0] == found[1] and np.isclose(sum(w * w for _, w in found) / 3, 1)
