"""Whitened embeddings against a plain eigen decomposition. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendscope.llm import whitening
from trendscope.llm.spectrum import count_above, leading_eigenvectors


@pytest.mark.parametrize("seed", range(12))
def test_eigenvectors_of_close_equal_and_missing_eigenvalues(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 30))
    turned, _ = np.linalg.qr(rng.standard_normal((size, size)))
    spectrum = rng.choice([0.0, 1.0, 1.0, 1 + 1e-9, 2.5, 100.0], size)
    matrix = (turned * spectrum) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenvectors(matrix, 8)
    expected = np.sort(spectrum[spectrum > 0])[::-1][:8]
    assert np.allclose(values, expected, atol=1e-11)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9)


def test_counts_need_no_large_diagonal():
    matrix = np.array([[0.0, 3, 0], [3, 0, 0], [0, 0, 0]])
    assert [count_above(matrix, s) for s in (-4, -1, 0, 1, 4)] == [3, 2, 1, 1, 0]


def plain_whitening(vectors: list, components: int):
    x = np.array([np.floor(64 * np.array(v, float)).astype(np.int64) + 1_000_000 for v in vectors])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    white = ((n * x - sums) / n) @ axes[:, :components] / np.sqrt(values[:components])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, values[:components] / values.sum()


def test_rows_equal_plain_whitening(spark):
    rng = np.random.default_rng(2)
    # A common offset far larger than the spread, copies, and vectors that are to be left out.
    good = (5000 + rng.standard_normal((300, 20)) * np.linspace(1, 6, 20)).astype(np.float32).tolist()
    good += [good[0]] * 200
    odd = [None, [], [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    rows = list(enumerate(good + odd))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(6)
    extra = {name: F.lit("extra") for name in ("x", "n", "component", "whitened")}
    found = whitening.whiten_embeddings(frame.withColumns(extra)).toPandas().sort_values(["vec_id", "component"])
    n, deviation, white, explained = plain_whitening(good, 16)
    assert len(found) == 16 * len(good) and set(found["n"]) == {n}
    of_rows = lambda column: found[column].to_numpy().reshape(-1, 16)
    assert (of_rows("component") == np.arange(1, 17)).all()
    assert (of_rows("deviation") == deviation[:, None]).all()
    signs = np.sign((of_rows("whitened") * white).sum(axis=0))
    assert np.allclose(of_rows("whitened") * signs, white, atol=1e-9)
    assert np.allclose(of_rows("explained"), explained, rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_tables_without_variance_have_no_components(spark):
    kind = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found = whitening.whiten_embeddings(spark.createDataFrame(rows, kind))
        assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]


def test_fewer_components_than_asked_for_and_huge_entries(spark):
    rows = [(1, [0.0, 1.0, 1e30]), (2, [1.0, 1.0, 0.0]), (3, [2.0, 1.0, 1e30])]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(row.vec_id, row.component) for row in found} >= {(1, 1), (2, 1), (3, 1)}
    assert all(row.deviation is None for row in found)
