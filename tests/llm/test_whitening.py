"""Whitened embeddings against numpy, on small rows made up for the tests."""

import numpy as np
import pytest

from stormwatch.llm import whitening


def _symmetric(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.geomspace(1e-9, 1e6, 30), [3.0] * 12, [5, 5, 5, 1, 1, 0, 0, 0], [7.0], [2, 2 - 1e-12, 2 - 1e-6, 1], np.zeros(4),
])
def test_leading_eigenpairs(values):
    matrix = _symmetric(np.array(values, dtype=float))
    found, vectors = whitening.leading_eigenpairs(matrix, 10)
    expected = np.sort(values)[::-1][:10]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-9 * (1e-3 + np.max(values)))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * (1 + np.max(values)))


def test_counts_match_the_spectrum():
    values = np.array([-3.0, -1, 0, 2, 2, 8])
    matrix = _symmetric(values)
    slim = whitening.tridiagonal(matrix)
    assert [whitening.eigenvalues_above(*slim, s) for s in (-4, -2, -0.5, 1, 3, 9)] == [6, 5, 4, 3, 1, 0]
    assert whitening.eigenvalues_above(np.zeros(2), np.ones(1), 0.0) == 1  # no pivot to start with


def test_whitened_table(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 5
    vectors[40:90] = vectors[40]  # one common vector
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0.0), (901, [float("nan")] * 6, 0.0), (902, [1.0, None] * 3, 0.0), (903, [], 0.0), (904, [1.0], 0.0), (905, [1e300] * 6, 0.0)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, whitened double").repartition(3)
    found = whitening.whiten(table, components=4).toPandas()
    steps = np.floor(64 * np.vstack((vectors, vectors[:1]))).astype(int) + 1_000_000
    n, sums = len(steps), steps.sum(axis=0)
    assert len(found) == 4 * n and set(found.n) == {n} and set(found.vec_id) == set(range(300))
    values, basis = np.linalg.eigh(np.cov(steps.T, bias=True))
    for component, part in found.groupby("component"):
        part = part.drop_duplicates("vec_id").sort_values("vec_id")
        assert list(part.deviation) == [int(d) for d in ((n * steps[:300] - sums) ** 2).sum(axis=1)]
        assert np.allclose(part.explained, values[-component] / values.sum(), rtol=1e-9)
        expected = (steps[:300] - sums / n) @ basis[:, -component] / values[-component] ** 0.5
        assert np.allclose(part.whitened, expected) or np.allclose(part.whitened, -expected)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-8


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 5, [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_deviations_beyond_64_bits_are_no_wrong_numbers():
    model = whitening.Whitening(10**6, np.array([10**12]), np.eye(1), np.ones(1), 1.0)
    assert model.deviations(np.array([[10**6 + 2]])) == [4 * 10**12]
    assert model.deviations(np.array([[3 * 10**10]]))[0] == (10**6 * 3 * 10**10 - 10**12) ** 2
