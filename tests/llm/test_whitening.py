"""Whitened components against a dense computation, and eigenvectors against matrices built from known ones."""

from fractions import Fraction

import numpy as np
import pytest

from spinlog.llm import queries
from spinlog.llm.whitening import eigenvectors, whiten


@pytest.mark.parametrize("values", [
    np.linspace(1, 100, 24),
    np.r_[5 + 1e-6 * np.arange(8), np.arange(10, 26)],  # a cluster
    np.r_[1e-6 * np.arange(1, 13), 1e3 * np.arange(1, 13)],  # far below single precision
])
def test_eigenvectors_to_double_precision(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((24, 24)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (3 * np.eye(24) - basis.T @ basis) / 2
    found, vectors = eigenvectors((basis * values.astype(np.longdouble)) @ basis.T)
    order = np.argsort(-values)
    signs = np.sign((basis[:, order] * vectors).sum(axis=0))
    assert np.abs(found - values[order]).max() < 1e-15 * values.max()
    assert np.abs(basis[:, order] * signs - vectors).max() < 1e-9


def test_equal_eigenvalues_give_a_basis():
    values, vectors = eigenvectors(np.eye(6) * 3)
    assert values.tolist() == [3] * 6 and np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-15)


def test_equals_dense_computation(spark):
    random = np.random.default_rng(2)
    entries = np.floor(random.standard_normal((300, 6)) * [9, 7, 5, 3, 2, 0] * 64).astype(int) + 1_000_000
    entries[7, 0] += 10 ** 9  # one far entry needs more than one limb
    rows = [(i, x.tolist()) for i, x in enumerate(entries)]
    odd = [(900, None), (901, []), (902, [1, None, 2, 3, 4, 5]), (903, [1, 2])]
    table = spark.createDataFrame([(*r, 0.5, "x") for r in rows + odd],
                                  "vec_id long, vector array<long>, whitened double, i string").repartition(5)
    got = whiten(table, components=8).collect()
    n, sums = len(entries), [int(x) for x in entries.sum(axis=0)]
    deviations = [sum((n * int(x) - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in entries]
    assert {(r.vec_id, r.deviation) for r in got} == set(enumerate(deviations))
    # The last dimension is constant, so it has no component.
    assert len(got) == n * 5 and {r.component for r in got} == {1, 2, 3, 4, 5}
    values = np.zeros((n, 5))
    for r in got:
        values[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
    assert np.allclose(values.T @ values / n, np.eye(5), atol=1e-9)
    centred = np.array([[float(int(x) - Fraction(s, n)) for x, s in zip(row, sums, strict=True)] for row in entries])
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(np.maximum(variances, 1e-9)))[:, :0:-1]
    assert np.allclose(np.abs(values), np.abs(expected), atol=1e-6)
    explained = {r.component: r.explained for r in got}
    assert np.allclose([explained[i] for i in range(1, 6)], variances[:0:-1] / variances.sum())


def test_tables_without_spread(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, [3, 4])], [(i, [3, 4]) for i in range(9)], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0


def test_embeddings(spark, odd):
    table = queries.whitened_embeddings(spark, odd)
    found = table.selectExpr("count(*)", "count(distinct vec_id)", "max(identity_error)", "min(deviation)", "max(n)").first()
    assert found[0] == 32 * found[4] and found[2] < 1e-9 and found[3] > 0
    assert dict(table.dtypes)["deviation"] == "bigint"
