"""Embedding whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from keyjoin.llm import whitening

ROWS = "vec_id long, embedding array<double>, component int"


def test_updated_spectrum_is_that_of_the_summed_products():
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((200, 12)) * np.linspace(0, 4, 12)
    rows[::5] = 0
    rows[7] = rows[8]
    values, vectors = whitening.spectrum(rows, 12)
    expected = np.linalg.eigvalsh(rows.T @ rows)
    assert np.allclose(values, expected, atol=1e-12 * expected[-1])
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-12)
    assert np.allclose(vectors * values @ vectors.T, rows.T @ rows, atol=1e-12 * expected[-1])


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2]
    rows = [(i, v.tolist(), 9) for i, v in enumerate(vectors)]
    # Repeated rows, a repeated id, and rows without a usable vector; the third column clashes with a result's name.
    rows += rows[:40] + [(0, [1.0] * 6, 9), (None, [2.0] * 6, 9)]
    rows += [(900, None, 9), (901, [], 9), (902, [1.0] * 5 + [None], 9), (903, [float("nan")] * 6, 9), (904, [1.0], 9)]
    found = whitening.whiten(spark.createDataFrame(rows, ROWS).repartition(40), 3).collect()

    usable = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in rows if v and len(v) == 6 and None not in v and v[0] == v[0]]
    fit = np.unique([x for _, x in usable], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = sorted(
        (-1 if i is None else i, c + 1, n, int(((n * x - sums) ** 2).sum()), round(abs((x - sums / n) @ axes[:, -1 - c]) / values[-1 - c] ** 0.5, 8))
        for i, x in usable
        for c in range(3)
    )
    got = sorted((-1 if r.vec_id is None else r.vec_id, r.component, r.n, r.deviation, round(abs(r.whitened), 8)) for r in found)
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert np.allclose([g[4] for g in got], [e[4] for e in expected], atol=1e-7)
    assert all(abs(r.explained - values[-r.component] / values.sum()) < 1e-9 and r.identity_error < 1e-9 for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, ROWS)).collect() == []


def test_deviation_beyond_a_long_is_null():
    assert whitening._deviations(np.array([[2**40, 0], [3, 4]])) == [None, 25]
