"""Whitened vectors against a dense eigendecomposition, and the eigenvalue search on hard matrices."""

import numpy as np

from warchest.llm.whitening import count_above, leading_components, whiten


def test_leading_components_of_hard_matrices():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    close = turn @ np.diag([5, 5 - 1e-9, 5 - 2e-9, *range(9)]) @ turn.T
    for matrix in (close, np.eye(6) * 3, np.zeros((5, 5)), np.diag([2.0, 2, 1, 0, 0]), np.array([[4.0]]),
                   np.ones((7, 7)), turn @ np.diag([1e12, 1, 1e-3, *np.zeros(9)]) @ turn.T):
        count = min(4, len(matrix))
        values, vectors = leading_components(matrix, count)
        scale = max(np.abs(matrix).max(), 1e-300)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12 * scale, rtol=0)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * scale, rtol=0)
        assert np.allclose(vectors @ vectors.T, np.eye(count), atol=1e-12)
    assert [count_above(np.diag([3.0, 1, -2]), s) for s in (-3, 0, 2, 4)] == [3, 2, 1, 0]


def plain(rows, components=4):
    """(id, component) -> n, deviation, |whitened|, explained of vectors of one length."""
    x = [(k, [int(np.floor(256 * c)) for c in v]) for k, v in rows]
    fit = np.array(sorted({tuple(v) for _, v in x}), float)
    sums, n = [sum(int(c) for c in column) for column in fit.T], len(fit)
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors.T[::-1][:components]
    out = {}
    for k, v in x:
        deviation = sum((n * c - s) ** 2 for c, s in zip(v, sums))
        white = np.abs((np.array(v) - fit.mean(axis=0)) @ vectors.T / np.sqrt(values))
        for c in range(components):
            out[k, c + 1] = n, deviation, white[c], values[c] * n / (centred**2).sum()
    return out


def test_equals_dense_decomposition(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 8)) * [3, 2.5, 2, 1.5, 1, 1, 0.5, 0.2] + 5
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(500 + k, x[0].tolist()) for k in range(30)]
    odd = [(600, None), (601, []), (602, [None] * 8), (603, [float("nan")] * 8), (604, [1.0] * 7 + [float("inf")]),
           (605, [1e300] * 8)]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<double>, id string")
    expected = plain(rows)
    got = whiten(df.repartition(5)).collect()
    assert len(got) == len(expected)
    for r in got:
        n, deviation, white, share = expected[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - white) < 1e-8 and abs(r.explained - share) < 1e-12


def test_lengths_and_missing_variance(spark):
    rows = [(k, [float(k % 5), float(k // 5)]) for k in range(25)] + [(None, [1.0, 1.0, 1.0]), (7, [1.0, 1.0, 1.0])]
    rows += [(30, [2.0**54])] + [(31, [-(2.0**54)])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    pairs = got.where("n = 25").collect()
    assert len(pairs) == 50 and abs(sum(r.explained for r in pairs) - 25) < 1e-9
    same = got.where("n = 1").collect()
    assert len(same) == 6 and {(r.whitened, r.explained, r.identity_error, r.deviation) for r in same} == {
        (None, 0.0, None, 0)}
    far = got.where("n = 2").collect()
    assert sorted(r.whitened for r in far) == [-1, 1] and {r.deviation for r in far} == {None}
    assert whiten(got.limit(0).selectExpr("vec_id", "array(whitened) as embedding")).count() == 0
