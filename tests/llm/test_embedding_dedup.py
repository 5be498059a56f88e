"""Vector links against all pairs."""

import os

import numpy as np

from warchest.llm import embedding_dedup
from warchest.llm.embedding_dedup import similar_vectors


def by_hand(rows, threshold=0.9):
    good = [k for k, (_, v) in enumerate(rows) if v and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    size = np.array([len(rows[k][1]) for k in good])
    x = np.zeros((len(good), size.max()))
    for place, k in enumerate(good):
        x[place, : size[place]] = rows[k][1]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= threshold) & (size[:, None] == size)
    np.fill_diagonal(near, False)
    group = np.array([rows[k][0] for k in good])
    for _ in range(len(good)):
        group = np.minimum(group, np.where(near, group[None], 10**9).min(axis=1))
    found = {k: (int(n), int(g)) for k, n, g in zip(good, near.sum(axis=1), group)}
    return sorted((row[0], *found.get(k, (0, row[0]))) for k, row in enumerate(rows))


def made_up_vectors():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(40, 8))
    x = base[rng.integers(0, 40, 300)] + rng.normal(size=(300, 8)) * 0.25
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    rows += [(300 + k, rows[0][1]) for k in range(5)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 3, [float("inf")] * 8]
    rows += [(600 + k, v[:5].tolist()) for k, v in enumerate(x[:60])]  # a second length
    return rows + [(400 + k, v) for k, v in enumerate(odd)] + [(500, [2 * c for c in rows[3][1]]), (3, rows[9][1])]


def test_equals_all_pairs_with_one_list(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = similar_vectors(df).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == by_hand(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert similar_vectors(df.limit(0)).count() == 0


def test_dense_group_over_many_lists_and_shelves(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LIST_SIZE", 20)
    monkeypatch.setattr(embedding_dedup, "SHELF_BYTES", 60 * 8 * 8)
    monkeypatch.setattr(embedding_dedup, "GROUP", 3)
    rng = np.random.default_rng(3)
    dense = np.eye(8)[0] + rng.normal(size=(701, 8)) * 0.1  # the last shelf has room for a single vector
    rows = [(k, v.tolist()) for k, v in enumerate(np.r_[dense, rng.normal(size=(300, 8))])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    expected = by_hand(rows)
    assert sum(n > 500 for _, n, _ in expected) > 300
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in similar_vectors(df).collect()) == expected


def test_near_copies_of_given_vectors(spark, data_root, monkeypatch):
    """Given vectors with made-up near copies, so that there are links to find."""
    monkeypatch.setattr(embedding_dedup, "LIST_SIZE", 50)
    given = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet")).orderBy("vec_id").collect()
    x = np.array([r.embedding for r in given], float)
    noise = np.random.default_rng(1).normal(size=(900, x.shape[1])) * 0.2 * np.abs(x).mean()
    x = np.r_[x, x[np.arange(900) % 300] + noise]
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert links.sum() > 1000
    assert {r.vec_id: r.n_links for r in similar_vectors(df.repartition(4)).collect()} == dict(enumerate(links.tolist()))
