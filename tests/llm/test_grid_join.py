"""The similarity join of embeddings against all pairs."""

from __future__ import annotations

import numpy as np

from keyjoin.llm import grid_join

ROWS = "vec_id long, embedding array<float>, n_links int"


def all_pairs(rows, least):
    """``(vec_id, links, component, kept)`` of each row, by comparing every pair."""
    usable = [k for k, (_, v, _) in enumerate(rows) if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]
    points = np.array([rows[k][1] for k in usable], np.float32).astype(float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    near = points @ points.T >= least
    group = np.arange(len(usable))
    for a, b in zip(*np.nonzero(near)):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    out = [(i, 0, i, True) for k, (i, _, _) in enumerate(rows) if k not in set(usable)]
    for at, k in enumerate(usable):
        ids = [rows[usable[j]][0] for j in np.flatnonzero(group == group[at])]
        least_id = min((i for i in ids if i is not None), default=None)
        out.append((rows[k][0], int(near[at].sum()) - 1, least_id, rows[k][0] == least_id))
    return sorted(out, key=str)


def compare(spark, rows, parts=4):
    found = grid_join.near_vectors(spark.createDataFrame(rows, ROWS).repartition(parts))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == all_pairs(rows, grid_join.LEAST_COSINE)


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    # Small blocks, so that intervals are joined over several levels.
    monkeypatch.setattr(grid_join, "BLOCK_BITS", 4)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 8))
    chain = [[np.cos(t), np.sin(t), *[0] * 6] for t in np.arange(0, 3, 0.25)]
    hot = centres[0] + 0.05 * rng.standard_normal((250, 8))
    loose = centres[rng.integers(0, 60, 300)] + 0.15 * rng.standard_normal((300, 8))
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate([*loose, *hot, *chain])]
    rows += [(i + 1000, v, 1) for i, v, _ in rows[:30]] + [(i + 2000, [3 * x for x in v], 1) for i, v, _ in rows[:9]]
    compare(spark, rows)


def test_halved_intervals_find_every_link(monkeypatch):
    monkeypatch.setattr(grid_join, "LEAF", 8)
    rng = np.random.default_rng(4)
    points = grid_join.unit(np.repeat(rng.standard_normal((40, 8)), 5, axis=0) + 0.1 * rng.standard_normal((200, 8)))
    points = points[np.lexsort(np.floor(points[:, :3] / 0.3).T[::-1])]
    near = points @ points.T >= 0.95
    np.fill_diagonal(near, False)
    piece = grid_join.Piece(points, points[:, :3], np.ones(200, int), np.arange(200), 0.95)
    piece.join(slice(0, 200), slice(0, 200))
    assert (piece.links == near.sum(axis=1)).all()
    halves = grid_join.Piece(points, points[:, :3], np.arange(1, 201), np.arange(200), 0.95)
    halves.join(slice(0, 90), slice(90, 200))
    near[:90, :90] = near[90:, 90:] = False
    assert (halves.links == near @ np.arange(1, 201)).all()


def test_odd_vectors(spark):
    one = [1.0] * 8
    rows = [(1, one, 1), (1, one, 1), (None, one, 1), (4, None, 1), (5, [], 1), (6, [0.0] * 8, 1), (7, [1.0], 1)]
    rows += [(8, [None] + one[1:], 1), (9, [float("inf")] * 8, 1), (10, [1e-30] * 8, 1), (11, [1e30] * 8, 1), (None, None, 1)]
    found = grid_join.near_vectors(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.n_links, r.component_id, r.kept) for r in found if r.component_id == 1) == [
        (4, 1, False), (4, 1, False), (4, 1, False), (4, 1, True), (4, 1, True)
    ]
    assert {(r.vec_id, r.n_links, r.kept) for r in found if r.component_id != 1} == {
        (i, 0, True) for i in (4, 5, 6, 7, 8, 9, None)
    }
    assert grid_join.near_vectors(spark.createDataFrame([], ROWS)).collect() == []
