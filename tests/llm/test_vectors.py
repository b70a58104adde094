"""Clusters and nearest vectors against plain numpy versions, on small made-up vectors."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tarmac.llm import centroids, nearest_vectors
from tarmac.llm.neighbour_graph import NeighbourGraph
from tarmac.session import read_table


def _rows(n: int, size: int, seed: int = 1) -> list[tuple]:
    """Made-up vectors of very different norms, with copies and odd rows."""
    draw = np.random.default_rng(seed)
    vectors = (draw.normal(size=(n, size)) * draw.choice([0.01, 1, 1, 300], size=(n, 1))).astype(np.float32).tolist()
    vectors[5:40] = [vectors[5]] * 35
    rows = [(i, v, "own") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size, [1.0]]
    return rows + rows[:3] + [(n + i, v, None) for i, v in enumerate(odd)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, distance string").repartition(3)


def _usable(rows: list[tuple], size: int) -> list[tuple]:
    return [(i, v) for i, v, _ in rows if v and len(v) == size and None not in v and np.isfinite(v).all()]


@pytest.mark.parametrize("clusters", [7, 1000])
def test_clusters_equal_plain_rounds(spark, clusters):
    rows = _rows(120, 4)
    whole = centroids.whole_vectors(_frame(spark, rows), dimensions=4)
    learned = centroids.learn_centroids(whole, clusters=clusters, rounds=3)
    found = centroids.nearest_centroid(whole, learned)
    assert found.columns == ["vec_id", "embedding", "distance", "whole", "found"]

    plain = _usable(rows, 4)
    points = np.floor(256 * np.array([v for _, v in plain], dtype=float)).astype(int)
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), p.tolist()) for (i, _), p in zip(plain, points))
    middles = np.array([p for _, p in order[:clusters]])

    def distances():
        return ((points[:, None] - middles) ** 2).sum(axis=2)

    for _ in range(3):
        place = distances().argmin(axis=1)
        middles = np.array([points[place == c].sum(axis=0) // max((place == c).sum(), 1) if (place == c).any() else m
                            for c, m in enumerate(middles)])
    assert learned == middles.tolist()
    want = sorted(zip([i for i, _ in plain], distances().argmin(axis=1).tolist(), distances().min(axis=1).tolist()))
    assert sorted((r.vec_id, r.found.cluster, r.found.distance) for r in found.collect()) == want


def test_clusters_without_vectors_and_of_huge_ones(spark):
    none = centroids.whole_vectors(_frame(spark, _rows(50, 4)).limit(0), dimensions=4)
    assert centroids.learn_centroids(none) == [] and centroids.nearest_centroid(none, []).count() == 0
    huge = _frame(spark, [(1, [3e38] * 64, ""), (2, [-3e38] * 64, "")])
    whole = centroids.whole_vectors(huge)
    found = centroids.nearest_centroid(whole, [[centroids.MOST] * 64]).collect()
    assert sorted(r.found.distance for r in found) == [0, 64 * (2 * centroids.MOST) ** 2]


def _nearest(rows: list[tuple], queries: set[int], size: int, k: int) -> dict[int, list[tuple]]:
    usable = sorted({(i, tuple(v)) for i, v in _usable(rows, size) if any(v)})
    ids, vectors = np.array([i for i, _ in usable]), np.array([v for _, v in usable], dtype=float)
    out = {}
    for i, vector in usable:
        if i in queries:
            scores = (vectors * np.array(vector)).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def test_few_vectors_are_all_found_in_order(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARD_VECTORS", 40)
    rows = _rows(150, 6)
    frame = _frame(spark, rows)
    found = nearest_vectors.nearest_vectors(frame.where("vec_id % 5 = 0"), frame, k=10)
    got: dict[int, list[tuple]] = {}
    for row in sorted(found.collect()):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    want = _nearest(rows, set(range(0, 1000, 5)), 6, 10)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in want.items()}
    assert all(np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=1e-12) for q in want)
    assert nearest_vectors.nearest_vectors(frame, frame.limit(0)).count() == 0
    assert nearest_vectors.nearest_vectors(frame.limit(0), frame).count() == 0


def test_most_true_neighbours_are_found(spark, data_root):
    tables = str(data_root / "sf0.1")
    vectors = read_table(spark, tables, "embeddings")
    rows = [(r.vec_id, r.embedding, None) for r in vectors.collect()]
    queries = {i for i, _, _ in rows if i % 20 == 0}
    want = _nearest(rows, queries, 64, 20)
    got = {(r.query_id, r.vec_id) for r in nearest_vectors.embedding_neighbours(spark, tables).collect()}
    true = {(q, i) for q, near in want.items() for i, _ in near}
    assert len(got) == len(true) and len(got & true) >= 0.95 * len(true)


def test_graph_finds_near_points_in_larger_sets():
    draw = np.random.default_rng(random.Random(4).randrange(100))
    points = draw.normal(size=(3000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    found, _ = NeighbourGraph(points).search(points[:200].astype(np.float32), 64)
    true = np.argsort(-points[:200] @ points.T, axis=1)[:, :20]
    assert np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) > 0.95
