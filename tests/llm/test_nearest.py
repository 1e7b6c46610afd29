"""Nearest neighbours over several rounds, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import nearest


def recall(spark, vectors, k=20):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, len(vectors), 20))
    hits = 0
    for query, ranked in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        assert sorted(ranked) == list(range(1, k + 1))
        order = [(-ranked[rank][1], ranked[rank][0]) for rank in sorted(ranked)]
        assert order == sorted(order)
        assert all(i != query and s == pytest.approx(scores[i]) for i, s in ranked.values())
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(len(vectors)), -scores))[:k]) & {i for i, _ in ranked.values()})
    return hits / len(found) / k


@pytest.mark.parametrize("size", [1000, 4000])
def test_most_true_neighbours_are_found_at_any_size(spark, monkeypatch, size):
    monkeypatch.setattr(nearest, "FIRST", 200)
    monkeypatch.setattr(nearest, "BLOCK", 256)
    random = np.random.default_rng(size)
    vectors = random.standard_normal((size, 32)) + 1.5 * random.standard_normal((20, 32))[random.integers(0, 20, size)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert recall(spark, vectors) >= 0.9


def test_equal_vectors_are_ranked_by_id_in_every_round(spark, monkeypatch):
    monkeypatch.setattr(nearest, "FIRST", 30)
    monkeypatch.setattr(nearest, "BLOCK", 16)
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(400)], "vec_id long, embedding array<double>")
    rows = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5).collect()
    assert {(r.query_id, r.rank): r.vec_id for r in rows} == {
        (q, rank): vec for q in range(0, 400, 20) for rank, vec in enumerate([i for i in range(6) if i != q][:5], 1)
    }
