"""Vector searches against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from fraudlens.llm import exact_search, graph_search

NAN, INFINITE = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, one vector that a third of all rows share, and odd rows."""
    rng = np.random.default_rng(2)
    points = (rng.normal(0, 1, (12, 16))[rng.integers(0, 12, 900)] + rng.normal(0, 0.3, (900, 16))).astype(np.float32)
    points[::3] = points[0]
    rows = [(n, v.tolist(), 7) for n, v in enumerate(points)]
    odd = [(1000, None, 1), (1050, [], 1), (1100, [NAN] * 16, 1), (1150, [INFINITE] * 16, 1), (1200, [None] * 16, 1), (None, [1.0] * 16, 1)]
    return points, spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>, score int")


def test_exact_search(vectors):
    points, frame = vectors
    found = exact_search.search(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(256 * points.astype(float))
    want = []
    for n in range(0, 900, 50):
        scores = whole @ whole[n]
        order = [k for k in np.lexsort((np.arange(900), -scores)) if k != n][:5]
        want += [(n, place + 1, k, int(scores[k])) for place, k in enumerate(order)]
    assert sorted(map(tuple, found)) == want


def test_graph_search_finds_nearly_all(spark, vectors, scratch):
    points, frame = vectors
    given = frame.select("vec_id", "embedding").where("vec_id < 900")
    graph_search.build_index(given, f"{scratch}/index", 10, shard=200)
    found = graph_search.search(spark, f"{scratch}/index", given.where("vec_id % 20 = 0"), 10).collect()
    assert len(found) == 45 * 10
    hits = 0
    for n in range(0, 900, 20):
        gaps = np.sqrt(((points.astype(float) - points[n].astype(float)) ** 2).sum(1))
        order = [k for k in np.lexsort((np.arange(900), gaps)) if k != n][:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == n)
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], gaps[[k for _, k, _ in own]])
        hits += len(set(order) & {k for _, k, _ in own})
    assert hits / 450 >= 0.95


def test_few_and_no_vectors(spark, scratch):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (50, [2.0, 1.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in exact_search.search(few, few.where("vec_id = 0"), 5).collect()] == [(0, 1, 50)]
    graph_search.build_index(few, f"{scratch}/few", 3)
    assert [tuple(r)[:3] for r in graph_search.search(spark, f"{scratch}/few", few.where("vec_id = 0"), 3).collect()] == [(0, 1, 50)]
    none = few.limit(0)
    assert exact_search.search(none, none, 5).count() == 0
    graph_search.build_index(none, f"{scratch}/none", 3)
    assert graph_search.search(spark, f"{scratch}/none", none, 3).count() == 0
