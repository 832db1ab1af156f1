"""Top-k search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from shopstar.llm import vector_search


def _plain(ids: list[int], x: np.ndarray, queries: list[int], k: int) -> list[tuple[int, int, int, int]]:
    out = []
    for q in queries:
        score = x @ x[ids.index(q)]
        best = sorted((-int(s), i) for i, s in zip(ids, score, strict=True) if i != q)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("spread", [2, 400])
def test_search_matches_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 3)
    x = np.random.default_rng(spread).integers(-spread, spread, (500, 12))
    x[40:90] = x[40]  # ties
    ids = [3 * i for i in range(500)]
    vectors = spark.createDataFrame([*zip(ids, x.tolist(), strict=True), (1, None)], "id long, vector array<long>")
    found = vector_search.search_top_k(vectors, vectors.where("id % 100 = 0"), 10)
    assert sorted(map(tuple, found.collect())) == _plain(ids, x, [i for i in ids if i % 100 == 0], 10)


def test_fewer_rows_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (5, [3, 4]), (6, [-3, 0])], "id long, vector array<long>")
    found = vector_search.search_top_k(vectors, vectors.where("id = 0"), 10).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 5, 11), (0, 2, 6, -3)]
    assert vector_search.search_top_k(vectors.limit(0), vectors, 10).collect() == []


def test_only_finite_vectors_are_quantised(spark):
    rows = [([0.5, -0.0001],), (None,), ([None, 1.0],), ([float("nan")],), ([float("-inf")],)]
    found = spark.createDataFrame(rows, "v array<float>").select(vector_search.quantised("v").alias("q")).collect()
    assert [r.q for r in found] == [[512, -1], None, None, None, None]
