"""The search returns exactly what sorting all inner products gives."""

from __future__ import annotations

import random

import numpy as np

from fxpanes.llm import topk_search
from fxpanes.llm.topk_search import _Shelf, largest_inner_products


def sorted_products(vectors, queries, k):
    rows = set()
    for q, x in dict(queries).items():
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors if i != q)
        rows |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return sorted(rows)


def test_equals_sorting_all(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 7)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 5)
    rng = random.Random(6)
    vectors = [(i, [rng.randrange(-4, 5) for _ in range(6)]) for i in range(400)]
    vectors += [(400 + i, [1, 2, 3, 0, 0, 0]) for i in range(90)] + [(600, [10**9] * 6), (601, [-(10**9)] * 6), (602, [3, 1])]
    rows = [(i, v, "x") for i, v in vectors] + [(700, None, "x"), (701, [1, None], "x"), (None, [1] * 6, "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    queries = table.filter("vec_id % 10 = 0 or vec_id > 600")
    own = [(i, v) for i, v in vectors if i % 10 == 0 or i > 600]
    for k in (5, 600):
        got = largest_inner_products(table, queries.union(queries.limit(3)), k)
        assert sorted(tuple(r) for r in got.collect()) == sorted_products(vectors, own, k)
    assert largest_inner_products(table, queries.limit(0)).count() == 0
    assert largest_inner_products(table.limit(0), queries).count() == 0


def test_low_blocks_are_not_read():
    """A block whose bound lies below the k-th score can hold anything."""
    blocks = [(np.arange(10), np.full((10, 4), 9)), (np.arange(10, 20), np.full((10, 4), 1))]
    shelf = _Shelf(blocks)
    shelf.blocks[1] = None
    ids, scores = shelf.search(np.array([99]), np.array([[1, 1, 1, 1]]), 5)[0]
    assert ids.tolist() == [0, 1, 2, 3, 4] and set(scores) == {36}
