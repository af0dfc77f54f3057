"""Exact search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelhouse.llm import top_k
from tests.llm.rows import SCHEMA


def _brute_force(rows, asked, k, scale):
    known = {i: [math.floor(scale * x) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in asked:
        if q in known:
            scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("size", "scale"), [(4096, 64.0), (7, 64.0), (7, 3e6), (50, 1e8)])
def test_equals_all_pairs(spark, monkeypatch, size, scale):
    monkeypatch.setattr(top_k, "TILE_VECTORS", size)
    monkeypatch.setattr(top_k, "TILE_QUERIES", 2 * size)
    pick = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(pick.normal(size=(90, 6)).round(2))]
    rows += [(i, rows[5][1]) for i in range(100, 130)]
    rows += [(200, None), (201, [None, 1.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6), (204, []), (205, [0.5, -0.5]), (206, [9.0] * 7)]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = top_k.top_k(df, df.where("id % 5 = 0"), 4, scale).collect()
    assert sorted(tuple(r) for r in found) == _brute_force(rows, [i for i, _ in rows if i is not None and i % 5 == 0], 4, scale)


def test_few_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0])], "id int, vector array<float>")
    assert sorted(tuple(r) for r in top_k.top_k(df, df, 9).collect()) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert top_k.top_k(df.limit(0), df, 9).count() == top_k.top_k(df, df.limit(0), 9).count() == 0
