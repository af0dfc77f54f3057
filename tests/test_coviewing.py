"""Co-viewing counts equal a brute-force pair count, also when batches split a visitor."""

from __future__ import annotations

import itertools
import random

import pandas as pd

from reelhouse.operators import coviewing
from reelhouse.operators.coviewing import media_co_viewing


def test_matches_brute_force_with_small_batches(spark):
    rng = random.Random(7)
    media = [f"m{i:02d}" for i in range(12)] + ["", "M00"]
    rows = []
    for v in range(300):
        # a few heavy visitors that watch nearly everything, many light ones
        k = len(media) if v % 50 == 0 else rng.randint(1, 3)
        for m in rng.sample(media, k):
            rows.extend([(f"v{v}", m)] * rng.randint(1, 2))
    rows.append(("", "m01"))
    df = spark.createDataFrame(rows, "visitor_key string, media_id string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r["media_a"], r["media_b"]): (r["shared_visitors"], r["visitors_a"], r["visitors_b"]) for r in media_co_viewing(df, 3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    by_visitor = {}
    for v, m in rows:
        by_visitor.setdefault(v, set()).add(m)
    viewers = {}
    for v, ms in by_visitor.items():
        for m in ms:
            viewers.setdefault(m, set()).add(v)
    expected = {}
    for a, b in itertools.combinations(sorted(viewers), 2):
        shared = len(viewers[a] & viewers[b])
        if shared:
            expected[(a, b)] = (shared, len(viewers[a]), len(viewers[b]))
    assert got == expected


def test_pairs_of_a_heavy_visitor_come_in_pieces(monkeypatch):
    monkeypatch.setattr(coviewing, "PAIRS", 1000)
    media = [f"m{i:03d}" for i in range(300)]
    rows = pd.DataFrame({"tile_a": 0, "tile_b": 0, "visitor_key": "v", "media_id": media, "in_left": True, "in_right": True})
    frames = list(coviewing._partition_pairs(iter([rows])))
    assert max(map(len, frames)) <= 1000
    assert sum(map(len, frames)) == 300 * 299 // 2
