"""Source targets and exact budgets."""

from __future__ import annotations

from collections import Counter

import pytest

from reelhouse.llm import mixing
from tests.llm.rows import SCHEMA, documents, words


def test_targets_share_what_small_sources_cannot_give(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 500), ("c", 90), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # Weights 5, 2, 1 and 5: a gives 3 * 10 and the null source nothing, so b and c share the other 570 by 2 and 1.
    assert found == {"a": 30.0, "b": pytest.approx(380), "c": pytest.approx(190), None: 0.0}


@pytest.mark.parametrize("rows_per_range", [2, 1000])
def test_budgets_are_met(spark, rows_per_range):
    docs = documents(spark)
    mixed = mixing.mix_sources(docs, rows_per_range=rows_per_range)
    rows = mixed.collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r.source] += len(words(r.text))
        taken[r.source] += r.taken
        assert r["size"] == len(words(r.text)) and 0 <= r.taken <= 3 * r["size"]
    assert len(rows) == docs.count() and all(r.source_size == sizes[r.source] for r in rows)
    assert all(abs(taken[r.source] - r.target) <= 0.5 for r in rows)
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in mixing.mix_sources(docs.repartition(5), rows_per_range=rows_per_range).collect())
    assert sum(len(words(r.text)) for r in mixing.mixed_texts(mixed).collect()) == sum(taken.values())


def test_empty_table(spark):
    assert mixing.mixed_texts(mixing.mix_sources(spark.createDataFrame([], SCHEMA))).count() == 0
