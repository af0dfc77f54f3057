"""Benchmark passages are found exact and edited, and clean documents are left alone."""

from __future__ import annotations

import random

from reelhouse.llm import decontamination
from tests.llm.rows import documents, sentence


def test_finds_exact_and_edited_copies(spark):
    items = spark.createDataFrame([(1, sentence(50, 30)), (2, sentence(51, 40)), (3, None), (4, ""), (5, "too short")], "item_id int, text string")
    exact, edited = sentence(50, 30).upper(), sentence(51, 40).split()
    edited[5], edited[17] = "other", "words"
    del edited[28]
    made = [(100, f"{sentence(60, 50)} {exact}, {sentence(61, 9)}"), (101, f"{sentence(62, 20)} {' '.join(edited)}"), (102, sentence(63, 500)), (103, exact[: len(exact) // 4])]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    for pass_bytes in (1 << 20, 100):
        found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items, pass_bytes=pass_bytes).collect()}
        assert found.keys() == {(100, 1), (101, 2)}
        assert (found[100, 1].score, found[100, 1].first_word, found[100, 1].last_word) == (1.0, 50, 79)
        assert 0.8 < found[101, 2].score < 1
        assert decontamination.without_leaks(docs, items, pass_bytes=pass_bytes).count() == docs.count() - 2


def test_no_items_find_nothing(spark):
    items = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.find_leaks(documents(spark), items).count() == 0


def test_short_items_and_excerpts_of_long_ones(spark):
    long_item = sentence(70, 400).split()
    items = spark.createDataFrame([(1, " ".join(long_item)), (2, "Zyx, wvu"), (3, "qqqq"), (4, "zyx wvu")], "item_id int, text string")
    made = [
        (1, f"{sentence(71, 30)} {' '.join(long_item[90:170])} {sentence(72, 30)}"),
        (2, f"{sentence(73, 30)} {' '.join(long_item[90:120])} {sentence(74, 30)}"),
        (3, "one zyx wvu two ZYX WVU"), (4, "zyx and wvu"), (5, "Qqqq"), (6, None),
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.score, r.first_word, r.last_word) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1): (0.2, 30, 109), (3, 2): (1.0, 1, 2), (3, 4): (1.0, 1, 2), (5, 3): (1.0, 0, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {2, 3, 4, 5, 6}


def _best_alignment(item: list[str], text: list[str]) -> int:
    """Smith-Waterman cell by cell: 2 for a match, -1 for a mismatch or a gap."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best


def test_equals_an_alignment_of_all_pairs(spark):
    """Copies with a growing share of changed, dropped and added words, against every item in full."""
    pick = random.Random(5)
    items = {i: sentence(200 + i, pick.randint(12, 60)) for i in range(12)}
    docs = {}
    for i in range(60):
        copy = []
        for word in items[i % 12].split():
            turn = pick.random() * 60
            copy += [] if turn < i / 4 else ["changed"] if turn < i / 2 else [word, "added"] if turn < i * 3 / 4 else [word]
        docs[i] = f"{sentence(300 + i, pick.randint(0, 40))} {' '.join(copy)} {sentence(400 + i, pick.randint(0, 40))}"
    expected = {}
    for d, text in docs.items():
        for i, item in items.items():
            share = _best_alignment(item.split(), text.split()) / (2 * len(item.split()))
            if share >= 0.5:
                expected[d, i] = share
    found = decontamination.find_leaks(spark.createDataFrame([*docs.items()], "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.score for r in found.collect()} == expected
    assert 20 < len(expected) < 60
