"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from reelhouse.llm import passages, simhash
from reelhouse.llm.blocks import pack, planes, unpack
from tests.llm.rows import SCHEMA, documents, lower, sentence, words


def _fingerprint(text):
    w = words(lower(text))
    shingles = [" ".join(w[i : i + 4]) for i in range(len(w) - 3)] or [" ".join(w)][: len(w)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(values: dict[int, int], radius: int) -> dict[int, int]:
    found = {i: i for i in values}
    for _ in values:
        for i, a in values.items():
            found[i] = min(found[j] for j, b in values.items() if (a ^ b).bit_count() <= radius)
    return found


def test_near_duplicates_equal_brute_force(spark):
    docs = documents(spark)
    expected = {r.doc_id: _fingerprint(r.text) for r in docs.collect()}
    classes = _classes(expected, 4)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (v, classes[i]) for i, v in expected.items()}
    assert {r.doc_id for r in simhash.one_of_each(docs).collect()} == set(classes.values())


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 2)
    docs = documents(spark)
    classes = _classes({r.doc_id: _fingerprint(r.text) for r in docs.collect()}, 4)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == classes


def test_near_groups_equal_all_pairs():
    pick = np.random.default_rng(5)
    centres = pick.integers(0, 1 << 64, 40, dtype=np.uint64)
    values = np.array([c ^ np.uint64(sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 5), replace=False))) for c in centres for _ in range(40)], np.uint64)
    values = values[np.argsort(np.bitwise_count(values), kind="stable")]
    labels = simhash.near_groups(values)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    assert all(len(set(labels[row])) == 1 for row in near)
    assert all((labels[np.flatnonzero(near[i])] == labels[i]).all() for i in range(len(values)))


def test_rows_without_an_id_and_empty_tables(spark):
    text = "some words that stand in three rows"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "alone")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == [(4, 4), (4, 4), (None, 4), (None, None)]
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == passages.remove_repeated_passages(empty).count() == 0


def _cut(rows: dict[int, list[str]], n: int) -> dict[int, list[str]]:
    first: dict[tuple, int] = {}
    for i in sorted(rows):
        for k in range(len(rows[i]) - n + 1):
            first.setdefault(tuple(rows[i][k : k + n]), i)
    kept = {}
    for i, w in rows.items():
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < i for j in range(k, k + n)}
        kept[i] = [x for j, x in enumerate(w) if j not in gone]
    return kept


def test_repeated_passages_equal_brute_force(spark):
    docs = documents(spark)
    rows = {r.doc_id: words(r.text) for r in docs.collect()}
    expected = _cut(rows, 13)
    for block_bytes in (300, 1 << 20):
        found = passages.remove_repeated_passages(docs, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in found} == {i: (len(w), len(w) - len(expected[i]), expected[i]) for i, w in rows.items()}
    assert found[0].asDict().keys() == {*docs.columns, "n_removed"}
    assert {r.doc_id for r in passages.cut_repeated_passages(docs).collect()} == {i for i, w in rows.items() if expected[i] or not w}


def test_one_row_of_each_component_stays(spark):
    """Rows that repeat, share an id or have none leave no copies."""
    first, second, third, fourth = (sentence(i, 50) for i in range(20, 24))
    rows = [(1, first, "a"), (1, first, "a"), (2, first, "a"), (1, second, "b"), (3, second, "a"), (None, third, "a"), (None, third, "a"), (None, third, "b"), (None, first, "a"), (None, fourth, None), (5, fourth, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [tuple(r) for r in simhash.one_of_each(docs).collect()]
    assert sorted(r[:2] for r in found if r[0]) == sorted([(1, first), (1, second), (5, fourth)])
    assert [r[1] for r in found if r[0] is None] == [third]
    assert set(found) <= set(rows)
    again = simhash.one_of_each(docs.orderBy("source", F.desc("text"))).collect()
    assert {tuple(r) for r in again} == set(found)


def test_windows_that_share_one_hash_are_told_apart():
    """Three blocks send the same first hash; only two of them also agree in the second one."""
    def sent(block: int, check: int, first: int) -> dict:
        columns = {"hashes": np.array([7, 9], np.uint64), "checks": np.array([check, block], np.uint32), "firsts": np.array([first, first])}
        return {"shard": 0, "block": block, "hashes": pack(columns["hashes"]), "checks": planes(columns["checks"]), "firsts": planes(columns["firsts"])}

    answer = passages._group_exactly(pa.Table.from_pylist([sent(0, 1, 10), sent(1, 2, 20), sent(2, 2, 30)])).to_pylist()
    assert {r["block"]: unpack(r["cells"]).tolist() for r in answer} == {0: [], 1: [], 2: [7]}
