"""The prefix trie against one built from a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reelhouse.llm.prefix_trie import Parentheses, prefix_trie

SCHEMA = "conv_id int, turns array<struct<role: string, text: string>>, depth string"


def _dictionary_trie(rows):
    nodes = {}
    for conv_id, turns, _ in rows:
        if conv_id is not None:
            turns = tuple((role or "", text or "") for role, text in turns or [])
            for d in range(len(turns) + 1):
                nodes.setdefault(turns[:d], []).append((conv_id, d == len(turns)))
    found = []
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(str(i) for i, last in sorted(members) if last)
        found.append((
            min(members)[0], len(node), min(nodes[node[:-1]])[0] if node else None, len(members), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in parents for n in below), sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def _rows(seed: int):
    """Made-up conversations from few distinct turns, so that many beginnings are shared."""
    pick = random.Random(seed)
    rows = [(i, [(pick.choice(["user", "assistant"]), pick.choice(["a", "bé", "ccc"])) for _ in range(pick.randint(0, 5))], "x") for i in range(60)]
    rows += [(100 + i, rows[7][1], "x") for i in range(20)] + [rows[3], rows[3], (None, rows[3][1], "x"), (200, None, "x")]
    rows += [(201, [(None, None)], "x"), (202, [("", "")], "x"), (203, [("us", "er")], "x"), (204, [("user", "")], "x")]
    return rows + [(300 + i, [("user", "a")] * 90 + [("user", str(i))] * i, None) for i in range(3)]


@pytest.mark.parametrize("shards", [None, 1, 3, 40])
def test_equals_a_dictionary_of_beginnings(spark, shards):
    rows = _rows(shards or 0)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), shards).collect()
    assert sorted((tuple(r) for r in found), key=str) == _dictionary_trie(rows)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_findclose_matches_a_stack():
    pick = random.Random(1)
    for size in (1, 40, 3000):
        signs, height = [1], 1
        while len(signs) < size:
            step = 1 if height == 1 or pick.random() < 0.55 else -1
            signs.append(step)
            height += step
        signs += [-1] * height
        stack, close = [], {}
        for i, s in enumerate(signs):
            if s == 1:
                stack.append(i)
            else:
                close[stack.pop()] = i
        opens = np.flatnonzero(np.array(signs) == 1)
        assert Parentheses(np.array(signs)).findclose(opens).tolist() == [close[i] for i in opens.tolist()]
