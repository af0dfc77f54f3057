"""Phrases against counting every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.llm.phrases import FmIndex, collocations
from tests.llm.rows import SCHEMA, documents, lower


def _brute_force(rows, longest, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        phrases, ranked = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in phrases.items():
            longer = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 50 * a for b in longer):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("longest", "block_bytes"), [(3, 1 << 20), (3, 900), (5, 2000)])
def test_equals_counting_all_sequences(spark, longest, block_bytes):
    pick = random.Random(longest)
    vocabulary = ["the", "The", "of", "été", "new", "york", "city", "x\x1cy", "-", "a,b", "end.", "\n", "so\tto", "语言"]
    rows = [(i, " ".join(pick.choice(vocabulary) for _ in range(pick.randint(0, 60))) + " new york city hall" * (i % 3), ["en", None, "", "de"][i % 4]) for i in range(120)]
    rows += [(None, None, "en"), (500, "", "en"), (500, " . ", "fr"), (501, "new york " * 400, "en"), (502, "alone", "it")]
    found = collocations(spark.createDataFrame(rows, "doc_id long, text string, lang string"), longest, 4, 15, block_bytes=block_bytes)
    assert sorted(tuple(r) for r in found.collect()) == _brute_force([r[1:] for r in rows], longest, 4, 15)


def test_odd_documents_and_no_documents(spark):
    docs = documents(spark)
    assert sorted(tuple(r) for r in collocations(docs, 3, 2, 50).collect()) == _brute_force([(r.text, r.lang) for r in docs.collect()], 3, 2, 50)
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_index_lists_every_sequence_with_its_count():
    row = np.append(np.random.default_rng(2).integers(0, 4, 400), 0)
    text = "".join(map(str, row))
    for n, (starts, sizes) in enumerate(FmIndex(row, 4).intervals(), 1):
        index = FmIndex(row, 4)
        found = {text[index.order[s] : index.order[s] + n]: size for s, size in zip(starts, sizes, strict=True)}
        assert found == {p: c for p, c in Counter(text[i : i + n] for i in range(len(text) - n + 1)).items() if "0" not in p}
