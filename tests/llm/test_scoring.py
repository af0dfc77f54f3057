"""Quality, language, licence and likelihood operators: exact parts by brute force, learned parts on held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import language_model, languages, licenses, quality_compression, quality_rules
from tests.llm.rows import SCHEMA, documents, lower, sentence, words


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up good prose and bad rows full of signs or repeats, with labels; ids from 300 on are held out."""
    pick, rows = random.Random(9), []
    for i in range(400):
        prose = [pick.choice(sentence(90, 300).split()) for _ in range(pick.randint(40, 200))]
        bad = i % 4 == 0
        rows.append((i, " ".join(w + pick.choice(["###", "$$$", "!!"]) for w in prose) if bad else " ".join(prose), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


@pytest.mark.parametrize("train, score, verdict", [(quality_compression.train, quality_compression.score_quality, "predicted = 1"), (quality_rules.train, quality_rules.judge_quality, "score >= 0.3")])
def test_quality_on_held_out_rows(spark, labelled, train, score, verdict):
    docs = labelled.drop("quality")
    model = train(docs.where("doc_id < 300"), labelled.select("doc_id", "quality"))
    found = score(docs, model).where("doc_id >= 300").join(labelled.select("doc_id", "quality"), "doc_id")
    right = found.where((F.col("quality") == 1) == F.expr(verdict)).count()
    assert right >= 95
    odd = score(documents(spark), model)
    assert odd.count() == documents(spark).count() and odd.where("score between 0 and 1").count() == odd.count()
    assert score(spark.createDataFrame([], SCHEMA), model).count() == 0
    assert train(docs, labelled.where("false")) is not None


def test_quality_measures_equal_brute_force(spark):
    def expected(text):
        w, seen, lines = words(text), set(), 0
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        for line in (text or "").split("\n"):
            lines += bool(words(line)) and line in seen
            seen.add(line)
        return len(w), sum(map(len, w)), len(words(text, r"[#*$%&|<>]")), lines, len(repeated)

    model = quality_rules.RulesModel(quality_rules.np.zeros(3 * quality_rules.BUCKETS + 1))
    for r in quality_rules.judge_quality(documents(spark), model).collect():
        assert tuple(r[m] for m in quality_rules.MEASURES) == expected(r.text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_language_on_held_out_rows(spark):
    """Invented languages: each draws its words from a list of its own, related ones share half of it."""
    pick, rows = random.Random(4), []
    lists = {"en": sentence(1, 60), "de": sentence(1, 30) + " " + sentence(2, 30), "fr": sentence(3, 60), "es": sentence(3, 30) + " " + sentence(4, 30), "xx": sentence(5, 60)}
    for i in range(500):
        lang = list(lists)[i % 5]
        rows.append((i, " ".join(pick.choices(lists[lang].split(), k=60)), lang))
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id < 400 or doc_id >= 900"))
    found = languages.predict_language(docs, model)
    assert found.where("doc_id between 400 and 499 and lang = lang_pred").count() >= 98
    assert {r.lang_pred for r in found.where("doc_id >= 900").collect()} == {"und"}
    assert languages.predict_language(documents(spark), languages.train(docs.where("false"))).where("lang_pred <> 'und'").count() == 0


def test_license_phrases_equal_brute_force(spark):
    pick = random.Random(8)
    vocabulary = "mit license apache general public of the gnu licensed under MIT License, v2 é".split()
    made = [(1000 + i, " ".join(pick.choices(vocabulary, k=40))) for i in range(200)]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string"))
    for r in licenses.scan_licenses(docs).collect():
        w = words(lower(r.text), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        places = [(i, label) for label, phrase in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_license_templates_with_gaps(spark):
    """A notice found although a word was changed in it."""
    notice = licenses.TEMPLATES["bsd"][1].replace("binary", "compiled")
    docs = spark.createDataFrame([(1, f"{sentence(1, 20)} {notice} {sentence(2, 20)}"), (2, "in source and the following")], "doc_id int, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()} == {1: "bsd", 2: ""}


def test_license_spans(spark):
    """Each notice gives one span, from its first to its last word."""
    templates = {"one": [sentence(20, 30), sentence(20, 12)], "other": [sentence(21, 10)]}
    (long, short), (other,) = templates.values()
    text = f"{sentence(22, 7)} {long} {sentence(23, 40)} {other} {sentence(24, 5)} {long.replace(long.split()[9], 'changed')}"
    docs = spark.createDataFrame([(1, text), (2, short), (3, None)], "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in licenses.scan_licenses(docs, {}, templates).collect()}
    assert found == {1: [("one", 7, 36, 1.0), ("other", 77, 86, 1.0), ("one", 92, 121, 29 / 30)], 2: [("one", 0, 11, 1.0)], 3: []}


def test_common_license_notices():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    notices = {
        "licensed under CC BY 3.0": {"cc-by"},
        "Text is licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": {"cc-by-sa"},
        "This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License": {"cc-by-nc-nd"},
        "Code is licensed under CC BY 4.0 and text is licensed under CC BY-SA 4.0": {"cc-by", "cc-by-sa"},
        "made available under the terms of the Eclipse Public License v. 2.0": {"epl"},
        "This is free and unencumbered software released into the public domain.": {"unlicense"},
        "The data are dedicated under CC0 1.0 Universal": {"cc0"},
        "the terms of the public domain": set(),
    }

    def labels(text: str) -> set[str]:
        return {span.label for span in scanner.scan(text.encode())[2]}

    assert {text: labels(text) for text in notices} == notices
    for label, texts in licenses.TEMPLATES.items():
        # A changed word in every stretch of 200, as in an edited copy.
        edited = [" ".join("changed" if i % 200 == 100 else w for i, w in enumerate(text.split())) for text in texts]
        assert all(label in labels(text) for text in edited), label


@pytest.mark.parametrize("block_bytes", [2000, 1 << 20])
def test_likelihood_equals_brute_force(spark, block_bytes):
    docs = documents(spark)
    rows = {r.doc_id: [*words(lower(r.text)), None] for r in docs.collect()}
    single, pairs = Counter(), Counter()
    for i, w in rows.items():
        if i % 3:
            single.update(w)
            pairs.update(zip(["start", *w], w))
    contexts, total = Counter(w for _, w in pairs), single.total()
    off, upper = (language_model.discounts(*(sum(n == k for n in c.values()) for k in (1, 2, 3, 4))) for c in (contexts, pairs))
    spare = sum(off[min(n, 3)] for n in contexts.values())
    after, left = Counter(), Counter()
    for (v, _), n in pairs.items():
        after[v] += n
        left[v] += upper[min(n, 3)]

    def chance(v, w):
        low = (contexts[w] - off[min(contexts[w], 3)] + spare / (len(single) + 1)) / len(pairs)
        return (pairs[v, w] - upper[min(pairs[v, w], 3)] + left[v] * low) / after[v] if after[v] else low

    for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0, block_bytes).collect():
        w = rows[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(single[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(sum(math.log10((single[x] + 1) / (total + len(single) + 1)) for x in w))
        assert r.score == pytest.approx(sum(math.log10(chance(v, x)) for v, x in zip(["start", *w], w)))


def test_likelihood_without_training_text(spark):
    assert {r.score for r in language_model.score_texts(documents(spark), F.lit(False)).collect()} == {0.0}
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_counts_beyond_32_bits_arrive_whole():
    for values in ([1, 7], [5_000_000_000, 1], []):
        assert language_model._uncounts(language_model._counts(np.array(values, np.int64)), len(values)).tolist() == values
