"""Main text of made-up pages of several layouts."""

from __future__ import annotations

from itertools import product
from math import prod

import pytest

from reelhouse.llm import extraction
from tests.llm.rows import sentence

LONG, SHORT = sentence(1, 60), sentence(2, 4)
PAGES = {
    "article": (f"<html><head><title>t</title></head><body><nav><a>home</a></nav><article><h1>{SHORT}</h1><p>{LONG}</p><p>{SHORT}</p></article><footer>foot</footer>", [SHORT, LONG, SHORT]),
    "open head": (f"<html><head><title>t</title><body><nav><a>home</a></nav><article><h1>{SHORT}</h1><p>{LONG}</p></article>", [SHORT, LONG]),
    "head without body": (f"<head><head><meta charset='utf-8'><title>t</title><style>p {{}}</style><article><p>{LONG}</p></article>", [LONG]),
    "text after head": (f"<head><title>t</title>\n{LONG}", [LONG]),
    "unclosed": (f"<script>var t='</p>'</script><article><p><b>{LONG}<br><p>{SHORT} &amp;&nbsp;&#233;</article>", [LONG, f"{SHORT} & é"]),
    "classes": (f"<div class='menu'><a>one</a></div><div id='content'><h2>{SHORT}</h2><p>{LONG}\n  {SHORT}</p></div><div class='sidebar'>{LONG}</div>", [SHORT, f"{LONG} {SHORT}"]),
    "comments": (f"<main><p>{LONG}</p><div class='ad'>{SHORT}</div><p>{LONG}</p></main><section id='comments'><h2>c</h2><p>{LONG}</p></section>", [LONG, LONG]),
    "lists": (f"<article><p>{LONG}</p><ul><li>first item</li><li>second item</ul></article>", [LONG, "first item", "second item"]),
    "lists in a div": (f"<div class='content'><p>{LONG}</p><ul><li>first item</li><li>second item</li></ul></div>", [LONG, "first item", "second item"]),
    "plain divs": (f"<div>{LONG}</div><div>{LONG} {SHORT}</div>", [LONG, f"{LONG} {SHORT}"]),
    "link paragraph": (f"<article><p>{LONG}</p><p><a href='x'>{SHORT}</a></p><p>{LONG}</p></article>", [LONG, SHORT, LONG]),
    "hidden parts": (f"<article><p>{LONG} <select><option>Choose me<option>or me</select><svg><g><text>drawn</text></g></svg>{SHORT}</p></article>", [f"{LONG} {SHORT}"]),
    "within a line": (f"<article><p>{LONG} <my-word>own</my-word> <math><mi>x</mi><mo>=</mo><mn>1</mn></math> {SHORT}</p></article>", [f"{LONG} own x=1 {SHORT}"]),
    "bare": (f"<p>{LONG}</p>", [LONG]),
    "plain": ("only words", ["only words"]),
    "null": (None, []),
    "empty": ("", []),
    "broken": ("<<div <p <!-- ", None),
}


@pytest.fixture(scope="module")
def found(spark):
    pages = spark.createDataFrame([(k, None, h, 7) for k, (h, _) in PAGES.items()], "page_id string, url string, html string, n_chars int")
    return {r.page_id: r for r in extraction.extract_text(pages, extraction.train()).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(found, name):
    blocks = PAGES[name][1]
    assert blocks is None or found[name].text == "\n\n".join(blocks)
    assert found[name].n_chars == len(found[name].text)


def test_marginals_equal_full_enumeration():
    """Message passing gives the same chances as summing over all labellings of a small page."""
    model, page = extraction.train(), extraction.Page("<div><p>a b</p><ul><li>c</li></ul></div><footer>d</footer>")
    parents = [e.parent for e in page.elements]
    totals = [[0.0] * 3 for _ in parents]
    for states in product(extraction.STATES, repeat=len(parents)):
        weight = prod(model.evidence(page, i)[s] * (model.below[states[parents[i]]][s] if i else 1) for i, s in enumerate(states))
        for i, s in enumerate(states):
            totals[i][s] += weight
    for found, expected in zip(model.marginals(page), totals, strict=True):
        assert found == pytest.approx([x / sum(expected) for x in expected])
