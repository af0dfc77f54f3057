"""Main text of web pages by inference over the page's tree.

Each block element is part of the page's frame, of its main text, or of something else, such as a menu.  What an element
looks like (tag, names, role, words of its own, links) speaks for one or the other, and so does its parent's state.  Messages passed up the tree and down again (sum-product) give each element the exact
chance of each state, given the whole page.  All factors are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.frames import unpacked
from reelhouse.llm.page_examples import PAGES

#: Elements that stand on lines of their own; all others, unknown ones too, lie within a line.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup html legend li listing main menu nav ol p plaintext pre search section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = set("area base br col embed frame hr img input link meta param source track wbr".split())
UNSEEN = set("audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split())
#: What can stand in a page's head.  Anything else ends an open head, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: A start tag of the first kind ends an open element of the second, up to one of the third.
IMPLIED_ENDS = [
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"tr", "tbody", "thead", "tfoot"}, {"tr"}, {"table"}),
    ({"td", "th", "tr", "tbody", "thead", "tfoot"}, {"td", "th"}, {"table"}),
]


FRAME, MAIN, OTHER = STATES = (0, 1, 2)


@dataclass
class Element:
    tag: str
    parent: int
    signs: set[str]
    state: int = OTHER
    words: int = 0
    linked: int = 0


class Page(HTMLParser):
    """Block elements of a page in document order, and its blocks of text as (element, pieces)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("page", -1, set())]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.counts = Counter()
        self.unseen = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._end("head", set())
        if tag in EMPTY:
            if tag == "br" and self.blocks and not self.fresh:
                self.blocks[-1][1].append(" ")
            self.fresh |= tag == "hr"
            return
        if tag in ("html", "head", "body") and len(self.open) > 1 and any(t == tag for t, _ in self.open):
            return
        at = self.open[-1][1]
        if tag in BLOCKS and not self.unseen:
            self._end("p", {"table", "button"})
            for starts, ends, within in IMPLIED_ENDS:
                if tag in starts:
                    for end in ends:
                        self._end(end, within)
            given = dict(attrs)
            names = re.findall(r"[a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower())
            signs = {f"tag {tag}", *(f"name {n}" for n in names)} | ({"hidden"} if "hidden" in given else set())
            above = self.open[-1][1]
            within = MAIN if self.elements[above].state == MAIN and "data-other" not in given else OTHER
            self.elements.append(Element(tag, above, signs, MAIN if "data-main" in given else within))
            at, self.fresh = len(self.elements) - 1, True
        self.open.append((tag, at))
        self.counts[tag] += 1
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self._end(tag, set())

    def _end(self, tag: str, within: set[str]) -> None:
        """Close the innermost open `tag` and all in it, unless an element of `within` stands between."""
        if not self.counts[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == tag:
                for ended, _ in self.open[i:]:
                    self.unseen -= ended in UNSEEN
                    self.links -= ended == "a"
                    self.fresh |= ended in BLOCKS and not self.unseen
                    self.counts[ended] -= 1
                del self.open[i:]
                return
            if name in within:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end("head", set())
        if self.unseen or not data or self.fresh and data.isspace():
            return
        at = self.open[-1][1]
        if self.fresh:
            self.blocks.append((at, []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        words = len(data.split())
        self.elements[at].words += words
        self.elements[at].linked += words if self.links else 0

    def signs(self, i: int) -> set[str]:
        """What speaks for or against an element; nothing does for the page as a whole."""
        if not i:
            return set()
        e = self.elements[i]
        size = "none" if not e.words else "few" if e.words < 6 else "some" if e.words < 25 else "many"
        return e.signs | {f"words {size}"} | ({"linked"} if 2 * e.linked > e.words else set())


@dataclass
class PageModel:
    """How likely elements of each state show a sign, and how likely they have children of each state."""

    signs: dict[str, list[float]] = field(default_factory=dict)
    below: list[list[float]] = field(default_factory=lambda: [[1 / 3] * 3] * 3)

    def evidence(self, page: Page, i: int) -> list[float]:
        known = [self.signs[s] for s in page.signs(i) if s in self.signs]
        return _normal([prod(sign[state] for sign in known) for state in STATES])

    def marginals(self, page: Page) -> list[list[float]]:
        """Chance of each element to be in each state."""
        parents = [e.parent for e in page.elements]
        # Upward: `belief` is the evidence of an element and all below it, `up` the message on to its parent.
        belief = [self.evidence(page, i) for i in range(len(parents))]
        up = [[1.0] * 3 for _ in parents]
        for i in range(len(parents) - 1, 0, -1):
            up[i] = _normal([sum(chance * b for chance, b in zip(row, belief[i], strict=True)) for row in self.below])
            belief[parents[i]] = _normal([a * b for a, b in zip(belief[parents[i]], up[i], strict=True)])
        # Downward: a parent tells what it knows without this child.
        result = belief[:1]
        for i in range(1, len(parents)):
            rest = [a / b for a, b in zip(result[parents[i]], up[i], strict=True)]
            result.append(_normal([belief[i][s] * sum(rest[above] * self.below[above][s] for above in STATES) for s in STATES]))
        return result

    def text(self, html: str) -> str:
        """Blocks of the main text in page order, white space inside a block as one space, two line ends between blocks.

        A page without any element is all main text.
        """
        page = Page(html)
        wanted = self.marginals(page) if len(page.elements) > 1 else [[0.0, 1.0, 0.0]]
        blocks = (" ".join("".join(parts).split()) for at, parts in page.blocks if wanted[at][MAIN] >= 0.5)
        return "\n\n".join(b for b in blocks if b)


def _normal(values: list[float]) -> list[float]:
    """Values that add up to 1, none of them zero."""
    total = sum(values) or 1.0
    return [max(v / total, 1e-12) for v in values]


def train(labelled: list[str] = PAGES) -> PageModel:
    """Count signs and parent-child pairs on labelled pages (their form is told in `page_examples`).

    Elements around the main text are the page's frame.
    """
    seen, pairs, totals = [Counter() for _ in STATES], Counter(), [0] * 3
    for html in labelled:
        page = Page(re.sub(r"\{(\d+)\}", lambda m: " ".join(["word"] * int(m[1])), html))
        for e in reversed(page.elements[1:]):
            if e.state in (MAIN, FRAME) and page.elements[e.parent].state == OTHER:
                page.elements[e.parent].state = FRAME
        for i, e in enumerate(page.elements):
            totals[e.state] += 1
            seen[e.state].update(page.signs(i))
            if i:
                pairs[page.elements[e.parent].state, e.state] += 1
    signs = {s: [(seen[state][s] + 0.1) / (totals[state] + 0.2) for state in STATES] for s in set().union(*seen)}
    return PageModel(signs, [_normal([pairs[above, state] + 0.1 for state in STATES]) for above in STATES])


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """All pages with the main `text` of their whole `html` and its length `n_chars` in code points.

    A null or empty page, or one without wanted text, has an empty text.  Columns named like the new ones are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.text(h.as_py() or "") for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    rest = pages.select([c for c in pages.columns if c != "html"])
    rows = pages.select(F.struct(*[pages[c] for c in rest.columns]).alias("row"), "html")
    found = rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return unpacked(found.withColumn("n_chars", F.char_length("text").cast("long")), "text", "n_chars")
