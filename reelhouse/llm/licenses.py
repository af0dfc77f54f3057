"""Find licence wording in documents with a suffix automaton of licence templates.

The automaton holds every run of words of every template.  Streaming a document through it gives, at each word, the
longest run of template words that ends there.  Maximal runs are then chained, template by template, as long as both the
document and the template move on; the share of the template that a chain covers is its score.  Names of licences contain
each other, so where chains of several labels overlap, the one with the most words counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.frames import packed, unpacked
from reelhouse.llm.license_texts import PHRASES, TEMPLATES

#: Runs of fewer words are chance and start no chain.
LEAST_RUN = 3
#: Words that may lie between two runs of a chain, in the document and in the template.
MOST_GAP = 8
LEAST_COVER = 0.8

_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass
class Automaton:
    """Suffix automaton over word numbers.

    For each state: `steps` to the next states, the `link` to the longest run that ends more places, its own `length`, and
    `ends`, where its runs first end in each template that has them.
    """

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[dict[int, int]] = field(default_factory=lambda: [{}])

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.steps) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for the run of `parent` and `word` alone, parted from longer runs where needed."""
        child = self.steps[parent][word]
        if self.length[child] == self.length[parent] + 1:
            return child
        clone = self._state(self.length[parent] + 1, dict(self.steps[child]), self.link[child])
        self.link[child] = clone
        while parent != -1 and self.steps[parent].get(word) == child:
            self.steps[parent][word] = clone
            parent = self.link[parent]
        return clone

    def add(self, template: int, words: list[int]) -> None:
        last = 0
        for place, word in enumerate(words):
            if word in self.steps[last]:
                last = self._split(last, word)
            else:
                new, parent = self._state(self.length[last] + 1, {}, 0), last
                while parent != -1 and word not in self.steps[parent]:
                    self.steps[parent][word] = new
                    parent = self.link[parent]
                if parent != -1:
                    self.link[new] = self._split(parent, word)
                last = new
            self.ends[last].setdefault(template, place + 1)

    def close(self) -> None:
        """Tell shorter runs where longer ones end."""
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            above = self.ends[self.link[state]]
            for template, place in self.ends[state].items():
                above[template] = min(place, above.get(template, place))


class Span(NamedTuple):
    """Words of a document that hold a template, and the share of the template they cover."""

    label: str
    first_word: int
    last_word: int
    cover: float


class LicenseScanner:
    """Matches documents against phrases and templates, each given as {label: wording}."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]], least_cover: float = LEAST_COVER):
        self.least_cover = least_cover
        self.labels = [*phrases, *(label for label, texts in templates.items() for _ in texts)]
        texts = [t.encode().translate(_WORDS).split() for t in [*phrases.values(), *(t for texts in templates.values() for t in texts)]]
        self.phrases, self.sizes = len(phrases), [len(t) for t in texts]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.automaton = Automaton()
        for i, text in enumerate(texts):
            self.automaton.add(i, [self.numbers[w] for w in text])
        self.automaton.close()
        # Runs of at least `size` words in a state end with phrase i, in full.
        self.full: dict[int, list[tuple[int, int]]] = {}
        for state in sorted(range(1, len(self.automaton.link)), key=lambda s: self.automaton.length[s]):
            found = list(self.full.get(self.automaton.link[state], []))
            known = {i for i, _ in found}
            for i in range(self.phrases):
                size = self.sizes[i]
                if i not in known and self.automaton.ends[state].get(i) == size and self.automaton.length[self.automaton.link[state]] < size <= self.automaton.length[state]:
                    found.append((i, size))
            if found:
                self.full[state] = found

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], list[Span], float]:
        """Number of words, phrases found as (first word, phrase), spans that cover a template, and the best cover of any."""
        words = (text or b"").translate(_WORDS).split()
        steps, link, length, full = self.automaton.steps, self.automaton.link, self.automaton.length, self.full
        phrases, runs, state, size = [], [], 0, 0
        for i, number in enumerate(map(self.numbers.get, words)):
            if number is None:
                if size >= LEAST_RUN:
                    runs.append((i, size, state))
                state = size = 0
                continue
            if number not in steps[state]:
                if size >= LEAST_RUN:
                    runs.append((i, size, state))
                while state and number not in steps[state]:
                    state = link[state]
                    size = length[state]
            if number in steps[state]:
                state = steps[state][number]
                size += 1
                if state in full:
                    phrases += [(i + 1 - n, p) for p, n in full[state] if size >= n]
        if size >= LEAST_RUN:
            runs.append((len(words), size, state))
        return len(words), phrases, *self._covers(runs)

    def _covers(self, runs: list[tuple[int, int, int]]) -> tuple[list[Span], float]:
        best = 0.0
        chains: dict[int, tuple[int, int, int, int]] = {}
        covered_spans: dict[tuple[int, int], tuple[int, int]] = {}
        for end, size, state in runs:
            for template, place in self.automaton.ends[state].items():
                if template < self.phrases:
                    continue
                start, last_end, last_place, covered = chains.get(template, (0, -MOST_GAP - 1, 0, 0))
                fresh = min(size, end - last_end, place - last_place)
                close = end - size - last_end <= MOST_GAP
                if close and 0 < place - last_place <= size + MOST_GAP and covered + fresh > size:
                    covered += fresh
                elif close and size < covered < self.least_cover * self.sizes[template]:
                    continue  # A short run from elsewhere in the template does not end a longer chain.
                else:
                    start, covered = end - size, size
                chains[template] = (start, end, place, covered)
                cover = covered / self.sizes[template]
                best = max(best, cover)
                if cover >= self.least_cover:
                    covered_spans[template, start] = (end, covered)
        spans: list[Span] = []
        owners: dict[int, tuple[int, str]] = {}
        for (template, start), (end, covered) in sorted(covered_spans.items(), key=lambda item: -item[1][1]):
            label, span = self.labels[template], range(start, end)
            over = {owners[word] for word in span if word in owners}
            if all(label == other or covered == more for more, other in over):
                owners.update(dict.fromkeys(span, (covered, label)))
                if label not in {other for _, other in over}:
                    spans.append(Span(label, start, end - 1, min(1.0, covered / self.sizes[template])))
        return sorted(spans, key=lambda s: (s.first_word, s.label)), min(1.0, best)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES, least_cover: float = LEAST_COVER) -> DataFrame:
    """All documents with the licence wording in their whole texts.

    Words are runs of ASCII letters, digits and characters beyond ASCII, in ASCII lower case.  Adds `n_words`; `n_base`, the
    places where a phrase stands, with the `first_word` and `last_word` such a place starts at (from 0, else null); `base_labels`
    of those phrases; `labels`, which adds templates covered to `least_cover` or more; `score`, the best cover
    (0 to 1); and `spans`, where each such template stands: its label, first and last word, and cover.  Spans of one label
    that overlap count as the one with most words of its template.  Labels are sorted and joined by commas.  A null text has no words.  Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((phrases, templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(*shared.value, least_cover)
        for batch in batches:
            found = []
            for text in batch.column("text").cast(pa.binary()):
                n_words, places, spans, cover = scanner.scan(text.as_py())
                starts = [start for start, _ in places]
                base = {scanner.labels[p] for _, p in places}
                score = max(float(bool(base)), cover)
                found.append((n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | {s.label for s in spans})), score, [s._asdict() for s in spans]))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), kinds, strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], ["row", *added])

    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    span = pa.struct({"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "cover": pa.float64()})
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    rows = packed(docs, text=docs["text"])
    kind = rows.schema["row"].dataType.simpleString()
    return unpacked(rows.mapInArrow(scan, f"row {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, spans array<struct<label: string, first_word: bigint, last_word: bigint, cover: double>>"), *added)
