"""Find passages of test items in training documents, exact or edited.

A test item is sought by its rare n-grams, the seeds: those that chance would hardly produce, judged by how often
their words occur in the corpus.  Where a document has a seed, the surrounding passage is aligned with the whole item
by Smith-Waterman, which allows for changed, added and missing words.  A copy counts if it has half of the item, or if it is
long whatever its share of the item.  Items too short for a seed are sought word for word.  Words are compared in lower case
without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import member
from reelhouse.llm.words import PLAIN, Words, pieces, span_hashes

SEED_WORDS = 3
#: A seed is rare if fewer than one in this many places has it by chance.
RARE = 1e9
#: Every stretch of an item keeps this many of its rarest seeds even if none is rare, so that excerpts have some too.
LEAST_SEEDS, STRETCH = 5, 25
MIN_SCORE = 0.5
#: An excerpt worth this many matching words is a leak, however long the item.
LONG_COPY = 50
MATCH, MISMATCH, GAP = 2, -1, 1
#: Test items searched in one pass over the documents; more of them take more passes.
PASS_BYTES = 16 << 20


@dataclass
class Items:
    """Test items as word hashes, an index from seeds to places in them, and short items by their number of words."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _plain_words(texts: list[bytes | None]) -> Words:
    """Words of letters and digits, in lower case in every script."""
    escape = "surrogateescape"
    return Words([t and t.decode(errors=escape).lower().encode(errors=escape) for t in texts], PLAIN)


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often the corpus has each word of a sorted vocabulary, and its number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(vocabulary) + 1, np.int64), 0
        for _, texts in pieces(batches, "text"):
            hashes = _plain_words(texts).hashes()
            known = hashes[member(hashes, vocabulary)]
            counts[:-1] += np.bincount(np.searchsorted(vocabulary, known), minlength=len(vocabulary))
            total += len(hashes)
        counts[-1] = total
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["word", "times"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for word, times in docs.select("text").mapInArrow(count, "word bigint, times bigint").groupBy("word").sum("times").collect():
        counts[word] = times
    return counts[:-1], int(counts[-1])


def prepare_items(docs: DataFrame, ids: list[int], texts: list[str | None], n: int = SEED_WORDS, rare: float = RARE) -> Items:
    """Index test items by seeds of `n` words that are rare in `docs`; an item of fewer words is sought as a whole."""
    found = _plain_words([None if t is None else t.encode() for t in texts])
    hashes = found.hashes()
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    counts, total = _word_counts(docs, vocabulary)
    chance = np.log(np.maximum(counts, 1) / max(total, 1))[codes]
    seeds, item, place = [], [], []
    for i in np.flatnonzero(found.counts >= n):
        a, b = found.first[i], found.first[i + 1]
        at = np.arange(a, b - n + 1)
        odds = np.lib.stride_tricks.sliding_window_view(chance[a:b], n).sum(axis=1)
        pick = odds < -np.log(rare)
        pick[np.lexsort((odds, np.arange(len(odds)) // STRETCH))[np.arange(len(odds)) % STRETCH < LEAST_SEEDS]] = True
        seeds.append(span_hashes(hashes, at[pick], at[pick] + n))
        item.append(np.full(pick.sum(), i))
        place.append(at[pick] - a)
    empty = [np.empty(0, np.int64)]
    seeds = np.concatenate([np.empty(0, np.uint64), *seeds])
    order = np.argsort(seeds, kind="stable")
    words = [hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    short = {}
    for size in range(1, n):
        some = np.flatnonzero(found.counts == size)
        if len(some):
            whole = span_hashes(hashes, found.first[some], found.first[some] + size)
            by_hash = np.argsort(whole, kind="stable")
            short[size] = whole[by_hash], some[by_hash]
    return Items(ids, words, seeds[order], np.concatenate(empty + item)[order], np.concatenate(empty + place)[order], short)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in the passage (exclusive)."""
    steps = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(row - GAP, 0)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _hits(words: Words, hashes: np.ndarray, n: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where n words stand whose hash is in the sorted array `among`, and its places there, each one a hit."""
    at, found = words.windows(n, hashes)
    hit = member(found, among)
    at, found = at[hit], found[hit]
    low, high = np.searchsorted(among, found), np.searchsorted(among, found, side="right")
    times = high - low
    return np.repeat(at, times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())


def _passages(words: Words, hashes: np.ndarray, items: Items, n: int) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of the words (text, item, begin, end) where seeds of an item lie close together."""
    at, entry = _hits(words, hashes, n, items.seeds)
    item, begin = items.item[entry], at - items.place[entry]
    if not len(at):
        return
    order = np.lexsort((begin, item, words.doc[at]))
    doc, item, begin = words.doc[at][order], item[order], begin[order]
    sizes = np.array([len(w) for w in items.words], np.int64)[item]
    apart = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(begin) > sizes[1:] // 2)
    firsts = np.flatnonzero(np.append(True, apart))
    for a, b in zip(firsts, [*firsts[1:], len(doc)], strict=True):
        spare = int(sizes[a]) // 2
        yield int(doc[a]), int(item[a]), max(int(words.first[doc[a]]), int(begin[a]) - spare), min(int(words.first[doc[a] + 1]), int(begin[b - 1] + sizes[a]) + spare)


def _leaks(texts: list[bytes | None], items: Items, n: int, min_score: float, long_copy: int) -> dict[tuple[int, int], tuple[float, int, int]]:
    """Best match (score, first and last word) of each text and item that match."""
    words = _plain_words(texts)
    hashes = words.hashes()
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    for size, (whole, item) in items.short.items():
        for at, i in zip(*_hits(words, hashes, size, whole), strict=True):
            doc = int(words.doc[at])
            first = int(at - words.first[doc])
            found.setdefault((doc, int(item[i])), (1.0, first, first + size - 1))
    for doc, item, begin, end in _passages(words, hashes, items, n):
        wanted, passage = items.words[item], hashes[begin:end]
        score, last = align(wanted, passage)
        share = score / (MATCH * len(wanted))
        if (share >= min_score or score >= MATCH * long_copy) and share > found.get((doc, item), (0.0,))[0]:
            first = last - align(wanted[::-1], passage[:last][::-1])[1]
            offset = begin - int(words.first[doc])
            found[doc, item] = (share, offset + first, offset + last - 1)
    return found


def _in_passes(docs: DataFrame, items: DataFrame, n: int, rare: float, pass_bytes: int) -> Iterator[Items]:
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // pass_bytes + 1
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).select("item_id", "text").collect()
        yield prepare_items(docs, [r[0] for r in rows], [r[1] for r in rows], n, rare)


def find_leaks(docs: DataFrame, items: DataFrame, n: int = SEED_WORDS, min_score: float = MIN_SCORE, long_copy: int = LONG_COPY, rare: float = RARE, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Pairs of a document and a test item found in it.

    Columns: `doc_id`, `item_id`, `score` (the share of the item that is copied, 1 for a whole exact copy), and the
    `first_word` and `last_word` of the best copy, counted in words of letters and digits.  A copy counts from `min_score` on, or
    if it is worth `long_copy` matching words.  Items of fewer than `n` words count wherever they stand word for word, at
    their first place.  A row of `docs` that repeats gives its pairs again.  Null and empty texts match nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = None
    for some in _in_passes(docs, items, n, rare, pass_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(some)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches, "text"):
                found = _leaks(texts, shared.value, n, min_score, long_copy)
                ids = batch.column("doc_id").take(pa.array([d for d, _ in found], pa.int64()))
                columns = list(zip(*found.values(), strict=True)) or [[], [], []]
                matched = pa.array([shared.value.ids[i] for _, i in found], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, matched, pa.array(columns[0], pa.float64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())], ["doc_id", "item_id", "score", "first_word", "last_word"])

        part = docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, item_id bigint, score double, first_word bigint, last_word bigint")
        result = part if result is None else result.union(part)
    return result


def without_leaks(docs: DataFrame, items: DataFrame, n: int = SEED_WORDS, min_score: float = MIN_SCORE, long_copy: int = LONG_COPY, rare: float = RARE, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Documents in which no test item is found, with all their columns; matching as in `find_leaks`.

    Items of fewer than `n` words are passed over here: a word or two in common doesn't spoil a document.
    """
    for some in _in_passes(docs, items, n, rare, pass_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(replace(some, short={}))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches, "text"):
                leaking = {doc for doc, _ in _leaks(texts, shared.value, n, min_score, long_copy)}
                yield batch.filter(pa.array([i not in leaking for i in range(len(texts))]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
