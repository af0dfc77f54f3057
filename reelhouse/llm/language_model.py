"""Score texts with a word bigram model: interpolated modified Kneser-Ney.

The model covers the whole training text, so it is far too large for one worker.  It is cut into shards of sorted
hash arrays, which their workers map into memory.  Blocks of documents send each shard their distinct word pairs with counts;
the shard adds up what all blocks sent and answers every block with the figures for its own pairs.  Words take
the same way to shards of their own, where the pairs' shards also tell in how many contexts each word was seen.
Constants of the whole corpus need no job of their own: each answer carries its shard's part of them.

A pair goes to a shard by its first word, so that a shard can count a word's followers.  First words that are frequent
enough to outgrow a shard are spread over several by the second word, and the block adds up their answers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import BLOCK_BYTES, blocks_of, from_planes, mapped, pack, planes, texts_of, unpack
from reelhouse.llm.frames import unpacked
from reelhouse.llm.words import LOWER, Words

START, END = np.uint64(1 << 63), np.uint64(1 << 62)
#: Second words of pairs are told apart by the upper 40 bits of their hash.
SHORT = np.uint64(24)

_MESSAGE = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("data", pa.list_(pa.binary()))])
_MESSAGE_SQL = "shard int, block int, data array<binary>"


@dataclass
class Spread:
    """Number of shards, and the frequent words (sorted hashes) whose pairs take several of them."""

    shards: int
    words: np.ndarray
    parts: np.ndarray

    def home(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def of_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, first), len(self.words) - 1)
        parts = np.where(self.words[at] == first, self.parts[at], 1) if len(self.words) else np.ones(len(first), np.int64)
        return (self.home(first) + (second % parts.astype(np.uint64)).astype(np.int64)) % self.shards


class Tokens:
    """Tokens of a block: the words of each text in ASCII lower case, then an end.  `before` holds what precedes each."""

    def __init__(self, block: pa.Table):
        words = Words(texts_of(block), LOWER)
        self.counts = words.counts + 1
        self.ends = np.cumsum(self.counts) - 1
        hashes = np.full(int(self.counts.sum()) + 1, END)
        inner = np.ones(len(hashes), bool)
        inner[self.ends] = inner[-1] = False
        hashes[inner], hashes[-1] = words.hashes(), START
        self.distinct, self.place = np.unique(hashes, return_inverse=True)
        before = np.roll(self.place, 1)
        before[self.ends - self.counts + 1] = self.place[-1]
        self.place, self.before = self.place[:-1], before[:-1]
        self.trains = np.repeat(block.column("trains").to_numpy(), self.counts)

    def words(self, spread: Spread) -> tuple[np.ndarray, np.ndarray]:
        """Training counts of the distinct words, and where each shard's words begin."""
        counts = np.bincount(self.place[self.trains], minlength=len(self.distinct))
        return counts, np.searchsorted(spread.home(self.distinct), np.arange(spread.shards + 1))

    def pairs(self, spread: Spread) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs by shard: first and second words, training counts, each token's place, and where shards begin.

        A frequent first word also gets one empty pair for each shard that may have some of its followers.
        """
        spent = np.flatnonzero(np.isin(spread.words, self.distinct))
        times = spread.parts[spent]
        number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        most, size = int(times.max(initial=0)), len(self.distinct)
        second = np.concatenate([np.arange(most, dtype=np.uint64), self.distinct >> SHORT])
        first_at = np.concatenate([self.before, np.repeat(np.searchsorted(self.distinct, spread.words[spent]), times)])
        second_at = np.concatenate([self.place + most, number])
        shard = spread.of_pairs(self.distinct[first_at], second[second_at])
        keys, place = np.unique((shard * size + first_at) * (size + most) + second_at, return_inverse=True)
        shard, first_at = np.divmod(keys // (size + most), size)
        counts = np.bincount(place[: len(self.place)][self.trains], minlength=len(keys))
        return self.distinct[first_at], second[keys % (size + most)], counts, place[: len(self.place)], np.searchsorted(shard, np.arange(spread.shards + 1))


def _turns(values: np.ndarray) -> np.ndarray:
    """Which of sorted values differ from the one before."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _short(second: np.ndarray) -> bytes:
    """40-bit values as five byte planes."""
    return planes(second)[: 5 * len(second)]


def _unshort(data: bytes) -> np.ndarray:
    return from_planes(data + bytes(len(data) // 5 * 3), np.uint64)


def _counts(values: np.ndarray) -> bytes:
    """Counts in 32 bits each, or in 64 if one needs more."""
    return planes(values.astype(np.uint32 if values.max(initial=0) < 1 << 32 else np.int64))


def _uncounts(data: bytes, n: int) -> np.ndarray:
    """The `n` values given to `_counts`."""
    return from_planes(data, np.uint32 if len(data) == 4 * n else np.int64).astype(np.int64)


def _table(rows: list[tuple[int, int, list[bytes]]]) -> pa.Table:
    return pa.table([pa.array([r[i] for r in rows], _MESSAGE.types[i]) for i in range(3)], schema=_MESSAGE)


def _send_pairs(block: pa.Table, spread: Spread) -> pa.Table:
    """To each shard: first words, how many followers each has here, the followers, and training counts."""
    first, second, counts, _, cuts = Tokens(block).pairs(spread)
    number, rows = block.column("block")[0].as_py(), []
    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        heads = np.flatnonzero(_turns(first[a:b]))
        sizes = np.diff(heads, append=b - a).astype(np.uint32)
        rows.append((shard, number, [pack(first[a:b][heads]), planes(sizes), _short(second[a:b]), planes(counts[a:b].astype(np.uint32))]))
    return _table(rows)


def _send_words(block: pa.Table, spread: Spread) -> pa.Table:
    """To each shard: distinct words and their training counts."""
    tokens, number = Tokens(block), block.column("block")[0].as_py()
    counts, cuts = tokens.words(spread)
    return _table([(s, number, [pack(tokens.distinct[a:b]), planes(counts[a:b].astype(np.uint32))]) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))])


def _of_count(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _merge_pairs(sent: pa.Table, spread: Spread) -> pa.Table:
    """Answers of one shard of pairs: to all blocks, marked by -1 - shard, and to the shards of words, marked by a negative block."""
    blocks, shard = sent.column("block").to_pylist(), sent.column("shard")[0].as_py()
    heads, sizes, second, counts = ([read(d[i]) for d in sent.column("data").to_pylist()] for i, read in enumerate([unpack, lambda d: from_planes(d, np.uint32), _unshort, lambda d: from_planes(d, np.uint32)]))
    contexts, context_at = np.unique(np.concatenate(heads), return_inverse=True)
    second, counts = np.concatenate(second), np.concatenate(counts)
    keys, place = np.unique(np.repeat(context_at, np.concatenate(sizes)).astype(np.uint64) << np.uint64(40) | second, return_inverse=True)
    keys, total = mapped(keys), mapped(np.bincount(place, counts, len(keys)).astype(np.int64))
    starts = np.flatnonzero(_turns(keys >> np.uint64(40)))
    figures = [np.add.reduceat(x.astype(np.int64), starts) if len(starts) else starts for x in (total, total == 1, total == 2, total > 2)]

    rows, at = [], 0
    constants = planes(_of_count(total))
    for block, h, s in zip(blocks, heads, sizes, strict=True):
        mine = place[at : at + int(s.sum())]
        at += len(mine)
        own = np.searchsorted(contexts, h)
        rows.append((-1 - shard, block, [_counts(total[mine]), *(planes(f[own]) for f in figures), constants]))
    seen, contexts_of = np.unique(keys[total > 0] & np.uint64((1 << 40) - 1), return_counts=True)
    cuts = np.searchsorted(spread.home(seen << SHORT), np.arange(spread.shards + 1))
    rows += [(s, -1 - shard, [pack(seen[a:b]), planes(contexts_of[a:b].astype(np.uint32))]) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
    return _table(rows)


def _merge_words(sent: pa.Table) -> pa.Table:
    """Answers of one shard of words to all blocks: counts, numbers of contexts, and the shard's part of the constants."""
    blocks, shard = sent.column("block").to_pylist(), sent.column("shard")[0].as_py()
    parts = [(unpack(d[0]), from_planes(d[1], np.uint32)) for d in sent.column("data").to_pylist()]

    def added(some: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([np.empty(0, np.uint64), *(k for k, _ in some)]), return_inverse=True)
        return mapped(keys), np.bincount(place, np.concatenate([np.empty(0), *(c for _, c in some)]), len(keys)).astype(np.int64)

    words, counts = added([p for b, p in zip(blocks, parts, strict=True) if b >= 0])
    short, contexts = added([p for b, p in zip(blocks, parts, strict=True) if b < 0])
    at = np.minimum(np.searchsorted(short, words >> SHORT), max(0, len(short) - 1))
    seen = np.where((short[at] == words >> SHORT) & (counts > 0), contexts[at], 0) if len(short) else np.zeros(len(words), np.int64)
    constants = planes(np.array([counts.sum(), (counts > 0).sum(), contexts.sum(), (contexts > 2).sum(), *_of_count(contexts)]))
    rows = []
    for block, (mine, _) in zip(blocks, parts, strict=True):
        if block >= 0:
            own = np.searchsorted(words, mine)
            rows.append((shard, block, [planes(counts[own]), planes(seen[own]), constants]))
    return _table(rows)


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    y = n1 / max(1.0, n1 + 2 * n2)
    steps = [k - (k + 1) * y * more / max(1.0, some) for k, some, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return np.array([0.0, *(min(max(s, 0.1), k - 0.1) for k, s in zip((1, 2, 3), steps, strict=True))])


def _score(block: pa.Table, answers: pa.Table, spread: Spread) -> pa.Table:
    tokens = Tokens(block)
    by_shard = dict(zip(answers.column("shard").to_pylist(), answers.column("data").to_pylist(), strict=True))
    first, _, _, pair_at, cuts = tokens.pairs(spread)

    words = [by_shard[s] for s in range(spread.shards)]
    counts, contexts = (np.concatenate([from_planes(w[i], np.int64) for w in words])[tokens.place] for i in (0, 1))
    total, known, pairs, wide, *single = np.sum([from_planes(w[2], np.int64) for w in words], axis=0)
    off = discounts(*single)
    spare = off[1] * single[0] + off[2] * single[1] + off[3] * wide
    lower = (contexts - off[np.minimum(contexts, 3)] + spare / (known + 1)) / max(1, pairs)

    shards = [by_shard[-1 - s] for s in range(spread.shards)]
    together = np.concatenate([_uncounts(p[0], n) for p, n in zip(shards, np.diff(cuts), strict=True)])
    off = discounts(*np.sum([from_planes(p[5], np.int64) for p in shards], axis=0))
    heads = np.concatenate([first[a:b][_turns(first[a:b])] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
    context, head_at = np.unique(heads, return_inverse=True)
    after, ones, twos, more = (np.bincount(head_at, np.concatenate([from_planes(p[i], np.int64) for p in shards]), len(context)) for i in (1, 2, 3, 4))
    at = np.searchsorted(context, tokens.distinct)[tokens.before]
    seen, times = after[at], together[pair_at]
    left = (off[1] * ones + off[2] * twos + off[3] * more)[at]
    upper = (times - off[np.minimum(times, 3)] + left * lower) / np.maximum(1, seen)
    chance = np.where(seen > 0, upper, lower) if pairs else np.ones(len(seen))

    starts = tokens.ends - tokens.counts + 1
    per_text = [np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), np.log10((counts + 1) / (total + known + 1)), np.log10(chance))]
    return pa.table({"row": block.column("row"), "text": block.column("text"), "n_tokens": tokens.counts, "n_known": per_text[0], "train_tokens": np.full(len(starts), total), "base_score": per_text[1], "score": per_text[2]})


def _frequent(parts: DataFrame, shards: int) -> Spread:
    """Words that may outgrow a shard, judged by one block.  They decide where pairs are counted, not what comes out."""
    spread = Spread(shards, np.empty(0, np.uint64), np.empty(0, np.int64))
    if shards == 1:
        return spread

    def count(block: pa.Table) -> pa.Table:
        tokens = Tokens(block)
        words, times = tokens.distinct, np.bincount(tokens.before, minlength=len(tokens.distinct))
        parts = np.ceil(2 * shards * times / times.sum()).astype(np.int64)
        return pa.table({"word": words[parts > 1].view(np.int64), "parts": np.minimum(parts[parts > 1], shards)})

    found = sorted((w % (1 << 64), n) for w, n in parts.where("block = 0").groupBy("block").applyInArrow(count, "word bigint, parts bigint").collect())
    return Spread(shards, np.array([w for w, _ in found], np.uint64), np.array([n for _, n in found], np.int64))


def score_texts(docs: DataFrame, trains: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All documents with their log10 probability under a model of the texts for which `trains` is true.

    Tokens are a text's words in ASCII lower case and one end.  Adds `n_tokens`; `n_known`, tokens seen in training;
    `train_tokens`, the size of the training text; `base_score`, the log10 probability by single words with one added to
    each count; and `score` by the bigram model.  A null text counts as empty and has only its end.  A null in `trains` counts
    as false.  With no training text at all every score is 0.  Columns named like the new ones are replaced.
    """
    parts, count, _ = blocks_of(docs, block_bytes, trains=F.coalesce(trains, F.lit(False)))
    spread = _frequent(parts, count)
    blocks = parts.groupBy("block")
    pairs = blocks.applyInArrow(lambda block: _send_pairs(block, spread), _MESSAGE_SQL).groupBy("shard")
    pairs = pairs.applyInArrow(lambda sent: _merge_pairs(sent, spread), _MESSAGE_SQL)
    words = blocks.applyInArrow(lambda block: _send_words(block, spread), _MESSAGE_SQL)
    words = words.union(pairs.where("shard >= 0")).groupBy("shard").applyInArrow(_merge_words, _MESSAGE_SQL)
    answers = words.union(pairs.where("shard < 0")).groupBy("block")
    kind = parts.schema["row"].dataType.simpleString()
    scored = blocks.cogroup(answers).applyInArrow(lambda block, sent: _score(block, sent, spread), f"row {kind}, text string, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return unpacked(scored, "text", "n_tokens", "n_known", "train_tokens", "base_score", "score")
