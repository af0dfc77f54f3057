"""Phrases whose words stand together more often than apart, counted with an FM-index for each shard of the corpus.

A shard is some megabytes of documents.  Its index holds the words as numbers, sorted by what follows them up to the longest
phrase, and the word before each: the Burrows-Wheeler transform.  A phrase is an interval of that order.  Words before an
interval extend it to the left, and the interval of the longer phrase lies within the one of its own beginning, which is
the extension to the right.  So the index lists every phrase of the shard with its count, and needs no text for it.

Most phrases are rare everywhere.  First, shards send only hashes of their phrases with counts; the sums can only
be too high, where hashes collide.  Then shards spell the phrases whose sum is high enough, and those are added up by their letters, exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.blocks import blocks_of, from_planes, member, pack, planes, shard_bounds, texts_of, unpack
from reelhouse.llm.words import LOWER, Words, mix, span_hashes
from reelhouse.session import stored

#: Text in a shard.  The index takes some forty times as much memory for a while.
BLOCK_BYTES = 5 << 20
#: Small letters; marks that end a piece become line ends.
_PIECES = bytes(10 if chr(b) in ".,;:!?" else b for b in LOWER)
_COUNTS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
_COUNTS_SQL = "shard int, block int, hashes binary, counts binary"
_SPELLED = pa.schema([("lang", pa.string()), ("shard", pa.int32()), ("phrases", pa.binary()), ("counts", pa.binary())])
_SPELLED_SQL = "lang string, shard int, phrases binary, counts binary"
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())])
_PHRASES_SQL = "lang string, phrase string, words int, count long"


class FmIndex:
    """Numbers in a row, sorted by the next `depth` of them; 0 ends a piece and stands in no phrase."""

    def __init__(self, numbers: np.ndarray, depth: int):
        self.numbers, self.depth = numbers, depth
        self.order = np.lexsort([np.roll(numbers, -i) for i in reversed(range(depth))]).astype(np.int32)
        self.before = numbers[self.order - 1]
        # Where each row's text, one word longer to the left, stands in the order: equal words keep their sequence.
        self.longer = np.empty(len(numbers), np.int32)
        self.longer[np.argsort(self.before, kind="stable")] = np.arange(len(numbers), dtype=np.int32)

    def intervals(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1 to `depth` words: where each interval begins, and its size."""
        words, starts, sizes = np.unique(self.numbers[self.order], return_index=True, return_counts=True)
        found = [(starts[words > 0], sizes[words > 0])]
        for _ in range(1, self.depth):
            found.append(self.extend_left(*found[-1]))
        return found

    def extend_left(self, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all phrases that are one word longer than those of the given intervals."""
        interval = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
        rows = np.arange(len(interval), dtype=np.int32) + (starts - np.cumsum(sizes) + sizes).astype(np.int32)[interval]
        real = self.before[rows] != 0
        rows, interval = rows[real], interval[real]
        # Rows of one interval that follow the same word move to places side by side.
        moved = np.full(len(self.numbers), -1, np.int32)
        moved[self.longer[rows]] = np.arange(len(rows), dtype=np.int32)
        order = moved[moved >= 0]
        rows, interval = rows[order], interval[order]
        new = np.flatnonzero((np.diff(interval, prepend=-1) != 0) | (np.diff(self.before[rows], prepend=0) != 0))
        return self.longer[rows[new]], np.diff(np.append(new, len(rows)))


class _Shard:
    """The index of a block of documents.  The same word in two languages counts as two words."""

    def __init__(self, block: pa.Table, longest: int):
        langs = block.column("lang").to_pylist()
        self.langs = sorted(set(langs))
        words = Words(texts_of(block), _PIECES)
        lang = np.searchsorted(self.langs, langs)[words.doc]
        self.words_by_lang = np.bincount(lang, minlength=len(self.langs))
        sizes = words.ends - words.starts
        offsets = np.append(0, np.cumsum(sizes))
        letters = words.buffer[(words.buffer != 32) & ((words.buffer < 9) | (words.buffer > 13))]
        spelled = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        codes, where, numbers = np.unique(spelled.indices.to_numpy() * np.int64(len(self.langs)) + lang, return_index=True, return_inverse=True)
        self.spelling, self.lang = spelled.dictionary.take(pa.array(codes // len(self.langs))), codes % len(self.langs)
        salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in self.langs], np.uint64)
        self.hash = np.append(np.uint64(0), mix(words.hashes()[where] + salts[self.lang]))
        # Words are numbered from 1; a 0 follows each piece.
        piece = np.searchsorted(np.flatnonzero((words.buffer >= 10) & (words.buffer <= 13)), words.starts)
        at = np.arange(len(piece)) + np.cumsum(np.diff(piece, prepend=piece[:1]) != 0)
        row = np.zeros(at[-1] + 2 if len(at) else 1, np.int32)
        row[at] = numbers + 1
        del words, lang, sizes, offsets, letters, spelled, codes, where, numbers, piece, at
        self.index = FmIndex(row, longest)
        levels = self.index.intervals()
        #: Of each distinct phrase: a place in the row where it stands, its number of words, its count.
        self.places = np.concatenate([self.index.order[starts] for starts, _ in levels])
        self.lengths = np.repeat(np.arange(1, longest + 1), [len(starts) for starts, _ in levels])
        self.counts = np.concatenate([sizes for _, sizes in levels])

    def hashes(self) -> np.ndarray:
        """A hash of each phrase and its language, alike in every shard."""
        return span_hashes(self.hash[self.index.numbers], self.places, self.places + self.lengths)

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        """The chosen phrases in letters; phrases are in order of length."""
        found = [pa.array([], pa.large_binary())]
        for length in np.unique(self.lengths[chosen]).tolist():
            places = self.places[chosen[self.lengths[chosen] == length]]
            words = [self.spelling.take(pa.array(self.index.numbers[places + i] - 1)) for i in range(length)]
            found.append(pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())))
        return pa.concat_arrays(found)


def _count(block: pa.Table, longest: int, shards: int) -> pa.Table:
    """Hashes and counts of a block's phrases, one row for each stretch of hashes."""
    shard = _Shard(block, longest)
    hashes = shard.hashes()
    order = np.argsort(hashes)
    hashes, counts = hashes[order], shard.counts[order].astype(np.uint32)
    cuts = shard_bounds(hashes, shards)
    rows = [(i, pack(hashes[a:b]), planes(counts[a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.table([[r[0] for r in rows], [block.column("block")[0].as_py()] * len(rows), [r[1] for r in rows], [r[2] for r in rows]], schema=_COUNTS)


def _frequent(sent: pa.Table, least: int) -> pa.Table:
    """For each block, those of its hashes whose counts reach `least` over all blocks."""
    parts = [unpack(h) for h in sent.column("hashes").to_pylist()]
    hashes = np.concatenate(parts)
    counts = np.concatenate([from_planes(c, np.uint32) for c in sent.column("counts").to_pylist()]).astype(np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    new = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    common = hashes[new][np.add.reduceat(counts, new) >= least]
    return pa.table([sent.column("shard"), sent.column("block"), pa.array([pack(p[member(p, common)]) for p in parts], pa.binary())], names=["shard", "block", "hashes"])


def _spell(block: pa.Table, common: pa.Table, longest: int, shards: int) -> pa.Table:
    """A block's phrases that may be frequent in the corpus, with their counts in the block.

    One row for each language and stretch of hashes; the phrase of no words has the language's number of words.
    """
    shard = _Shard(block, longest)
    hashes = shard.hashes()
    chosen = np.flatnonzero(member(hashes, np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpack, common.column("hashes").to_pylist())]))))
    langs = np.arange(len(shard.langs))
    phrases = pa.concat_arrays([shard.spelled(chosen), pa.array([b""] * len(langs), pa.large_binary())])
    counts = np.append(shard.counts[chosen], shard.words_by_lang)
    lang = np.append(shard.lang[shard.index.numbers[shard.places[chosen]] - 1], langs)
    stretch = np.append((hashes[chosen] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.zeros(len(langs), np.uint64)).astype(np.int64)
    # Within a row phrases keep the order of the index, where those that begin alike are neighbours: that compresses well.
    order = np.lexsort((stretch, lang))
    cuts = np.flatnonzero(np.diff(lang[order] * shards + stretch[order], prepend=-1))
    rows = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)], strict=True)]
    texts = [b"\n".join(phrases.take(pa.array(row)).to_pylist()) for row in rows]
    return pa.table([[shard.langs[lang[r[0]]] for r in rows], [stretch[r[0]] for r in rows], texts, [planes(counts[r]) for r in rows]], schema=_SPELLED)


def _add_up(sent: pa.Table, least: int) -> pa.Table:
    """Phrases of a language and stretch that occur `least` times or more, counted by their letters."""
    phrases = pa.array(b"\n".join(sent.column("phrases").to_pylist()).split(b"\n")).dictionary_encode()
    counts = np.concatenate([from_planes(c, np.int64) for c in sent.column("counts").to_pylist()])
    totals = np.zeros(len(phrases.dictionary), np.int64)
    np.add.at(totals, phrases.indices.to_numpy(), counts)
    spelled = phrases.dictionary.cast(pa.string())
    words = np.where(pc.equal(spelled, "").to_numpy(zero_copy_only=False), 0, pc.count_substring(spelled, " ").to_numpy() + 1)
    found = pa.table([pa.array([sent.column("lang")[0].as_py()] * len(spelled), pa.string()), spelled, words.astype(np.int32), totals], schema=_PHRASES)
    return found.filter(pa.array((totals >= least) | (words == 0)))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Phrases of 1 to `longest` words that occur `least` times or more in a language: lang, phrase, words, count.

    The phrase of no words has the language's number of words, whatever it is.  Texts are in small letters (A to Z only) and cut
    into pieces at `.,;:!?` and line ends; phrases lie within pieces, and overlapping ones count each.  A null text has no
    words, a null language is `und`.
    """
    rows = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    parts, count, _ = blocks_of(rows, block_bytes, lang=F.col("lang"))
    blocks = parts.select("block", "text", "lang").groupBy("block")
    sent = blocks.applyInArrow(lambda block: _count(block, longest, count), _COUNTS_SQL)
    common = sent.groupBy("shard").applyInArrow(lambda sent: _frequent(sent, least), "shard int, block int, hashes binary")
    spelled = blocks.cogroup(common.groupBy("block")).applyInArrow(lambda block, common: _spell(block, common, longest, count), _SPELLED_SQL)
    return spelled.groupBy("lang", "shard").applyInArrow(lambda sent: _add_up(sent, least), _PHRASES_SQL)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, share: float = 0.5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words by how much their parts attract each other.

    A phrase that occurs a times is cut into two parts that occur l and r times; its score is floor(1,000,000 a^2 / (l r)) at
    the cut where that is lowest (the first such cut).  A phrase goes if a longer one around it, itself found `least` times, has
    at least `share` of its places.  Returns lang, rank, phrase, a, l, r, n (all words of the language) and score; ties go to the
    higher a, then by phrase.  See `phrase_counts` for how texts are read.
    """
    counts = stored(phrase_counts(docs, longest, least, block_bytes))
    phrases = counts.where("words > 1").withColumnRenamed("count", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    left, right = (counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0])) for side in ("left", "right"))
    scored = (
        cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
        .join(left, ["lang", "left"]).join(right, ["lang", "right"])
        .withColumn("score", F.expr("(1000000 * cast(a as decimal(38, 0)) * a) div (cast(l as decimal(38, 0)) * r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
    )
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")))
    around = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < share * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
