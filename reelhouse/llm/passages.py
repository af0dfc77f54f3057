"""Remove passages that an earlier document already has.

A window of thirteen words repeats if its word sequence also starts in a document with a smaller id; every
word of a repeating window goes.  Two passes find them.  First, each block of documents sketches its windows:
a count-min sketch with one very wide row, kept as the sorted list of cells in use.  Merged sketches can only overestimate
how many blocks hold a window, so a cell used by one block rules its windows out for good.  Second, windows in
cells of several blocks are grouped exactly, with the smallest document id of each.  Windows of different blocks count as
equal if two independent hashes agree, 96 bits in all: by 64 bits alone, some of 10^13 windows would be taken for others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import BLOCK_BYTES, blocks_of, from_planes, member, pack, planes, shard_bounds, texts_of, unpack
from reelhouse.llm.frames import unpacked
from reelhouse.llm.words import PIECE_BYTES, Words, covered, mix, span_hashes

WINDOW = 13
CELLS_PER_BYTE = 8

_CELLS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("cells", pa.binary())])
_WINDOWS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("checks", pa.binary()), ("firsts", pa.binary())])
_CELLS_SQL = "shard int, block int, cells binary"
_WINDOWS_SQL = "shard int, block int, hashes binary, checks binary, firsts binary"


def _runs(texts: list[bytes | None]) -> list[tuple[int, int]]:
    """Runs of texts of about `PIECE_BYTES` bytes, as (begin, end)."""
    sizes = np.cumsum([len(t or b"") + 1 for t in texts])
    cuts = np.flatnonzero(np.diff(sizes // PIECE_BYTES)) + 1
    return list(zip([0, *cuts], [*cuts, len(texts)], strict=True))


def _first_ids(block: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct window hashes of a block, sorted, and the smallest document id with each."""
    ids, texts = block.column("id").to_numpy(), texts_of(block)
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for begin, end in _runs(texts):
        words = Words(texts[begin:end])
        at, found = words.windows(n)
        hashes.append(found)
        owners.append(ids[begin:end][words.doc[at]])
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    new = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    return hashes[new], np.minimum.reduceat(owners, new) if len(new) else owners


def _checks(block: pa.Table, n: int, hashes: np.ndarray) -> np.ndarray:
    """For sorted window hashes of a block, 32 bits of another hash of the same words."""
    texts, checks = texts_of(block), np.zeros(len(hashes), np.uint32)
    for begin, end in _runs(texts):
        words = Words(texts[begin:end])
        own = words.hashes()
        at, found = words.windows(n, own)
        known = member(found, hashes)
        at, found = at[known], found[known]
        checks[np.searchsorted(hashes, found)] = span_hashes(mix(~own), at, at + n) >> np.uint64(32)
    return checks


def _number(table: pa.Table, column: str) -> int:
    return table.column(column)[0].as_py()


def _sketch(block: pa.Table, n: int, shards: int, bits: int) -> pa.Table:
    """The cells that a block's windows use, one row per shard."""
    cells = np.unique(_first_ids(block, n)[0] >> np.uint64(64 - bits))
    cuts = shard_bounds(cells, shards, bits)
    rows = [(i, pack(cells[a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.table([[i for i, _ in rows], [_number(block, "block")] * len(rows), [c for _, c in rows]], schema=_CELLS)


def _merge_sketches(sent: pa.Table) -> pa.Table:
    """For each block, those of its cells that other blocks use too."""
    parts = [unpack(x) for x in sent.column("cells").to_pylist()]
    cells = np.sort(np.concatenate(parts))
    shared = np.unique(cells[1:][cells[1:] == cells[:-1]])
    return sent.set_column(2, "cells", pa.array([pack(p[member(p, shared)]) for p in parts], pa.binary())).cast(_CELLS)


def _candidates(block: pa.Table, shared: pa.Table, n: int, shards: int, bits: int) -> pa.Table:
    """A block's windows in shared cells, each with the smallest document id, one row per shard."""
    hashes, firsts = _first_ids(block, n)
    cells = np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpack, shared.column("cells").to_pylist())]))
    keep = member(hashes >> np.uint64(64 - bits), cells)
    hashes, firsts = hashes[keep], firsts[keep]
    cuts = shard_bounds(hashes, shards)
    checks = _checks(block, n, hashes)
    spans = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    sent = [[pack(hashes[a:b]) for _, a, b in spans], *([planes(values[a:b]) for _, a, b in spans] for values in (checks, firsts))]
    return pa.table([[i for i, _, _ in spans], [_number(block, "block")] * len(spans), *sent], schema=_WINDOWS)


def _group_exactly(sent: pa.Table) -> pa.Table:
    """For each block, those of its windows that a smaller document of another block has."""
    parts = [unpack(h) for h in sent.column("hashes").to_pylist()]
    checks, firsts = (np.concatenate([from_planes(x, kind) for x in sent.column(name).to_pylist()]) for name, kind in (("checks", np.uint32), ("firsts", np.int64)))
    hashes = np.concatenate(parts)
    order = np.lexsort((checks, hashes))
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0))
    smallest = np.minimum.reduceat(firsts[order], np.flatnonzero(new))
    repeats = np.empty(len(hashes), bool)
    repeats[order] = smallest[np.cumsum(new) - 1] < firsts[order]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    earlier = [pack(p[again]) for p, again in zip(parts, np.split(repeats, cuts), strict=True)]
    return pa.table([sent.column("shard"), sent.column("block"), pa.array(earlier, pa.binary())], schema=_CELLS)


def _cut(block: pa.Table, earlier: pa.Table, n: int) -> pa.Table:
    """Texts without the words of repeating windows, and how many words there were and went."""
    texts, ids = texts_of(block), block.column("id").to_numpy()
    hashes, firsts = _first_ids(block, n)
    gone = np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpack, earlier.column("cells").to_pylist())]))
    kept, sizes, removed = [], [], []
    for begin, end in _runs(texts):
        words = Words(texts[begin:end])
        at, found = words.windows(n)
        repeats = member(found, gone) | (firsts[np.searchsorted(hashes, found)] < ids[begin:end][words.doc[at]])
        drop = covered(at[repeats], n, len(words.doc))
        lost = np.add.reduceat(np.append(drop, False), words.first[:-1]) * (words.counts > 0)
        sizes.append(words.counts)
        removed.append(lost)
        for i, text in enumerate(texts[begin:end]):
            kept.append(_without(text, words, i, drop) if lost[i] else text)
    text = pa.array(kept, pa.binary()).cast(pa.string())
    return pa.table({"row": block.column("row"), "text": text, "n_words": np.concatenate(sizes), "n_removed": np.concatenate(removed).astype(np.int64)})


def _without(text: bytes, words: Words, i: int, drop: np.ndarray) -> bytes:
    """A text without its dropped words and the white space after each."""
    a, b = words.first[i], words.first[i + 1]
    starts, gone = words.starts[a:b] - words.text_starts[i], drop[a:b]
    turns = np.flatnonzero(np.diff(gone, prepend=gone[:1]))
    edges = [0, *starts[turns].tolist(), len(text)]
    first = 1 if gone[0] else 0
    return b"".join(text[x:y] for x, y in list(zip(edges[:-1], edges[1:], strict=True))[first::2])


def remove_repeated_passages(docs: DataFrame, n: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All documents, with words covered by repeating n-word windows cut from `text`.

    Adds `n_words` (words before the cut) and `n_removed`.  Words keep their white space.  Windows are judged on the
    texts as they come in.  A null text stays null and has no words; a text that repeats whole becomes empty.  A row without an id counts as
    later than all others; rows that share an id don't repeat each other.  Columns of the same names as the new ones are replaced.
    """
    parts, count, size = blocks_of(docs, block_bytes)
    bits = min(63, max(16, (CELLS_PER_BYTE * size).bit_length()))
    blocks = parts.groupBy("block")
    cells = blocks.applyInArrow(lambda block: _sketch(block, n, count, bits), _CELLS_SQL)
    shared = cells.groupBy("shard").applyInArrow(_merge_sketches, _CELLS_SQL)
    windows = blocks.cogroup(shared.groupBy("block")).applyInArrow(lambda block, shared: _candidates(block, shared, n, count, bits), _WINDOWS_SQL)
    earlier = windows.groupBy("shard").applyInArrow(_group_exactly, _CELLS_SQL)
    row = parts.schema["row"].dataType.simpleString()
    result = blocks.cogroup(earlier.groupBy("block")).applyInArrow(lambda block, earlier: _cut(block, earlier, n), f"row {row}, text string, n_words bigint, n_removed bigint")
    return unpacked(result, "text", "n_words", "n_removed")


def cut_repeated_passages(docs: DataFrame, n: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents with their columns, without repeating passages; those of which no word is left go.  `n_chars`, if there, follows the text."""
    cut = remove_repeated_passages(docs, n, block_bytes).where("n_removed = 0 or n_removed < n_words")
    cut = cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut
    return cut.select(docs.columns)
