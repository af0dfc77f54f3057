"""Exchange of sorted hash arrays between blocks of documents and shards of the hash space.

Counting every word window of a corpus as one row each would shuffle several times the corpus.  Here a
block, some megabytes of documents picked by a hash, sends each shard one row: its distinct hashes in the
shard's range, sorted, as differences split into byte planes, which the shuffle then compresses to little more than
their entropy.  A shard merges what all blocks sent and answers each block.  A value that fills a third of the corpus
reaches its shard once per block, so no shard grows with the frequency of a value.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def blocks_of(docs: DataFrame, block_bytes: int = BLOCK_BYTES, **more: Column) -> tuple[DataFrame, int, int]:
    """Documents with a `block` number, how many blocks there are, and the bytes of all texts.

    Columns: `block`, `id` (the doc_id; rows without one count as last), `text`, and `row` with all columns.
    The text inside `row` is emptied, since `text` has it.  `more` adds columns.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // block_bytes + 1
    row = F.struct(*[(F.lit(None).cast("string") if c == "text" else docs[c]).alias(c) for c in docs.columns])
    last = np.iinfo(np.int64).max
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")
    return docs.select(block.alias("block"), F.coalesce(F.col("doc_id").cast("long"), F.lit(int(last))).alias("id"), "text", row.alias("row"), *[c.alias(n) for n, c in more.items()]), count, size


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as byte planes of their differences."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return planes(steps)


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes, and so on: planes of small numbers are mostly zeros."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def shard_bounds(hashes: np.ndarray, shards: int, bits: int = 64) -> np.ndarray:
    """Where each shard's range begins in sorted hashes of `bits` bits, closed by their number."""
    edges = np.array([(i << bits) // shards for i in range(1, shards)], np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array `among`."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a nameless temporary file, mapped into memory, so that they can be paged out."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def texts_of(block: pa.Table) -> list[bytes | None]:
    return block.column("text").cast(pa.binary()).to_pylist()
