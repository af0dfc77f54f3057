"""Words of many texts at once: where they lie in one buffer, and 64-bit hashes of words and word windows.

A word is a run of bytes other than the ASCII white space (space, tab to carriage return).  A hash is a
polynomial over the values it spans, modulo 2^64, taken from one prefix sum, so a window of thirteen words
costs as much as one of two.  Two given spans collide with a chance of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_random = np.random.Generator(np.random.PCG64(20))
_BYTE_VALUES = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATES = np.zeros(256, bool)
_SEPARATES[[9, 10, 11, 12, 13, 32]] = True

#: ASCII capitals to small letters, all else as it is.
LOWER = bytes(range(256)).lower()
#: The same, with every ASCII character that is neither letter nor digit as a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)


class _Powers:
    """Powers of an odd number modulo 2^64, extended to the longest text seen."""

    def __init__(self, base: int):
        self.base = np.uint64(base)
        self.table = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, PIECE_BYTES + PIECE_BYTES // 8), self.base)
            steps[0] = 1
            self.table = np.cumprod(steps, dtype=np.uint64)
        return self.table[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each values[start:end]; equal spans hash alike wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES.upto(len(values) + 1)[starts])


class Words:
    """The words of a list of texts (bytes or None).

    `table` changes single bytes first, as bytes.translate does.  `starts` and `ends` give each word's place in `buffer`, `doc` the index of its text, and
    `first` the index of each text's first word, closed by the number of words.
    """

    def __init__(self, texts: list[bytes | None], table: bytes | None = None):
        texts = [t or b"" for t in texts]
        joined = b"\n".join([*texts, b""])
        self.buffer = np.frombuffer(joined.translate(table), np.uint8)
        inside = np.zeros(len(self.buffer) + 2, np.int8)
        inside[1:-1] = ~_SEPARATES[self.buffer]
        turns = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_starts = np.cumsum(sizes) - sizes
        self.first = np.append(np.searchsorted(self.starts, self.text_starts), len(self.starts))
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A hash of each word; the buffer is taken in stretches, since each of its bytes needs many for a while."""
        found = np.empty(len(self.starts), np.uint64)
        cuts = np.unique(np.append(np.searchsorted(self.starts, np.arange(0, len(self.buffer), PIECE_BYTES)), len(found)))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            low, high = self.starts[a], self.ends[b - 1]
            found[a:b] = span_hashes(_BYTE_VALUES.take(self.buffer[low:high], mode="clip"), self.starts[a:b] - low, self.ends[a:b] - low)
        return found

    def windows(self, n: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every n consecutive words of one text."""
        hashes = self.hashes() if hashes is None else hashes
        at = np.flatnonzero(self.doc[n - 1 :] == self.doc[: len(self.doc) - n + 1]) if len(self.doc) >= n else np.empty(0, np.int64)
        return at, span_hashes(hashes, at, at + n)


def covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of `size` words lie in one of the n-word windows that start at `at`."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps[:-1]) > 0


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut batches into runs of rows whose texts hold about `limit` bytes, with those texts; a longer text stands alone."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary()).to_pylist()
        begin = size = 0
        for i, text in enumerate(texts):
            length = len(text or b"") + 1
            if i > begin and size + length > limit:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += length
        if texts:
            yield batch.slice(begin), texts[begin:]
