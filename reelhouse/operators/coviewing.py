"""Media co-viewing: shared visitors for every pair of media, counted tile by tile.

Media are dealt over tiles by hash, and each pair of tiles gets the viewing rows of its own media.  A task goes through them
visitor by visitor and adds up one matrix of counts, so its memory depends on the size of a tile, not on how many visitors
there are or how much one of them watched.  Every pair of media lies in exactly one pair of tiles: its count is complete there,
and pairs are never shuffled.
"""

from __future__ import annotations

import math
import sys

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored

# Tasks run this module's functions in Python workers; shipping them by value
# lets executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Media per tile, on average: a task holds TILE x TILE counts.
TILE = 4096
# Pairs that are spelled out at once.
PAIRS = 1_000_000

PAIR_SCHEMA = "media_a string, media_b string, shared_visitors bigint, visitors_a bigint, visitors_b bigint"


class _Side:
    """The media of one tile: their codes and how many visitors each has."""

    def __init__(self):
        self.codes: dict[str, int] = {}
        self.visitors = np.zeros(0, np.int64)

    def add(self, media: np.ndarray) -> np.ndarray:
        """Codes of the media, each row counting as a visitor."""
        found, names = pd.factorize(media)
        codes = np.array([self.codes.setdefault(m, len(self.codes)) for m in names], np.int64)[found]
        self.visitors = np.pad(self.visitors, (0, len(self.codes) - len(self.visitors)))
        self.visitors += np.bincount(codes, minlength=len(self.codes))
        return codes


class _TilePair:
    """Shared visitors of the media of two tiles, or of one tile with itself."""

    def __init__(self, same: bool):
        self.same = same
        self.left, self.right = _Side(), _Side()
        self.shared = np.zeros((0, 0), np.int32)

    def add(self, rows: pd.DataFrame) -> None:
        """Count the rows of whole visitors, which are sorted by visitor."""
        visitor = (rows["visitor_key"] != rows["visitor_key"].shift()).cumsum().to_numpy()
        media, in_left, in_right = rows["media_id"].to_numpy(dtype=object), rows["in_left"].to_numpy(), rows["in_right"].to_numpy()
        a, b = self.left.add(media[in_left]), self.right.add(media[in_right])
        room = [max(0, len(side.codes) - n) for side, n in zip((self.left, self.right), self.shared.shape, strict=True)]
        if any(room):
            # Doubling keeps the number of copies small.
            self.shared = np.pad(self.shared, [(0, max(r, n) if r else 0) for r, n in zip(room, self.shared.shape, strict=True)])
        first = np.searchsorted(visitor[in_right], visitor[in_left], "left")
        partners = np.searchsorted(visitor[in_right], visitor[in_left], "right") - first
        ends = np.cumsum(partners)
        lo = 0
        while lo < len(a):
            done = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
            n = partners[lo:hi]
            within = np.arange(n.sum()) - np.repeat(ends[lo:hi] - n - done, n)
            np.add.at(self.shared, (np.repeat(a[lo:hi], n), b[np.repeat(first[lo:hi], n) + within]), 1)
            lo = hi

    def pairs(self) -> Iterator[pd.DataFrame]:
        left, right = (np.array([*side.codes, None], dtype=object)[:-1] for side in (self.left, self.right))
        rank = {m: i for i, m in enumerate(sorted({*left, *right}))}
        rank_l, rank_r = (np.array([rank[m] for m in names], np.int64) for names in (left, right))
        step = max(1, PAIRS // max(1, len(right)))
        for lo in range(0, len(left), step):
            a, b = np.nonzero(self.shared[lo : min(lo + step, len(left)), : len(right)])
            a += lo
            if self.same:
                once = rank_l[a] < rank_r[b]
                a, b = a[once], b[once]
            ordered = rank_l[a] < rank_r[b]
            seen_a, seen_b = self.left.visitors[a], self.right.visitors[b]
            yield pd.DataFrame({
                "media_a": np.where(ordered, left[a], right[b]),
                "media_b": np.where(ordered, right[b], left[a]),
                "shared_visitors": self.shared[a, b].astype(np.int64),
                "visitors_a": np.where(ordered, seen_a, seen_b),
                "visitors_b": np.where(ordered, seen_b, seen_a),
            })


def _partition_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of a partition sorted by pair of tiles and visitor.

    A visitor's rows may go on in the next batch, so those of the last visitor wait for it.
    """
    tiles, pair, waiting = None, None, None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        if rows.empty:
            continue
        last = rows.iloc[-1]
        open_rows = ((rows["tile_a"] == last["tile_a"]) & (rows["tile_b"] == last["tile_b"]) & (rows["visitor_key"] == last["visitor_key"])).to_numpy()
        waiting = rows[open_rows]
        for key, part in rows[~open_rows].groupby(["tile_a", "tile_b"], sort=False):
            if key != tiles:
                if pair:
                    yield from pair.pairs()
                tiles, pair = key, _TilePair(key[0] == key[1])
            pair.add(part)
    if waiting is not None:
        key = (waiting["tile_a"].iat[0], waiting["tile_b"].iat[0])
        if key != tiles:
            if pair:
                yield from pair.pairs()
            pair = _TilePair(key[0] == key[1])
        pair.add(waiting)
        yield from pair.pairs()


def media_co_viewing(tracked: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per unordered media pair (media_a < media_b) sharing visitors: shared_visitors, visitors_a, visitors_b."""
    viewing = stored(tracked.select("visitor_key", "media_id").distinct())
    n = partitions or int(tracked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Enough tiles to bound each, and to give every partition a pair of them.
    tiles = max(math.ceil(viewing.select("media_id").distinct().count() / TILE), math.isqrt(2 * n) + 1)
    tile, other = F.pmod(F.xxhash64("media_id"), F.lit(tiles)), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = viewing.withColumn("tile", tile.cast("int")).withColumn("other", other).select(
        F.least("tile", "other").alias("tile_a"),
        F.greatest("tile", "other").alias("tile_b"),
        "visitor_key",
        "media_id",
        (F.col("tile") <= F.col("other")).alias("in_left"),
        (F.col("tile") >= F.col("other")).alias("in_right"),
    )
    sorted_rows = dealt.repartition(n, "tile_a", "tile_b").sortWithinPartitions("tile_a", "tile_b", "visitor_key")
    return sorted_rows.mapInPandas(_partition_pairs, PAIR_SCHEMA)
