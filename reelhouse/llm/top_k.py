"""Exact search for the vectors with the highest inner products, in three phases with one threshold.

A score is the sum of partial scores, one for each of a few lists of dimensions.  Queries and vectors meet in tiles of
bounded size, and every tile holds a piece of each list.

1. Every tile takes the tops of its lists, completes their scores and sends the best of them.  The k-th best that a query
   gets from all tiles is a safe cutoff: at least k vectors reach it.
2. The cutoffs go back to the tiles.  A sum of m parts that reaches a cutoff has a part that reaches an m-th of it, so the
   entries above that uniform threshold, in any list, suffice.
3. Only those entries are completed to exact scores, and only those that reach the cutoff leave the tile, k a query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one tile, about.
TILE_VECTORS, TILE_QUERIES = 4096, 16384
#: Queries of a tile that are scored at once.
STRETCH = 512
_LOWEST = np.iinfo(np.int64).min

_SCORES = pa.schema([("query_id", pa.int64()), ("scores", pa.list_(pa.int64()))])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _whole(vector: str) -> Column:
    """A vector that is there and has only finite components."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _grid(rows: pa.Table, scale: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their vectors as rows of whole numbers, short ones filled up with zeros."""
    ids = rows.column("id").to_numpy()
    grid = np.zeros((len(ids), width))
    if len(ids):
        lists = rows.column("vector").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        grid[np.repeat(np.arange(len(ids)), sizes), at] = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*grid.T[::-1], ids))
        order = order[np.append(np.diff(ids[order]) != 0, True)]
        ids, grid = ids[order], grid[order]
    return ids, grid


def _exact_type(a: np.ndarray, b: np.ndarray, lists: int) -> type:
    """The fastest number type in which no score of the two grids is rounded; 64-bit whole numbers wrap around."""
    most = a.shape[1] * lists * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def _tile(queries: pa.Table, vectors: pa.Table, scale: float, lists: int) -> Iterator[tuple]:
    """For each stretch of queries: where it lies, their ids, the vectors' ids, and the partial scores in each list."""
    width = max(1, *(pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0 for t in (queries, vectors)))
    (asked, a), (ids, b) = _grid(queries, scale, width), _grid(vectors, scale, width)
    kind = _exact_type(a, b, lists)
    if kind is np.int64:
        a, b = (np.clip(x, -(2.0**63), np.nextafter(2.0**63, 0)) for x in (a, b))
    a, b = a.astype(kind), b.astype(kind)
    for i in range(0, len(asked), STRETCH):
        part = a[i : i + STRETCH]
        yield asked[i : i + STRETCH], ids, [part[:, j::lists] @ b[:, j::lists].T for j in range(lists)]


def _best_of_lists(queries: pa.Table, vectors: pa.Table, scale: float, lists: int, wanted: int) -> pa.Table:
    """The tops of a tile's lists with their whole scores, `wanted` a query."""
    found = [_SCORES.empty_table()]
    for asked, ids, parts in _tile(queries, vectors, scale, lists):
        top = min(wanted + 1, len(ids))
        if top:
            at = np.sort(np.hstack([np.argpartition(p, len(ids) - top, axis=1)[:, len(ids) - top :] for p in parts]), axis=1)
            scores = sum(np.take_along_axis(p, at, 1) for p in parts).astype(np.int64)
            skip = (ids[at] == asked[:, None]) | (np.diff(at, axis=1, prepend=-1) == 0)
            scores[skip] = _LOWEST
            kept = [row[row > _LOWEST] for row in np.sort(scores, axis=1)[:, : -wanted - 1 : -1]]
            found.append(pa.table([asked, pa.array(kept, pa.list_(pa.int64()))], schema=_SCORES))
    return pa.concat_tables(found)


def _above_cutoff(queries: pa.Table, vectors: pa.Table, scale: float, lists: int, k: int) -> pa.Table:
    """Vectors of a tile that reach their query's cutoff, `k` a query at most; without a cutoff all count."""
    cutoffs = dict(zip(queries.column("id").to_pylist(), queries.column("cutoff").to_pylist(), strict=True))
    found = [_FOUND.empty_table()]
    for asked, ids, parts in _tile(queries, vectors, scale, lists):
        least = np.array([_LOWEST if cutoffs[i] is None else cutoffs[i] for i in asked.tolist()], np.int64)
        enough = np.logical_or.reduce([p >= (least / lists)[:, None].astype(p.dtype if p.dtype.kind == "f" else float) for p in parts])
        row, column = np.nonzero(enough)
        scores = sum(p[row, column] for p in parts).astype(np.int64)
        keep = (scores >= least[row]) & (ids[column] != asked[row])
        row, column, scores = row[keep], column[keep], scores[keep]
        order = np.lexsort((ids[column], ~scores, row))
        row, column, scores = row[order], column[order], scores[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pa.table([asked[row[first]], ids[column[first]], scores[first]], schema=_FOUND))
    return pa.concat_tables(found)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 1.0, lists: int = 2) -> DataFrame:
    """The `k` rows of `vectors` with the highest inner products for every row of `queries`; both have `id` and `vector`.

    Components become floor(scale * x) first, so scores are whole numbers.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller id.  A query's own id is no answer to it.  Rows without an id, and vectors that are null
    or hold a null or non-finite component, take no part.  Of rows that share an id the greatest vector counts.  A shorter
    vector has zeros at its end.  Scores beyond 64 bits wrap around.
    """
    vectors, queries = (df.select(F.col("id").cast("long").alias("id"), F.col("vector").alias("vector")).where(F.col("id").isNotNull() & _whole("vector")) for df in (vectors, queries))
    slices, blocks = vectors.count() // TILE_VECTORS + 1, queries.count() // TILE_QUERIES + 1
    wanted = min(k, -(-2 * k // slices))

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    tiles = spread(vectors, "slice", slices, "block", blocks).groupBy("block", "slice")
    asked = spread(queries, "block", blocks, "slice", slices).groupBy("block", "slice")
    sent = asked.cogroup(tiles).applyInArrow(lambda q, v: _best_of_lists(q, v, scale, lists, wanted), "query_id long, scores array<long>")
    best = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)
    cutoffs = sent.groupBy(F.col("query_id").alias("id")).agg(F.get(best, F.lit(k - 1)).alias("cutoff"))
    known = spread(queries.join(cutoffs, "id", "left"), "block", blocks, "slice", slices).groupBy("block", "slice")
    found = known.cogroup(tiles).applyInArrow(lambda q, v: _above_cutoff(q, v, scale, lists, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
