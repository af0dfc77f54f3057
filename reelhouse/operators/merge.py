"""Last-write-wins merge: keep one whole row per natural key.

The winner is the first row by the declared order columns (descending,
NULL last) and then, so that the choice is total and independent of input
order and partitioning, the greatest row column by column in output order
with NULL lowest.  The window is planned with a partial top-1
(``WindowGroupLimit``) before the shuffle, so a key holding a large share of
the rows reaches the exchange as at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> list[Column]:
    """Total order within a key: ``order`` first, then every other column, greatest first."""
    rest = [F.col(c).desc_nulls_last() for c in df.columns if c not in keys]
    return [*order, *rest]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the winner under :func:`row_order`. NULL keys form a key of their own."""
    w = Window.partitionBy(*keys).orderBy(*row_order(df, keys, order))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def among(rows: DataFrame, keys: DataFrame, join: str = "left_semi") -> DataFrame:
    """Rows whose values of the columns of ``keys`` are among them (with ``left_anti``: are not); NULL equals NULL."""
    wanted = keys.select(*[F.col(c).alias(f"wanted_{c}") for c in keys.columns])
    same = [rows[c].eqNullSafe(wanted[f"wanted_{c}"]) for c in keys.columns]
    return rows.join(wanted, same, join)


def merge_latest(
    current: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``current``: union by name, then keep the winner per key.

    Columns missing on one side are filled with NULL, so a new column
    evolves the table additively.  Nothing is deleted: a key present only
    in ``current`` survives unchanged.  Because the winner depends only on
    the set of rows, merging the same batch twice is a no-op.
    """
    rows = incoming if current is None else current.unionByName(incoming, allowMissingColumns=True)
    return latest_per_key(rows, keys, order)
