"""Continuous last-write-wins upserts of feed pulls with Structured Streaming.

Each micro-batch adds its own rows as one partition, which a batch that runs again after a stop replaces.  Readers keep the
latest row of each key.  The winner depends only on the set of rows seen, so late rows count however late they come.

The audience is kept as sessions per media, UTC day and visitor.  A batch adds what it changed: +1 where a session is now, -1 where
it was before.  It looks up earlier deliveries of its own sessions only, and no day is ever counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import clean
from reelhouse.operators.merge import among
from reelhouse.plans.silver import SLICE, latest
from reelhouse.sources.store import TableStore

CLEANERS = {"events": clean.clean_events, "media_stats_daily": clean.clean_stats_daily, "visitors": clean.clean_visitors}
AUDIENCE = "audience"
#: What the winner among a session's deliveries is chosen by; the same order as in :func:`reelhouse.plans.silver.latest`.
DELIVERY = ("ingest_date", "media_id", "visitor_key", "received_at")


def audience_slices(events: DataFrame) -> DataFrame:
    """Distinct visitors and sessions per media and UTC day over stored events."""
    rows = events.where("media_id is not null and visitor_key is not null and received_at is not null")
    return rows.groupBy("media_id", F.to_date("received_at").alias("date")).agg(
        F.count_distinct("visitor_key").alias("unique_visitors"), F.count_distinct("event_key").alias("event_count")
    )


def read_streamed(store: TableStore, table: str) -> DataFrame | None:
    """The current rows of a table that a stream keeps, or None before its first row."""
    found = store.read(table)
    if found is None:
        return None
    if table == AUDIENCE:
        visitors = found.groupBy(*SLICE, "visitor_key").agg(F.sum("sessions").alias("sessions")).where("sessions > 0")
        return visitors.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("unique_visitors"), F.sum("sessions").alias("event_count"))
    return latest(found.drop("batch"), table)


def upsert_batch(batch: DataFrame, number: int, store: TableStore, table: str, with_audience: bool = False) -> None:
    """Add one micro-batch to `table`; with the audience, add where its sessions are now and take away where they were."""
    rows = latest(CLEANERS[table](batch), table).withColumn("batch", F.lit(str(number)))
    store.replace(rows, table, "batch")
    if with_audience and store.exists(table):
        changes = audience_changes(store.read(table), number).withColumn("batch", F.lit(str(number)))
        store.replace(changes, AUDIENCE, "batch")


def audience_changes(events: DataFrame, number: int) -> DataFrame:
    """Sessions that micro-batch `number` added to each media, UTC day and visitor, less those it moved away."""
    batch, delivery = F.col("batch").cast("long"), F.struct(*DELIVERY)
    deliveries = events.where(batch <= number).select("event_key", *DELIVERY, "batch")
    own = events.where(batch == number).select("event_key").distinct()
    winners = among(deliveries, own).groupBy("event_key").agg(F.max(delivery).alias("now"), F.max(F.when(batch < number, delivery)).alias("before"))
    moves = F.inline(F.array(*[F.struct(F.col(side).alias("session"), F.lit(n).cast("long").alias("sessions")) for side, n in (("now", 1), ("before", -1))]))
    placed = winners.where(~F.col("now").eqNullSafe(F.col("before"))).select(moves).select(
        "session.media_id", F.to_date("session.received_at").alias("date"), "session.visitor_key", "sessions"
    )
    counted = placed.where("media_id is not null and date is not null and visitor_key is not null")
    return counted.groupBy(*SLICE, "visitor_key").agg(F.sum("sessions").alias("sessions")).where("sessions <> 0")


def start_upsert(stream: DataFrame, store: TableStore, table: str, checkpoint: str, with_audience: bool = False):
    """Start the upsert of a raw pull stream; it drains what is there and stops, which suits a scheduled run."""
    writer = stream.writeStream.foreachBatch(lambda batch, number: upsert_batch(batch, number, store, table, with_audience))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
