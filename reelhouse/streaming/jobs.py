"""Stream jobs over a folder of pull tables: each drains the pull table as a stream.

The pull table is read with the file stream source, in micro-batches of
a bounded size, and upserted as described in :mod:`reelhouse.streaming.upserts`.
A job returns the stored table once the stream has drained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import clean
from reelhouse.session import ensure_utc, new_workspace
from reelhouse.sources.pulls import PULL_TABLES
from reelhouse.sources.store import TableStore
from reelhouse.streaming import upserts

#: Bytes of a micro-batch: the number of batches follows the amount of data, not the number of files it came in.
BATCH_SIZE = 512 << 20

def pull_stream(spark: SparkSession, path: str, table: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """A pull table (a file or a folder of files) as a stream, in micro-batches of about ``batch_size`` bytes, one file at least.

    The last path segment is wrapped as a one-alternative glob (``{name}``)
    so the file stream source accepts a single file as well as a folder.
    """
    schema = PULL_TABLES[table][1]
    parent, _, name = path.rstrip("/").rpartition("/")
    source = f"{parent}/{{{name}}}" if name and "{" not in name else path
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_size).parquet(source)


def drain_upsert(spark: SparkSession, source: str, pulls: str, table: str, workspace: str | None = None) -> DataFrame:
    """Upsert the whole stream of a pull table at ``source`` into a silver table below ``workspace``; returns that table."""
    ensure_utc(spark)
    store = TableStore(spark, workspace or new_workspace(spark, f"stream-{table}"))
    upserts.start_upsert(pull_stream(spark, source, pulls), store, table, f"{store.root}/checkpoint").awaitTermination()
    found = upserts.read_streamed(store, table)
    return upserts.CLEANERS[table](spark.createDataFrame([], PULL_TABLES[pulls][1])) if found is None else found


def drain_audience(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Upsert the event stream and keep the per-media, per-day audience current; returns the audience."""
    ensure_utc(spark)
    store = TableStore(spark, workspace or new_workspace(spark, "stream-audience"))
    stream = pull_stream(spark, source, "event_pulls")
    upserts.start_upsert(stream, store, "events", f"{store.root}/checkpoint", with_audience=True).awaitTermination()
    found = upserts.read_streamed(store, upserts.AUDIENCE)
    if found is None:
        return upserts.audience_slices(clean.clean_events(spark.createDataFrame([], PULL_TABLES["event_pulls"][1])))
    return found


def events_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Delivered sessions upserted continuously into the events table, latest delivery winning."""
    return drain_upsert(spark, f"{root.rstrip('/')}/event_pulls.parquet", "event_pulls", "events")


def daily_stats_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics upserted continuously, restated days replacing earlier values."""
    return drain_upsert(spark, f"{root.rstrip('/')}/daily_stat_pulls.parquet", "daily_stat_pulls", "media_stats_daily")


def visitors_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Visitor profiles upserted continuously, latest pull and activity winning."""
    return drain_upsert(spark, f"{root.rstrip('/')}/visitor_pulls.parquet", "visitor_pulls", "visitors")


def streaming_daily_audience(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors and sessions per media and UTC day, maintained as sessions stream in."""
    return drain_audience(spark, f"{root.rstrip('/')}/event_pulls.parquet")
