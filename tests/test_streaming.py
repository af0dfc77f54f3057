"""Stream upserts equal the batch silver tables whatever the micro-batch split and arrival order."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import path_ingest_date
from reelhouse.sources.pulls import read_table
from reelhouse.streaming import jobs, upserts
from tests.frames import rows


def _split_source(spark, root, table, descending):
    """Write the pull table as one file per ingest date, newest first when ``descending``."""
    raw = read_table(spark, root, table)
    folder = tempfile.mkdtemp(prefix=f"src-{table}-")
    dates = sorted(r["d"] for r in raw.select(path_ingest_date("file_path").alias("d")).distinct().collect() if r["d"])
    if descending:
        dates = dates[::-1]
    chunks = [dates[i : i + 15] for i in range(0, len(dates), 15)]
    for i, chunk in enumerate(chunks):
        part = raw.where(path_ingest_date("file_path").isin(chunk))
        part.coalesce(1).write.parquet(f"{folder}/batch={i:03d}")
    return folder, raw, len(chunks)


def test_audience_day_emptied_by_a_later_delivery(spark):
    """A session re-delivered with a new time leaves its old day empty (made-up rows for the test)."""
    from reelhouse.sources.pulls import EVENT_PULLS

    folder = tempfile.mkdtemp(prefix="src-moved-")
    first = [("events/ingest_date=2026-09-01/media_id=m1/page_0001.json", "e1", "m1", "v1", "2026-08-30T10:00:00Z")]
    later = [("events/ingest_date=2026-09-02/media_id=m1/page_0001.json", "e1", "m1", "v1", "2026-08-31T10:00:00Z")]
    cols = ["file_path", "event_key", "media_id", "visitor_key", "received_at"]
    for i, data in enumerate((first, later)):
        df = spark.createDataFrame(data, cols)
        for f in EVENT_PULLS.fields:
            if f.name not in cols:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        df.select(*[f.name for f in EVENT_PULLS.fields]).coalesce(1).write.parquet(f"{folder}/batch={i}")
    got = jobs.drain_audience(spark, folder + "/*")
    assert [(str(r["date"]), r["unique_visitors"], r["event_count"]) for r in got.collect()] == [("2026-08-31", 1, 1)]


def test_audience_batch_adds_only_what_it_changed(spark):
    """Made-up deliveries for the test: one session moves to another day, one comes again unchanged, one is new."""
    first = [("e1", "m1", "v1", "2026-08-30 10:00:00", "2026-09-01", "0"), ("e2", "m1", "v2", "2026-08-30 11:00:00", "2026-09-01", "0")]
    second = [("e1", "m1", "v1", "2026-08-31 10:00:00", "2026-09-02", "1"), ("e3", "m2", "", "2026-08-30 12:00:00", "2026-09-02", "1")]
    again = [("e2", "m1", "v2", "2026-08-30 11:00:00", "2026-08-31", "1")]
    names = ["event_key", "media_id", "visitor_key", "received_at", "ingest_date", "batch"]
    frame = spark.createDataFrame(first + second + again, names)
    events = frame.withColumn("received_at", F.col("received_at").cast("timestamp")).withColumn("ingest_date", F.col("ingest_date").cast("date"))
    changes = {(r.media_id, str(r.date), r.visitor_key, r.sessions) for r in upserts.audience_changes(events, 1).collect()}
    assert changes == {("m1", "2026-08-30", "v1", -1), ("m1", "2026-08-31", "v1", 1), ("m2", "2026-08-30", "", 1)}
