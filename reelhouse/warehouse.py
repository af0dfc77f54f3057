"""Lazily built layers of the warehouse over one folder of pull tables.

``Warehouse(spark, root)`` reads the six pulls below ``root`` and exposes
each silver and gold table as a DataFrame built on first use, so a job
plans only the tables it reads.  Nothing is computed until a job acts on a
result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import path_ingest_date
from reelhouse.operators import clean, model
from reelhouse.operators.calendar import date_dimension
from reelhouse.operators.reports import latest_snapshot_rows
from reelhouse.session import ensure_utc
from reelhouse.sources.pulls import Pulls, read_pulls, read_table


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, pulls: Pulls | None = None):
        self.spark = ensure_utc(spark)
        self.root = root
        self._pulls = pulls

    @cached_property
    def pulls(self) -> Pulls:
        return self._pulls if self._pulls is not None else read_pulls(self.spark, self.root)

    def control(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    # ------------------------------------------------------------ silver

    @cached_property
    def media(self) -> DataFrame:
        return clean.silver_media(self.pulls.media)

    @cached_property
    def stats_snapshot(self) -> DataFrame:
        return clean.silver_stats_snapshot(self.pulls.stats)

    @cached_property
    def stats_daily(self) -> DataFrame:
        return clean.silver_stats_daily(self.pulls.daily)

    @cached_property
    def engagement_curve(self) -> DataFrame:
        return clean.silver_engagement_curve(self.pulls.curves)

    @cached_property
    def events(self) -> DataFrame:
        return clean.silver_events(self.pulls.events)

    @cached_property
    def visitors(self) -> DataFrame:
        return clean.silver_visitors(self.pulls.visitors)

    @cached_property
    def silver(self) -> clean.Silver:
        return clean.Silver(
            self.media, self.stats_snapshot, self.stats_daily, self.engagement_curve, self.events, self.visitors
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return date_dimension(self.spark)

    # ------------------------------------------------------------ gold

    @cached_property
    def media_ids(self) -> DataFrame:
        """Media ids of the media table: every hashed_id delivered once, so that the set stays small enough to broadcast."""
        return self.pulls.media.select(F.col("hashed_id").alias("media_id")).distinct()

    @cached_property
    def tracked(self) -> DataFrame:
        return model.tracked_silver_events(self.events, self.media_ids)

    @cached_property
    def dim_media(self) -> DataFrame:
        return model.dim_media(clean.clean_media(self.pulls.media))

    @cached_property
    def dim_visitor(self) -> DataFrame:
        return model.dim_visitor(self.tracked, self.visitors)

    @cached_property
    def fact_media_daily(self) -> DataFrame:
        return model.fact_media_daily(self.stats_daily, model.daily_audience(self.tracked))

    @cached_property
    def fact_media_engagement(self) -> DataFrame:
        return model.fact_media_engagement(self.tracked, self.dim_media, self.fact_media_daily)

    @cached_property
    def fact_media_cumulative(self) -> DataFrame:
        return model.fact_media_cumulative(self.stats_snapshot)

    @cached_property
    def fact_engagement_curve(self) -> DataFrame:
        return model.fact_engagement_curve(self.engagement_curve)

    @cached_property
    def latest_engagement_curve(self) -> DataFrame:
        """The curve fact of the latest snapshot date; curves of other dates are never unpacked."""
        dated = self.pulls.curves.withColumn("ingest_date", path_ingest_date("file_path"))
        return model.fact_engagement_curve(clean.silver_engagement_curve(latest_snapshot_rows(dated, "ingest_date")))

    @cached_property
    def gold(self) -> model.Gold:
        return model.Gold(
            self.dim_media,
            self.calendar,
            self.dim_visitor,
            self.fact_media_daily,
            self.fact_media_engagement,
            self.fact_media_cumulative,
            self.fact_engagement_curve,
        )


class StoredWarehouse:
    """The same layers read from published tables instead of rebuilt from pulls.

    Reports and checks take DataFrames, so they run unchanged over a store
    that ``silver_daily_load`` / ``gold_build`` / ``daily_refresh`` maintain::

        w = StoredWarehouse(spark, "/shared/warehouse/tables")
        reports.monthly_media_performance(w.fact_media_daily, w.dim_media, w.calendar)
    """

    SILVER = {
        "media": "media",
        "stats_snapshot": "media_stats_snapshot",
        "stats_daily": "media_stats_daily",
        "engagement_curve": "media_engagement",
        "events": "events",
        "visitors": "visitors",
    }
    GOLD = (
        "dim_media",
        "dim_visitor",
        "fact_media_daily",
        "fact_media_engagement",
        "fact_media_cumulative",
        "fact_engagement_curve",
    )

    def __init__(self, spark: SparkSession, store_root: str):
        from reelhouse.sources.store import TableStore

        self.spark = ensure_utc(spark)
        self.store = TableStore(spark, store_root)

    def _read(self, table: str) -> DataFrame:
        from reelhouse.plans.silver import latest

        frame = self.store.read(table)
        if frame is None:
            raise KeyError(f"table {table!r} has not been published")
        return latest(frame, table)

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.SILVER:
            return self._read(self.SILVER[name])
        if name in self.GOLD:
            return self._read(name)
        if name == "calendar":
            return self._read("dim_date")
        if name == "tracked":
            return model.tracked_silver_events(self._read("events"), self._read("media"))
        raise AttributeError(name)
