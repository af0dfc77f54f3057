"""The raw feed pulls, one row per delivered record, with declared schemas.

Each pull table carries ``file_path``, the landed page it came from
(``<feed>/ingest_date=<yyyy-MM-dd>/media_id=<id>/page_NNNN.json``; visitors
have no media level).  The path is the only place holding the ingest date,
and for stats, daily rows and curves the only place holding the media id.

Schemas are declared rather than inferred: no inference pass, and an empty
or partial input still has every column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reelhouse.functions import path_ingest_date


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


USER_AGENT = _s(("browser", StringType()), ("platform", StringType()), ("mobile", BooleanType()))

EVENT_PULLS = _s(
    ("file_path", StringType()),
    ("event_key", StringType()),
    ("media_id", StringType()),
    ("visitor_key", StringType()),
    ("received_at", StringType()),
    ("percent_viewed", DoubleType()),
    ("ip", StringType()),
    ("country", StringType()),
    ("region", StringType()),
    ("city", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("org", StringType()),
    ("email", StringType()),
    ("embed_url", StringType()),
    ("media_url", StringType()),
    ("media_name", StringType()),
    ("conversion_type", StringType()),
    ("iframe_heatmap_url", StringType()),
    ("user_agent_details", USER_AGENT),
)

VISITOR_PULLS = _s(
    ("file_path", StringType()),
    ("visitor_key", StringType()),
    ("created_at", StringType()),
    ("last_active_at", StringType()),
    ("load_count", LongType()),
    ("play_count", LongType()),
    ("identifying_event_key", StringType()),
    ("last_event_key", StringType()),
    ("visitor_identity", _s(("name", StringType()), ("email", StringType()), ("org", StringType()))),
    ("user_agent_details", USER_AGENT),
)

MEDIA_PULLS = _s(
    ("file_path", StringType()),
    ("hashed_id", StringType()),
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("duration", DoubleType()),
    ("created", StringType()),
    ("updated", StringType()),
    ("project", _s(("id", LongType()), ("name", StringType()), ("hashedId", StringType()))),
    ("share_link", StringType()),
    ("status", StringType()),
    ("type", StringType()),
    ("archived", BooleanType()),
    ("tags", ArrayType(StringType())),
)

STATS_PULLS = _s(
    ("file_path", StringType()),
    ("load_count", LongType()),
    ("play_count", LongType()),
    ("play_rate", DoubleType()),
    ("hours_watched", DoubleType()),
    ("engagement", DoubleType()),
    ("visitors", LongType()),
)

DAILY_STAT_PULLS = _s(
    ("file_path", StringType()),
    ("date", StringType()),
    ("load_count", LongType()),
    ("play_count", LongType()),
    ("hours_watched", DoubleType()),
)

CURVE_PULLS = _s(
    ("file_path", StringType()),
    ("engagement", DoubleType()),
    ("engagement_data", ArrayType(DoubleType())),
    ("rewatch_data", ArrayType(DoubleType())),
)

FETCH_CALLS = _s(
    ("call_id", LongType()),
    ("run_date", DateType()),
    ("started_at", TimestampType()),
    ("endpoint", StringType()),
    ("media_id", StringType()),
    ("page", IntegerType()),
    ("params", StringType()),
    ("status", IntegerType()),
    ("attempts", IntegerType()),
    ("seconds", DoubleType()),
    ("records", IntegerType()),
)

FEED_MARKS = _s(("feed", StringType()), ("media_id", StringType()), ("watermark", StringType()))

# Pull table name -> (landed feed folder, schema).  The feed folder is the
# first path segment of every file_path in that table.
PULL_TABLES: dict[str, tuple[str, StructType]] = {
    "media_pulls": ("media", MEDIA_PULLS),
    "stats_pulls": ("media_stats", STATS_PULLS),
    "daily_stat_pulls": ("media_stats_daily", DAILY_STAT_PULLS),
    "curve_pulls": ("media_engagement", CURVE_PULLS),
    "event_pulls": ("events", EVENT_PULLS),
    "visitor_pulls": ("visitors", VISITOR_PULLS),
}
CONTROL_TABLES: dict[str, StructType] = {"fetch_calls": FETCH_CALLS, "feed_marks": FEED_MARKS}
FEED_TO_PULL = {feed: table for table, (feed, _) in PULL_TABLES.items()}


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one pull or control table ``<root>/<table>.parquet`` with its declared schema."""
    if table in PULL_TABLES:
        schema = PULL_TABLES[table][1]
    else:
        schema = CONTROL_TABLES[table]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{table}.parquet")


def on_ingest_date(pulls: DataFrame, ingest_date) -> DataFrame:
    """Rows of a pull table landed on one ingest date (a date or ``yyyy-MM-dd``).

    Paths begin with the feed and the date, so the filter reaches the Parquet scan.
    """
    prefixes = [F.col("file_path").startswith(f"{feed}/ingest_date={ingest_date}/") for feed, _ in PULL_TABLES.values()]
    return pulls.where(reduce(or_, prefixes))


def up_to_ingest_date(pulls: DataFrame, ingest_date) -> DataFrame:
    """Rows of a pull table landed on or before one ingest date."""
    return pulls.where(path_ingest_date("file_path") <= F.lit(ingest_date).cast("date"))


@dataclass(frozen=True)
class Pulls:
    """The six feed pulls of one account, as lazily read DataFrames."""

    media: DataFrame
    stats: DataFrame
    daily: DataFrame
    curves: DataFrame
    events: DataFrame
    visitors: DataFrame

    def by_feed(self) -> dict[str, DataFrame]:
        return {
            "media": self.media,
            "media_stats": self.stats,
            "media_stats_daily": self.daily,
            "media_engagement": self.curves,
            "events": self.events,
            "visitors": self.visitors,
        }

    def restrict(self, fn) -> "Pulls":
        """Apply one row filter (e.g. an ingest-date bound) to every feed."""
        return Pulls(*(fn(df) for df in (self.media, self.stats, self.daily, self.curves, self.events, self.visitors)))


def read_pulls(spark: SparkSession, root: str) -> Pulls:
    """All six pull tables below ``root``."""
    return Pulls(
        media=read_table(spark, root, "media_pulls"),
        stats=read_table(spark, root, "stats_pulls"),
        daily=read_table(spark, root, "daily_stat_pulls"),
        curves=read_table(spark, root, "curve_pulls"),
        events=read_table(spark, root, "event_pulls"),
        visitors=read_table(spark, root, "visitor_pulls"),
    )
