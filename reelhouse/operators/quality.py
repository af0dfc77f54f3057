"""Reconciliation and data-quality checks between raw pulls, silver and gold.

Checks are long-form rows ``(check, expected, actual, ok)`` built from
one-row aggregates that are stacked and reduced again, so no check needs a
join between its sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import path_ingest_date, path_media_id
from reelhouse.operators.clean import typed_stats_daily
from reelhouse.operators.merge import row_order


def _sides(frame: DataFrame, specs: list[tuple[str, str, object]]) -> DataFrame:
    """One global aggregate over ``frame`` giving several ``(check, side, value)`` rows.

    Empty sums count as 0.  Computing every figure of one input in a single
    aggregate scans that input once.
    """
    agg = frame.agg(*[F.coalesce(e, F.lit(0)).cast("bigint").alias(f"v{i}") for i, (_c, _s, e) in enumerate(specs)])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("check"), F.lit(side).alias("side"), F.col(f"v{i}").alias("value"))
                for i, (c, side, _e) in enumerate(specs)
            ]
        )
    )
    return agg.select(rows.alias("r")).select("r.check", "r.side", "r.value")


def _checks(sides: list[DataFrame], order: list[str]) -> DataFrame:
    stacked = sides[0]
    for s in sides[1:]:
        stacked = stacked.unionByName(s)
    result = stacked.groupBy("check").agg(
        F.max(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "actual", F.col("value"))).alias("actual"),
    )
    position = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check"))
    return result.select("check", "expected", "actual", (F.col("expected") == F.col("actual")).alias("ok")).orderBy(
        position
    )


def reconcile_model(
    tracked: DataFrame,
    stats_daily: DataFrame,
    engagement_fact: DataFrame,
    daily_fact: DataFrame,
    visitor_dim: DataFrame,
) -> DataFrame:
    """The four silver-versus-gold equalities that gate publishing gold."""
    names = [
        "events_vs_engagement_plays",
        "daily_plays_silver_vs_gold",
        "tracked_visitors_vs_dim_visitor",
        "media_days_silver_vs_gold",
    ]
    sides = [
        _sides(tracked, [(names[0], "expected", F.count(F.lit(1))), (names[2], "expected", F.count_distinct("visitor_key"))]),
        _sides(stats_daily, [(names[1], "expected", F.sum("play_count")), (names[3], "expected", F.count(F.lit(1)))]),
        _sides(engagement_fact, [(names[0], "actual", F.sum("play_count"))]),
        _sides(daily_fact, [(names[1], "actual", F.sum("play_count")), (names[3], "actual", F.count(F.lit(1)))]),
        _sides(visitor_dim, [(names[2], "actual", F.count(F.lit(1)))]),
    ]
    return _checks(sides, names)


def referential_checks(gold) -> DataFrame:
    """Every fact media is in the media dimension; fact visitors match the visitor dimension."""
    names = ["fact_media_in_dim_media", "fact_visitors_vs_dim_visitor"]
    fact_media = (
        gold.fact_media_daily.select("media_id")
        .unionByName(gold.fact_media_engagement.select("media_id"))
        .unionByName(gold.fact_media_cumulative.select("media_id"))
        .unionByName(gold.fact_engagement_curve.select("media_id"))
        .where(F.col("media_id").isNotNull())
        .distinct()
    )
    orphans = fact_media.join(gold.dim_media.select("media_id"), "media_id", "left_anti")
    sides = [
        _sides(orphans, [(names[0], "expected", F.lit(0)), (names[0], "actual", F.count(F.lit(1)))]),
        _sides(gold.dim_visitor, [(names[1], "expected", F.count(F.lit(1)))]),
        _sides(gold.fact_media_engagement, [(names[1], "actual", F.count_distinct("visitor_id"))]),
    ]
    return _checks(sides, names)


def reconcile_feeds(events: DataFrame, visitors: DataFrame, daily: DataFrame, run_date) -> DataFrame:
    """Raw records, raw distinct keys (NULL counted once) and silver rows for three feeds.

    The pulls reach up to ``run_date``; raw figures are of that date alone.  Silver has one row per key, so counting the keys
    that cleaning keeps gives its size without building it.  Reported, never enforced.
    """
    day = typed_stats_daily(daily).select(F.struct("media_id", "date").alias("key"), F.col("date").isNotNull().alias("kept"), "ingest_date")
    keyed = {"events": (events, "event_key"), "visitors": (visitors, "visitor_key")}
    feeds = {
        feed: rows.select(F.col(key).alias("key"), F.col(key).isNotNull().alias("kept"), path_ingest_date("file_path").alias("ingest_date"))
        for feed, (rows, key) in keyed.items()
    } | {"media_stats_daily": day}
    counts = []
    for feed, rows in feeds.items():
        new = F.col("ingest_date") == F.lit(run_date).cast("date")
        distinct = F.count_distinct(F.when(new, F.col("key"))) + F.coalesce(F.max((new & F.col("key").isNull()).cast("int")), F.lit(0))
        counts.append(rows.agg(
            F.lit(feed).alias("feed"),
            F.count_if(new).alias("raw_records"),
            (distinct if feed in keyed else F.lit(None)).cast("bigint").alias("raw_distinct_keys"),
            F.count_distinct(F.when(F.col("kept"), F.col("key"))).alias("silver_rows"),
        ))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def restated_days(daily_pulls: DataFrame) -> DataFrame:
    """Media-days delivered on two or more ingest dates, with first/last loads and a change flag."""
    typed = typed_stats_daily(daily_pulls).where(F.col("date").isNotNull())
    per_delivery = Window.partitionBy("media_id", "date", "ingest_date").orderBy(
        *row_order(typed, ("media_id", "date", "ingest_date"))
    )
    ranked = typed.withColumn("_winner", F.row_number().over(per_delivery) == 1)
    # Non-winning rows sort after every winner for min_by and before every winner for max_by.
    first_key = F.when(F.col("_winner"), F.col("ingest_date")).otherwise(F.lit("9999-12-31").cast("date"))
    last_key = F.when(F.col("_winner"), F.col("ingest_date")).otherwise(F.lit("0001-01-01").cast("date"))
    agg = ranked.groupBy("media_id", "date").agg(
        F.count_distinct("ingest_date").alias("deliveries"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
        F.min_by("load_count", first_key).alias("first_load_count"),
        F.max_by("load_count", last_key).alias("last_load_count"),
        F.count_distinct(F.struct("load_count", "play_count", "hours_watched")).alias("_values"),
    )
    return agg.where(F.col("deliveries") >= 2).select(
        "media_id",
        "date",
        "deliveries",
        "first_ingest_date",
        "last_ingest_date",
        "first_load_count",
        "last_load_count",
        (F.col("_values") > 1).alias("changed"),
    )


def daily_feed_gaps(stats_daily: DataFrame) -> DataFrame:
    """Per media: first and last day, days present and days missing in between."""
    agg = stats_daily.groupBy("media_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_present")
    )
    return agg.select(
        "media_id",
        "first_date",
        "last_date",
        "days_present",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint").alias("missing_days"),
    )


def late_event_arrivals(event_pulls: DataFrame, events: DataFrame) -> DataFrame:
    """How many days after their UTC day sessions were first delivered, and how many came again."""
    deliveries = (
        event_pulls.where(F.col("event_key").isNotNull())
        .groupBy("event_key")
        .agg(
            F.min(path_ingest_date("file_path")).alias("first_ingest"),
            F.count_distinct(path_ingest_date("file_path")).alias("ingest_dates"),
        )
    )
    kept = events.where(F.col("received_at").isNotNull()).select("event_key", F.to_date("received_at").alias("day"))
    joined = deliveries.join(kept, "event_key")
    return (
        joined.groupBy(F.datediff("first_ingest", "day").cast("int").alias("delay_days"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("ingest_dates") >= 2).alias("redelivered"),
        )
    )


def untracked_media_events(events: DataFrame, media: DataFrame) -> DataFrame:
    """Sessions whose media is NULL or not in the media table, per media id."""
    untracked = events.join(media.select("media_id"), "media_id", "left_anti")
    return untracked.groupBy("media_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("visitor_key").alias("visitors"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def visitor_profile_coverage(visitor_dim: DataFrame, visitors: DataFrame) -> DataFrame:
    """Tracked visitors with and without a profile, and profiles without a tracked session."""
    tracked = visitor_dim.select(F.col("visitor_id").alias("k"), F.lit(True).alias("t"))
    profiles = visitors.select(F.col("visitor_key").alias("k"), F.lit(True).alias("p"))
    both = tracked.join(profiles, "k", "full")
    agg = both.agg(
        F.count_if(F.col("t").isNotNull()).alias("tracked_visitors"),
        F.count_if(F.col("t").isNotNull() & F.col("p").isNotNull()).alias("with_profile"),
        F.count_if(F.col("t").isNotNull() & F.col("p").isNull()).alias("without_profile"),
        F.count_if(F.col("p").isNotNull()).alias("profiles"),
        F.count_if(F.col("p").isNotNull() & F.col("t").isNull()).alias("profiles_untracked"),
    )
    return agg


def reconcile_landing(calls: DataFrame, landed: dict[str, DataFrame], endpoints: dict[str, str]) -> DataFrame:
    """Records that each run received by its call log against the records landed, per feed, run date and media.

    `landed` holds the pull rows of each feed to compare, `endpoints` the endpoint of each.  Both sides are added up in one
    aggregate, so a group that only one side has appears with zeros for the other.
    """
    feed = F.coalesce(*[F.when(F.col("endpoint") == endpoints[name], name) for name in landed]).alias("feed")
    failed, zero = F.when(F.col("status") == 200, 0).otherwise(1), F.lit(0)
    rows = calls.select(feed, "run_date", "media_id", F.lit(1).alias("calls"), failed.alias("failed_calls"), F.col("records").alias("logged_records"), zero.alias("landed_records"))
    rows = rows.where("feed is not null")
    for name, pulls in landed.items():
        rows = rows.union(pulls.select(F.lit(name), path_ingest_date("file_path"), path_media_id("file_path"), zero, zero, zero, F.lit(1)))
    figures = ("calls", "failed_calls", "logged_records", "landed_records")
    sums = rows.groupBy("feed", "run_date", "media_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures])
    return sums.withColumn("difference", F.col("landed_records") - F.col("logged_records"))
