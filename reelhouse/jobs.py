"""Named jobs: each takes a Spark session and the folder holding the pull tables.

These are the entry points a scheduler or a notebook calls.  Each reads the
raw pulls (and, for ingest planning, the call log and stored marks), builds
the layers it needs as DataFrames and returns its result without acting on
it.  Jobs that maintain stored tables live in :mod:`reelhouse.plans`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import path_ingest_date
from reelhouse.operators import approx, audience, forecast, incremental, model, people, quality, reach, reports
from reelhouse.operators.calendar import date_dimension as _date_dimension
from reelhouse.operators.clean import media_channel as _media_channel
from reelhouse.operators.coviewing import media_co_viewing as _co_viewing
from reelhouse.plans import erasure
from reelhouse.plans import gold as gold_plan
from reelhouse.plans import incremental_gold
from reelhouse.plans import refresh
from reelhouse.plans import silver as silver_plan
from reelhouse.session import checkpoint_root, new_workspace
from reelhouse.sources import bronze
from reelhouse.sources.bronze import landed_page_inventory as _landed_page_inventory
from reelhouse.sources.pulls import up_to_ingest_date
from reelhouse.sources.store import TableStore
from reelhouse.warehouse import Warehouse

# ---------------------------------------------------------------- silver


def silver_media(spark: SparkSession, root: str) -> DataFrame:
    """Typed media snapshots, one per media and ingest date, with the derived channel."""
    return Warehouse(spark, root).media


def silver_stats_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed lifetime counters per media and ingest date."""
    return Warehouse(spark, root).stats_snapshot


def silver_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily statistics per media and day, the latest pull winning."""
    return Warehouse(spark, root).stats_daily


def silver_engagement_curve(spark: SparkSession, root: str) -> DataFrame:
    """Retention curves, one row per position."""
    return Warehouse(spark, root).engagement_curve


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    """Viewing sessions, one per event key, the latest delivery winning."""
    return Warehouse(spark, root).events


def silver_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Visitor profiles, one per key, the latest pull and activity winning."""
    return Warehouse(spark, root).visitors


def media_channel(spark: SparkSession, root: str) -> DataFrame:
    """Channel of every distinct title."""
    return _media_channel(Warehouse(spark, root).pulls.media)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The 2024-2027 calendar."""
    return Warehouse(spark, root).calendar


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows dropped by cleaning, with reason and offending value, stored as a table of their own."""
    store = _store(spark, "quarantine")
    store.replace(silver_plan.quarantined(Warehouse(spark, root).pulls), "rejected_rows", "ingest_date")
    return store.read("rejected_rows").drop("ingest_date")


def landed_page_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed page path across the six feeds, read from the paths."""
    return _landed_page_inventory(Warehouse(spark, root).pulls)


# ---------------------------------------------------------------- gold


def tracked_events(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with a visitor whose media is in the media table."""
    w = Warehouse(spark, root)
    return w.tracked.select(*model.TRACKED_EVENT_COLUMNS)


def dim_media(spark: SparkSession, root: str) -> DataFrame:
    """Media dimension: the latest metadata snapshot of each media."""
    return Warehouse(spark, root).dim_media


def visitor_last_event(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, network, place and device of the latest tracked session."""
    return model.visitor_last_event(Warehouse(spark, root).tracked)


def visitor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: first and last tracked session time, session count, distinct media."""
    return model.visitor_activity(Warehouse(spark, root).tracked)


def dim_visitor(spark: SparkSession, root: str) -> DataFrame:
    """Visitor dimension for visitors with tracked sessions, without personal fields."""
    return Warehouse(spark, root).dim_visitor


def daily_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per media and UTC day: exact distinct visitors and session count."""
    return model.daily_audience(Warehouse(spark, root).tracked)


def fact_media_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed per media and day with play rate and session audience."""
    return Warehouse(spark, root).fact_media_daily


def fact_media_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per media, visitor and UTC day: plays, watch depth, watch time, play rate."""
    return Warehouse(spark, root).fact_media_engagement


def fact_media_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime counters per media and snapshot date, as reported."""
    return Warehouse(spark, root).fact_media_cumulative


def fact_engagement_curve(spark: SparkSession, root: str) -> DataFrame:
    """Retention curve points per media and snapshot date."""
    return Warehouse(spark, root).fact_engagement_curve


# ---------------------------------------------------------------- reports


def monthly_media_performance(spark: SparkSession, root: str) -> DataFrame:
    """Loads, plays, play rate and hours by title, channel, year and month."""
    g = Warehouse(spark, root)
    return reports.monthly_media_performance(g.fact_media_daily, g.dim_media, g.calendar)


def weekly_channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Loads, plays, play rate and hours by channel and ISO week."""
    g = Warehouse(spark, root)
    return reports.weekly_channel_performance(g.fact_media_daily, g.dim_media, g.calendar)


def report_window(spark: SparkSession, root: str, days: int = reports.DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Report header dates: as-of date, first and last data date, default range start."""
    g = Warehouse(spark, root)
    return reports.report_window(g.fact_media_daily, g.fact_media_cumulative, days)


def _range(g, start, end):
    return reports.window_rows(g.fact_media_daily, g.fact_media_cumulative, start, end)


def overview_kpis(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Headline totals over a date range (default: the report window)."""
    return reports.overview_totals(_range(Warehouse(spark, root), start, end))


def rolling_trend(spark: SparkSession, root: str, start=None, end=None, n: int = 7) -> DataFrame:
    """Per media moving means over a date range (default: the report window)."""
    return reports.rolling_means(_range(Warehouse(spark, root), start, end), n)


def media_comparison(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per media totals over a date range (default: the report window)."""
    g = Warehouse(spark, root)
    return reports.media_totals(_range(g, start, end), g.dim_media)


def cumulative_plays(spark: SparkSession, root: str) -> DataFrame:
    """Reported lifetime plays per media and snapshot date, with the title."""
    g = Warehouse(spark, root)
    return reports.cumulative_plays(g.fact_media_cumulative, g.dim_media)


def audience_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Visitor count, distinct countries and mobile share of tracked visitors."""
    return reports.audience_kpis(Warehouse(spark, root).dim_visitor)


def top_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k countries with most tracked visitors."""
    return reports.top_countries(Warehouse(spark, root).dim_visitor, k)


def top_platforms(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The k platforms with most tracked visitors."""
    return reports.top_platforms(Warehouse(spark, root).dim_visitor, k)


def watch_depth_histogram(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Per media, visitor-days by maximum percent watched in right-closed bins."""
    g = Warehouse(spark, root)
    return reports.watch_depth_histogram(g.fact_media_engagement, g.dim_media, width)


def latest_retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Curve points at the latest snapshot date, positions as percent of the video."""
    g = Warehouse(spark, root)
    return reports.latest_retention_curve(g.latest_engagement_curve, g.dim_media)


def overall_engagement_by_media(spark: SparkSession, root: str) -> DataFrame:
    """Overall engagement per media at the latest snapshot date."""
    g = Warehouse(spark, root)
    return reports.overall_engagement_by_media(g.latest_engagement_curve, g.dim_media)


def daily_vs_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Per media: summed daily figures against the latest lifetime counters."""
    g = Warehouse(spark, root)
    return reports.daily_vs_cumulative(g.fact_media_daily, g.fact_media_cumulative, g.fact_media_engagement, g.dim_media)


# ---------------------------------------------------------------- audience analyses


def country_media_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per media and visitor country: distinct visitors, plays and visitor-days."""
    g = Warehouse(spark, root)
    return audience.country_media_audience(g.fact_media_engagement, g.dim_visitor)


def platform_watch_depth(spark: SparkSession, root: str) -> DataFrame:
    """Watch depth by visitor platform and mobile flag."""
    g = Warehouse(spark, root)
    return audience.platform_watch_depth(g.fact_media_engagement, g.dim_visitor)


def embed_host_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per media and embedding host: sessions, visitors, mean percent viewed."""
    return audience.embed_host_audience(Warehouse(spark, root).tracked)


def viewing_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Tracked sessions by UTC weekday and hour."""
    return audience.viewing_hour_profile(Warehouse(spark, root).tracked)


def conversion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per media and conversion type: converted sessions, visitors and share."""
    return audience.conversion_counts(Warehouse(spark, root).tracked)


def media_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Each title a media carried across snapshots."""
    w = Warehouse(spark, root)
    return audience.media_title_history(w.media, w.dim_media)


def watch_time_vs_reported_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per media-day with sessions: reported against estimated hours watched."""
    g = Warehouse(spark, root)
    return audience.watch_time_vs_reported_hours(g.fact_media_daily, g.fact_media_engagement)


def new_vs_returning_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per media and UTC day: first-time versus returning visitors."""
    w = Warehouse(spark, root)
    return audience.new_vs_returning_visitors(w.fact_media_engagement, model.visitor_activity(w.tracked))


def approx_daily_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per media and UTC day: sketched distinct visitors and exact sessions."""
    return approx.approx_daily_audience(Warehouse(spark, root).tracked)


def approx_monthly_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Per media and month: sketched distinct visitors and exact sessions."""
    return approx.approx_monthly_visitors(Warehouse(spark, root).tracked)


def approx_watch_depth_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per media: approximate median and 90th percentile of percent viewed."""
    return approx.approx_watch_depth_quantiles(Warehouse(spark, root).tracked)


# ---------------------------------------------------------------- quality


def reconcile_model(spark: SparkSession, root: str) -> DataFrame:
    """The four silver-versus-gold equalities that gate publishing gold."""
    w = Warehouse(spark, root)
    return quality.reconcile_model(w.tracked, w.stats_daily, w.fact_media_engagement, w.fact_media_daily, w.dim_visitor)


def referential_checks(spark: SparkSession, root: str) -> DataFrame:
    """Fact media in the media dimension; fact visitors match the visitor dimension."""
    return quality.referential_checks(Warehouse(spark, root).gold)


def restated_days(spark: SparkSession, root: str) -> DataFrame:
    """Media-days delivered on several ingest dates, with first and last loads."""
    return quality.restated_days(Warehouse(spark, root).pulls.daily)


def daily_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per media, days missing from the merged daily series."""
    return quality.daily_feed_gaps(Warehouse(spark, root).stats_daily)


def late_event_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """How many days after their UTC day sessions were first delivered."""
    w = Warehouse(spark, root)
    return quality.late_event_arrivals(w.pulls.events, w.events)


def untracked_media_events(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose media is not in the media table, per media id."""
    w = Warehouse(spark, root)
    return quality.untracked_media_events(w.events, w.media_ids)


def visitor_profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Tracked visitors with and without a profile; profiles never tracked."""
    w = Warehouse(spark, root)
    return quality.visitor_profile_coverage(w.dim_visitor, w.visitors)


def reconcile_feeds(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Raw versus silver counts for one ingest date (default: the latest)."""
    w = Warehouse(spark, root)
    run_date = run_date or incremental.latest_ingest_date(w.pulls)
    p = w.pulls.restrict(lambda df: up_to_ingest_date(df, run_date))
    return quality.reconcile_feeds(p.events, p.visitors, p.daily, run_date)


# ---------------------------------------------------------------- ingest planning


def watermark_state(spark: SparkSession, root: str) -> DataFrame:
    """Current high-water mark per feed and tracked media."""
    w = Warehouse(spark, root)
    return incremental.watermark_state(w.control("feed_marks"), incremental.tracked_media(w.pulls.media))


def advance_watermarks(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Marks after one ingest date (default: the latest): never moving back."""
    w = Warehouse(spark, root)
    run_date = run_date or incremental.latest_ingest_date(w.pulls)
    state = incremental.watermark_state(w.control("feed_marks"), incremental.tracked_media(w.pulls.media))
    return incremental.advance_watermarks(state, incremental.batch_maxima(w.pulls, run_date))


def events_retention_floor(spark: SparkSession, root: str, run_date=incremental.DEFAULT_RUN_DATE, days: int = incremental.RETENTION_DAYS) -> DataFrame:
    """Earliest day an events pull may start, per tracked media."""
    return incremental.events_retention_floor(Warehouse(spark, root).dim_media, run_date, days)


def lookback_window_start(
    spark: SparkSession, root: str, run_date=incremental.DEFAULT_RUN_DATE, lookback_days: int = incremental.LOOKBACK_DAYS
) -> DataFrame:
    """Start date of each windowed pull, per feed and tracked media."""
    w = Warehouse(spark, root)
    state = incremental.watermark_state(w.control("feed_marks"), incremental.tracked_media(w.pulls.media))
    floors = incremental.events_retention_floor(w.dim_media, run_date)
    return incremental.lookback_window_start(state, floors, lookback_days)


def pull_request_plan(
    spark: SparkSession,
    root: str,
    run_date=incremental.DEFAULT_RUN_DATE,
    backfill: bool = False,
    lookback_days: int = incremental.LOOKBACK_DAYS,
    tables: str | None = None,
) -> DataFrame:
    """The requests a run must send, per feed and tracked media.

    The first run of a date stores its plan, and a rerun gets that one even if marks have moved since.  Plans lie in
    ``tables``, or else in the session's checkpoint folder, apart for each input folder and set of parameters.
    """
    w = Warehouse(spark, root)
    media = incremental.tracked_media(w.pulls.media)
    state = incremental.watermark_state(w.control("feed_marks"), media)
    floors = incremental.events_retention_floor(w.dim_media, run_date)
    windows = incremental.lookback_window_start(state, floors, lookback_days)
    own = hashlib.sha256(repr((root, backfill, lookback_days)).encode()).hexdigest()[:16]
    store = TableStore(spark, tables or f"{checkpoint_root(spark)}/plans-{own}")
    return refresh.stored_plan(store, run_date, lambda: incremental.pull_request_plan(windows, media, run_date, backfill))


def visitor_refresh_keys(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Visitor keys whose profiles a run must refresh."""
    w = Warehouse(spark, root)
    run_date = run_date or incremental.latest_ingest_date(w.pulls)
    return incremental.visitor_refresh_keys(w.pulls.events, run_date)


def ingest_call_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run, endpoint and media: calls, records, failures, retries, seconds."""
    return incremental.ingest_call_summary(Warehouse(spark, root).control("fetch_calls"))


# ---------------------------------------------------------------- stored tables


def _store(spark: SparkSession, name: str) -> TableStore:
    """A new, empty table store below the session's checkpoint folder."""
    return TableStore(spark, new_workspace(spark, name))


def bronze_landing(spark: SparkSession, root: str, bronze_root: str | None = None) -> DataFrame:
    """Land every pull row as raw JSON pages and return the inventory of landed pages, read back."""
    target = bronze_root or new_workspace(spark, "bronze")
    bronze.land_pulls(Warehouse(spark, root).pulls, target)
    landed = bronze.scan_landed(spark, target)
    inventory = bronze.landed_page_inventory(landed)
    return inventory.select("feed", "ingest_date", "media_id", "page", F.col("records").cast("bigint"))


def silver_daily_load(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Fold one ingest date (default: the latest) into silver left by all earlier dates."""
    w = Warehouse(spark, root)
    run_date = run_date or incremental.latest_ingest_date(w.pulls)
    store = _store(spark, "silver")
    earlier = w.pulls.restrict(lambda df: df.where(path_ingest_date("file_path") < F.lit(run_date).cast("date")))
    silver_plan.rebuild_silver(spark, earlier, store)
    return silver_plan.fold_ingest_date(spark, w.pulls, store, run_date)


def silver_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all seven silver tables from every landed date into a new store."""
    return silver_plan.rebuild_silver(spark, Warehouse(spark, root).pulls, _store(spark, "silver"))


def silver_replay_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Fold every landed date in order from empty silver; row counts after each date."""
    return silver_plan.replay_by_date(spark, Warehouse(spark, root).pulls, _store(spark, "silver"))


def gold_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, reconcile and publish gold from silver over all dates."""
    w = Warehouse(spark, root)
    return gold_plan.build_and_publish(spark, w.silver, w.calendar, _store(spark, "gold"))


def gold_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Build gold, expose it as SQL views and count each view through SQL."""
    w = Warehouse(spark, root)
    store = _store(spark, "gold")
    gold_plan.build_and_publish(spark, w.silver, w.calendar, store)
    return gold_plan.table_row_counts(spark, store)


def daily_refresh(spark: SparkSession, root: str, run_date=None, full_rebuild: bool = False) -> DataFrame:
    """Land, fold and model one run date (default: the latest) into a new warehouse folder."""
    w = Warehouse(spark, root)
    run_date = run_date or incremental.latest_ingest_date(w.pulls)
    base = new_workspace(spark, "warehouse")
    return refresh.daily_refresh(
        spark, w.pulls, w.control("feed_marks"), f"{base}/bronze", TableStore(spark, f"{base}/tables"), run_date, full_rebuild
    )


def media_co_viewing(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of media with shared tracked visitors."""
    return _co_viewing(Warehouse(spark, root).tracked)


def incremental_gold_refresh(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Build silver and gold through the previous ingest date, then refresh gold for ``run_date`` incrementally."""
    w = Warehouse(spark, root)
    run_date = run_date or incremental.latest_ingest_date(w.pulls)
    store = _store(spark, "warehouse")
    earlier = w.pulls.restrict(lambda df: df.where(path_ingest_date("file_path") < F.lit(run_date).cast("date")))
    silver_plan.rebuild_silver(spark, earlier, store)
    gold_plan.build_and_publish(spark, silver_plan.read_silver(store), _date_dimension(spark), store)
    return incremental_gold.refresh_facts(spark, w.pulls, store, run_date)


def retention_half_point(spark: SparkSession, root: str) -> DataFrame:
    """Per media at the latest snapshot: where the audience first falls below half its opening level."""
    g = Warehouse(spark, root)
    return reports.retention_half_point(g.latest_engagement_curve, g.dim_media)


def rolling_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per day and over the trailing 7 and 28 days, per media and for all media."""
    return reach.rolling_reach(Warehouse(spark, root).tracked)


def visitor_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many visitors first seen in a month watch again in each later month."""
    return reach.visitor_retention_cohorts(Warehouse(spark, root).tracked)


def resolve_people(spark: SparkSession, root: str) -> DataFrame:
    """Visitor keys grouped into people by shared email addresses."""
    w = Warehouse(spark, root)
    return people.resolve_people(w.events, w.visitors)


def forecast_daily_plays(spark: SparkSession, root: str, horizon: int = forecast.HORIZON) -> DataFrame:
    """Daily plays of each media for the coming two weeks, with a backtest."""
    return forecast.forecast_daily_plays(Warehouse(spark, root).stats_daily, horizon)


def reconcile_landing(spark: SparkSession, root: str) -> DataFrame:
    """Records received by the call log against records landed, per feed, run and media."""
    w = Warehouse(spark, root)
    landed = {feed: pulls for feed, pulls in w.pulls.by_feed().items() if feed != "visitors"}
    return quality.reconcile_landing(w.control("fetch_calls"), landed, incremental.ENDPOINTS)


def erase_visitors(spark: SparkSession, root: str, visitor_keys: DataFrame | None = None) -> DataFrame:
    """Land all pulls and build silver and gold, then erase visitors from every layer; rows before and after.

    By default those visitors go whose profile has an email address.
    """
    w = Warehouse(spark, root)
    base, named = new_workspace(spark, "warehouse"), F.col("visitor_identity.email").isNotNull() & (F.col("visitor_key") != "")
    keys = w.pulls.visitors.where(named).select("visitor_key") if visitor_keys is None else visitor_keys
    store, landed = TableStore(spark, f"{base}/tables"), f"{base}/bronze"
    for feed in erasure.LANDED:
        bronze.land_feed(w.pulls.by_feed()[feed], landed, feed)
    silver_plan.rebuild_silver(spark, w.pulls, store)
    gold_plan.build_and_publish(spark, silver_plan.read_silver(store), _date_dimension(spark), store)
    return erasure.erase_visitors(store, landed, keys)
