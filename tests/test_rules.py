"""Unit cases for parsing rules, marks and report edge cases, on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from reelhouse.functions import classify_channel, page_number, parse_iso_date, parse_utc_timestamp, url_host
from reelhouse.operators import approx, forecast, quality, reports
from reelhouse.operators.calendar import date_dimension
from reelhouse.plans.refresh import stored_plan


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_timestamps_read_as_utc_instants(spark):
    assert _one(spark, parse_utc_timestamp, "2026-09-25T23:30:00-05:00") == dt.datetime(2026, 9, 26, 4, 30)
    assert _one(spark, parse_utc_timestamp, "2026-09-25T12:24:05.000Z") == dt.datetime(2026, 9, 25, 12, 24, 5)
    assert _one(spark, parse_utc_timestamp, "2026-09-25T12:24:05.1234567Z") == dt.datetime(2026, 9, 25, 12, 24, 5, 123456)
    assert _one(spark, parse_utc_timestamp, "2026-09-25T12:24:05+0200") == dt.datetime(2026, 9, 25, 10, 24, 5)
    for bad in ("not available", "", "1790000000", "2026-09-25T12:24:05", "2026-02-30T00:00:00Z", None):
        assert _one(spark, parse_utc_timestamp, bad) is None


def test_dates_reject_impossible_days(spark):
    assert _one(spark, parse_iso_date, "2026-02-28") == dt.date(2026, 2, 28)
    for bad in ("2026-02-30", "", None, "2026-9-1"):
        assert _one(spark, parse_iso_date, bad) is None


def test_channel_rule_is_ordered_and_case_insensitive(spark):
    cases = {
        "Launch - YouTube": "YouTube",
        "teaser facebook": "Facebook",
        "Both facebook & YOUTUBE": "YouTube",
        "You Tube near miss": "Unknown",
        "  Año FaceBook  ": "Facebook",
        None: "Unknown",
    }
    for title, channel in cases.items():
        assert _one(spark, classify_channel, title) == channel


def test_url_host(spark):
    assert _one(spark, url_host, "https://Shop.Example.test:8080/x?y=1") == "shop.example.test"
    assert _one(spark, url_host, "https://a.test?q=" + "x" * 5000) == "a.test"
    assert _one(spark, url_host, "no scheme here") is None


def test_histogram_edges(spark):
    fact = spark.createDataFrame(
        [("m", v) for v in (0.0, 10.0, 10.5, 100.0, 130.0, -5.0, None)], "media_id string, max_watched_percent double"
    )
    dim = spark.createDataFrame([("m",)], "media_id string")
    got = {r["bin"]: r["visitor_days"] for r in reports.watch_depth_histogram(fact, dim).collect()}
    assert got["0-10"] == 3 and got["10-20"] == 1 and got["90-100"] == 2
    assert sum(got.values()) == 6 and len(got) == 10


def test_rolling_counts_rows_not_days(spark):
    rows = [("m", dt.date(2026, 9, d), v, 0) for d, v in ((24, 10), (25, 15), (26, 8), (28, 3))]
    fact = spark.createDataFrame(rows, "media_id string, date date, load_count bigint, play_count bigint")
    got = [r["loads_rolling"] for r in reports.rolling_trend(fact, "2026-09-01", "2026-09-30").orderBy("date").collect()]
    assert got == [10.0, 12.5, 11.0, 9.0]


def test_overview_of_empty_range_is_zero(spark):
    fact = spark.createDataFrame([("m", dt.date(2026, 9, 24), 10, 1, 0.5)], "media_id string, date date, load_count bigint, play_count bigint, hours_watched double")
    row = reports.overview_kpis(fact, "2030-01-01", "2030-12-31").first()
    assert (row["loads"], row["plays"], row["play_rate"], row["hours_watched"]) == (0, 0, 0.0, 0.0)


def test_calendar(spark):
    cal = date_dimension(spark)
    assert cal.count() == 1461
    jan1 = cal.where("date = DATE'2027-01-01'").first()
    assert (jan1["week_of_year"], jan1["year"], jan1["day_name"], jan1["date_key"]) == (53, 2027, "Friday", 20270101)
    sunday = cal.where("date = DATE'2026-09-27'").first()
    assert (sunday["day_of_week"], sunday["is_weekend"]) == (1, True)


def test_scale_settings_keep_cluster_values(spark):
    from reelhouse.session import SCALE_SETTINGS, apply_scale_settings

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        applied = apply_scale_settings(spark)
        assert "spark.sql.shuffle.partitions" not in applied
        assert set(applied) <= set(SCALE_SETTINGS)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_long_page_numbers_are_kept_whole(spark):
    assert [_one(spark, page_number, n, "v int") for n in (7, 10000, None)] == ["0007", "10000", None]


def test_estimated_visitors_of_small_groups_are_exact(spark):
    at = dt.datetime(2026, 9, 1, 8)
    visits = [("m", f"v{i % 300}", at) for i in range(900)] + [("m", "", at), ("m", None, at), ("n", None, at), ("n", "v1", None)]
    found = approx.approx_daily_audience(spark.createDataFrame(visits, "media_id string, visitor_key string, received_at timestamp")).collect()
    assert {(r.media_id, round(r.unique_visitors_approx), r.event_count) for r in found} == {("m", 301, 902), ("n", 0, 1)}


def test_forecast_follows_a_wave_and_gives_young_media_their_mean(spark):
    last = dt.date(2026, 9, 30)
    plays = {d: round(100 + 50 * math.sin(2 * math.pi * d / 40)) for d in range(-200, 1)}
    rows = [("wave", last + dt.timedelta(days=d), n) for d, n in plays.items() if d % 11] + [("young", last - dt.timedelta(days=d), 4 + d % 2 * 2) for d in (14, 15, 16, 17)] + [("empty", last, None)]
    got = forecast.forecast_daily_plays(spark.createDataFrame(rows, "media_id string, date date, play_count bigint")).collect()
    assert {m: sum(r["media_id"] == m for r in got) for m in ("wave", "young", "empty")} == {"wave": 28, "young": 28, "empty": 0}
    assert {r["plays_forecast"] for r in got if r["media_id"] == "young"} == {5.0}
    assert max(abs(r["plays_forecast"] - r["plays"]) for r in got if r["media_id"] == "wave" and r["plays"]) < 15
    assert all(r["plays"] is None for r in got if r["date"] > last)


def test_forecast_follows_a_weekly_rhythm(spark):
    """Weekends with more plays: the forecast tells them from the days between, where the mean can't."""
    start = dt.date(2025, 1, 6)
    rows = [("m", start + dt.timedelta(i), 160 if i % 7 in (5, 6) else 60) for i in range(70)]
    got = forecast.forecast_daily_plays(spark.createDataFrame(rows, "media_id string, date date, play_count bigint")).collect()
    weekend = [r["plays_forecast"] for r in got if r["date"].weekday() in (5, 6)]
    midweek = [r["plays_forecast"] for r in got if r["date"].weekday() in (1, 2)]
    assert len(got) == 28 and min(weekend) > 120 and max(midweek) < 70


def test_landing_is_compared_with_the_call_log(spark):
    day = dt.date(2026, 9, 1)
    calls = spark.createDataFrame(
        [("stats/events", day, "m", 200, 3), ("stats/events", day, "m", None, 0), ("other", day, "m", 200, 9), ("stats/events", day, None, 500, 0)],
        "endpoint string, run_date date, media_id string, status int, records int",
    )
    landed = spark.createDataFrame([("events/ingest_date=2026-09-01/media_id=m/page_0001.json",)] * 2 + [("events/ingest_date=2026-09-02/media_id=n/page_0001.json",)], "file_path string")
    got = quality.reconcile_landing(calls, {"events": landed}, {"events": "stats/events"}).collect()
    assert {tuple(r) for r in got} == {("events", day, "m", 2, 1, 3, 2, -1), ("events", day, None, 1, 1, 0, 0, 0), ("events", dt.date(2026, 9, 2), "n", 0, 0, 0, 1, 1)}


def test_feeds_are_reconciled_with_silver(spark):
    """Raw figures are of the run's date; silver counts keys of all dates up to it, without rows that cleaning drops."""
    old, new = (f"feed/ingest_date=2026-09-{d}/media_id=m/page_0001.json" for d in ("01", "02"))
    events = spark.createDataFrame([(old, "e1"), (old, "e2"), (new, "e2"), (new, "e3"), (new, "e3"), (new, None), (new, None)], "file_path string, event_key string")
    visitors = spark.createDataFrame([(old, "v1"), (old, None)], "file_path string, visitor_key string")
    daily = spark.createDataFrame(
        [(old, "2026-08-31", 1), (new, "2026-08-31", 2), (new, "2026-09-01", 3), (new, "2026-02-30", 4), (new, None, 5)],
        "file_path string, date string, load_count long",
    ).selectExpr("*", "load_count as play_count", "1.5D as hours_watched")
    got = quality.reconcile_feeds(events, visitors, daily, dt.date(2026, 9, 2)).collect()
    assert {tuple(r) for r in got} == {("events", 5, 3, 3), ("visitors", 0, 0, 1), ("media_stats_daily", 4, None, 2)}
