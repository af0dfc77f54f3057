"""Reports over the gold tables: trends, audience, watch depth and retention.

Every report is a DataFrame over all media.  One-row inputs (the latest
snapshot date, a report window) are joined or filtered as scalars; the
calendar and bin grids are small by construction and are either broadcast
or generated with ``explode`` instead of joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.merge import latest_per_key
from reelhouse.operators.model import play_rate

DEFAULT_WINDOW_DAYS = 180


def date_range(daily_fact: DataFrame, start, end) -> DataFrame:
    """Rows with start <= date <= end (both included)."""
    return daily_fact.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def monthly_media_performance(daily_fact: DataFrame, media_dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Loads, plays, play rate and hours by title, channel, year and month.

    Inner joins to the media dimension and the calendar drop unknown media
    and days outside the calendar.  Media sharing a title and channel merge.
    The calendar is bounded by its start and end parameters (1,461 rows by
    default), so it is broadcast.
    """
    months = F.broadcast(calendar.select("date_key", "year", "month"))
    joined = daily_fact.join(media_dim.select("media_id", "title", "channel"), "media_id").join(months, "date_key")
    grouped = joined.groupBy("title", "channel", "year", "month").agg(
        F.sum("load_count").alias("loads"),
        F.sum("play_count").alias("plays"),
        F.sum("hours_watched").alias("hours_watched"),
    )
    return grouped.select(
        "title",
        "channel",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "loads",
        "plays",
        play_rate("plays", "loads").alias("play_rate"),
        "hours_watched",
    ).orderBy("title", "year", "month")


def weekly_channel_performance(daily_fact: DataFrame, media_dim: DataFrame, calendar: DataFrame) -> DataFrame:
    """Loads, plays, play rate and hours by channel and ISO week (keyed by its Monday)."""
    days = F.broadcast(calendar.select("date_key"))
    joined = daily_fact.join(media_dim.select("media_id", "channel"), "media_id").join(days, "date_key")
    grouped = joined.groupBy("channel", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.count_distinct("media_id").alias("media"),
        F.sum("load_count").alias("loads"),
        F.sum("play_count").alias("plays"),
        F.sum("hours_watched").alias("hours_watched"),
    )
    return grouped.select(
        "channel",
        "week_start",
        "media",
        "loads",
        "plays",
        play_rate("plays", "loads").alias("play_rate"),
        "hours_watched",
    )


def report_window(daily_fact: DataFrame, cumulative_fact: DataFrame, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """One row: latest snapshot date, first and last data date, default range start.

    The two inputs are stacked and reduced by one global aggregate, so no
    join is needed to put their figures side by side.
    """
    stacked = daily_fact.select(F.col("date"), F.lit(None).cast("date").alias("snapshot_date")).unionByName(
        cumulative_fact.select(F.lit(None).cast("date").alias("date"), F.col("snapshot_date"))
    )
    agg = stacked.agg(
        F.max("snapshot_date").alias("as_of_date"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.select(
        "as_of_date",
        "first_date",
        "last_date",
        F.greatest("first_date", F.date_sub("last_date", days)).alias("default_start"),
    )


def window_rows(
    daily_fact: DataFrame, cumulative_fact: DataFrame, start=None, end=None, days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Daily rows within [start, end]; a missing bound comes from :func:`report_window`.

    Given bounds are literal filters.  Missing ones come from the one-row
    window aggregate joined back as a broadcast, so the range is resolved
    inside the same job (the aggregate and the rows share their shuffles)
    instead of by a separate action on the driver.
    """
    if start is not None and end is not None:
        return date_range(daily_fact, start, end)
    bounds = report_window(daily_fact, cumulative_fact, days).select(
        (F.lit(start).cast("date") if start is not None else F.col("default_start")).alias("_start"),
        (F.lit(end).cast("date") if end is not None else F.col("last_date")).alias("_end"),
    )
    inside = (F.col("date") >= F.col("_start")) & (F.col("date") <= F.col("_end"))
    return daily_fact.join(F.broadcast(bounds), inside, "inner").drop("_start", "_end")


def overview_kpis(daily_fact: DataFrame, start, end) -> DataFrame:
    """One row of totals over the range; an empty range gives zeros."""
    return overview_totals(date_range(daily_fact, start, end))


def overview_totals(rows: DataFrame) -> DataFrame:
    """One row of totals over daily rows already limited to a range."""
    agg = rows.agg(
        F.coalesce(F.sum("load_count"), F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum("hours_watched"), F.lit(0.0)).cast("double").alias("hours_watched"),
    )
    return agg.select(
        "loads",
        "plays",
        (F.col("plays").cast("double") / F.greatest(F.col("loads"), F.lit(1)).cast("double")).alias("play_rate"),
        "hours_watched",
    )


def rolling_trend(daily_fact: DataFrame, start, end, n: int = 7) -> DataFrame:
    """Per media, moving means of loads and plays over the last ``n`` rows (partial windows allowed)."""
    return rolling_means(date_range(daily_fact, start, end), n)


def rolling_means(rows: DataFrame, n: int = 7) -> DataFrame:
    """Moving means over daily rows already limited to a range.

    The window is per media over its daily rows, so its size is bounded by
    the number of days in the range, not by traffic.
    """
    w = Window.partitionBy("media_id").orderBy("date").rowsBetween(-(n - 1), 0)
    return rows.select(
        "media_id",
        "date",
        "load_count",
        "play_count",
        F.avg("load_count").over(w).alias("loads_rolling"),
        F.avg("play_count").over(w).alias("plays_rolling"),
    )


def media_comparison(daily_fact: DataFrame, media_dim: DataFrame, start, end) -> DataFrame:
    """Per media over the range: totals, play rate, title, duration and summed daily uniques."""
    return media_totals(date_range(daily_fact, start, end), media_dim)


def media_totals(rows: DataFrame, media_dim: DataFrame) -> DataFrame:
    """Per media totals over daily rows already limited to a range."""
    totals = (
        rows.groupBy("media_id")
        .agg(
            F.sum("load_count").alias("loads"),
            F.sum("play_count").alias("plays"),
            F.sum("hours_watched").alias("hours"),
            F.sum("unique_visitors").alias("visitors"),
        )
    )
    names = media_dim.select("media_id", "title", (F.col("duration_seconds") / 60.0).alias("duration_minutes"))
    return totals.join(names, "media_id", "left").select(
        "media_id",
        "title",
        "duration_minutes",
        "loads",
        "plays",
        play_rate("plays", "loads").alias("play_rate"),
        "hours",
        F.col("visitors").cast("bigint"),
    )


def cumulative_plays(cumulative_fact: DataFrame, media_dim: DataFrame) -> DataFrame:
    """Reported lifetime plays by media and snapshot date, with the title."""
    return (
        cumulative_fact.select("media_id", "snapshot_date", "play_count")
        .join(media_dim.select("media_id", "title"), "media_id", "left")
        .orderBy("media_id", "snapshot_date")
    )


def audience_kpis(visitor_dim: DataFrame) -> DataFrame:
    """Visitor count, distinct non-NULL countries and the mobile share among known flags."""
    return visitor_dim.agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_distinct("country").alias("countries"),
        F.avg(F.col("is_mobile").cast("double")).alias("mobile_share"),
    )


def _top_groups(visitor_dim: DataFrame, column: str, k: int) -> DataFrame:
    counts = visitor_dim.groupBy(F.coalesce(F.col(column), F.lit("Unknown")).alias(column)).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    top = counts.orderBy(F.col("visitors").desc(), F.col(column).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("visitors").desc(), F.col(column).asc()))
    return top.select(rank.cast("int").alias("rank"), column, "visitors")


def top_countries(visitor_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the most visitors; NULL shown as 'Unknown', ties by name."""
    return _top_groups(visitor_dim, "country", k)


def top_platforms(visitor_dim: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` platforms with the most visitors; NULL shown as 'Unknown', ties by name."""
    return _top_groups(visitor_dim, "platform", k)


def watch_depth_histogram(engagement_fact: DataFrame, media_dim: DataFrame, width: int = 10) -> DataFrame:
    """Per media, visitor-days by maximum percent watched in right-closed bins.

    Values are clipped to 0..100 after NULLs are dropped; [0, w] is the
    first bin and (k*w, (k+1)*w] the others, so 10 falls in '0-10' and 100 in
    the last bin.  Every media of the dimension gets every bin, generated by
    ``explode`` rather than a join to a bin table.
    """
    nbins = -(-100 // width)
    clipped = F.least(F.greatest(F.col("max_watched_percent"), F.lit(0.0)), F.lit(100.0))
    index = F.greatest(F.ceil(clipped / F.lit(float(width))), F.lit(1)) - 1
    counts = (
        engagement_fact.where(F.col("max_watched_percent").isNotNull())
        .groupBy("media_id", (index * width).cast("int").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("visitor_days"))
    )
    grid = media_dim.select(
        "media_id", F.explode(F.sequence(F.lit(0), F.lit((nbins - 1) * width), F.lit(width))).alias("bin_start")
    )
    return grid.join(counts, ["media_id", "bin_start"], "left").select(
        "media_id",
        F.concat_ws("-", F.col("bin_start").cast("string"), F.least(F.col("bin_start") + width, F.lit(100)).cast("string")).alias("bin"),
        F.col("bin_start").cast("int"),
        F.coalesce("visitor_days", F.lit(0)).cast("bigint").alias("visitor_days"),
    )


def latest_snapshot_rows(frame: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows on the greatest ``date_col`` over the whole frame (one date for all media)."""
    latest = frame.agg(F.max(date_col).alias(date_col))
    return frame.join(F.broadcast(latest), date_col)


def _scaled_latest_points(curve_fact: DataFrame) -> DataFrame:
    rows = latest_snapshot_rows(curve_fact)
    n = F.count(F.lit(1)).over(Window.partitionBy("media_id"))
    return rows.select(
        "media_id",
        "snapshot_date",
        "position",
        (F.col("position").cast("double") / F.greatest(n - 1, F.lit(1)).cast("double") * 100.0).alias("x_percent"),
        "engagement",
        "rewatch",
    )


def latest_retention_curve(curve_fact: DataFrame, media_dim: DataFrame) -> DataFrame:
    """Curve points of the latest snapshot date, positions rescaled to percent of the video.

    The point count per media comes from a window over one curve (at most
    a few hundred points), not from a join.
    """
    scaled = _scaled_latest_points(curve_fact)
    return scaled.join(media_dim.select("media_id", "title"), "media_id", "left").orderBy("media_id", "position")


def retention_half_point(curve_fact: DataFrame, media_dim: DataFrame, share: float = 0.5) -> DataFrame:
    """Where each video's audience first falls below ``share`` of its opening level.

    At the latest snapshot date: start_engagement is the value at the first
    position; half_position and half_x_percent are the first position (and
    its percent of the video) whose engagement is below share x start; NULL
    when the curve never falls that far.
    """
    points = _scaled_latest_points(curve_fact).where(F.col("position").isNotNull())
    start = F.min_by("engagement", "position").over(Window.partitionBy("media_id"))
    marked = points.withColumn("_start", start)
    below = F.col("engagement") < F.col("_start") * share
    agg = marked.groupBy("media_id", "snapshot_date").agg(
        F.first("_start").alias("start_engagement"),
        F.min(F.when(below, F.col("position"))).alias("half_position"),
        F.min(F.when(below, F.col("x_percent"))).alias("half_x_percent"),
    )
    return agg.join(media_dim.select("media_id", "title"), "media_id", "left").select(
        "media_id", "title", "snapshot_date", "start_engagement", "half_position", "half_x_percent"
    )


def overall_engagement_by_media(curve_fact: DataFrame, media_dim: DataFrame) -> DataFrame:
    """Overall engagement per media at the latest snapshot date (value of its first point)."""
    rows = latest_snapshot_rows(curve_fact).select("media_id", "position", "overall_engagement")
    first = latest_per_key(rows, ("media_id",), [F.col("position").asc_nulls_last()])
    return first.join(media_dim.select("media_id", "title"), "media_id", "left").select(
        "media_id", "title", "overall_engagement"
    )


def daily_vs_cumulative(
    daily_fact: DataFrame, cumulative_fact: DataFrame, engagement_fact: DataFrame, media_dim: DataFrame
) -> DataFrame:
    """Per media: summed daily loads and plays, latest lifetime counters, event plays and the play gap."""
    daily = daily_fact.groupBy("media_id").agg(
        F.sum("load_count").alias("daily_loads"), F.sum("play_count").alias("daily_plays")
    )
    latest = latest_snapshot_rows(cumulative_fact).select(
        "media_id", F.col("load_count").alias("cumulative_loads"), F.col("play_count").alias("cumulative_plays")
    )
    plays = engagement_fact.groupBy("media_id").agg(F.sum("play_count").alias("event_plays"))
    joined = (
        media_dim.select("media_id", "title")
        .join(daily, "media_id", "left")
        .join(latest, "media_id", "left")
        .join(plays, "media_id", "left")
    )
    daily_plays = F.coalesce("daily_plays", F.lit(0)).cast("bigint")
    return joined.select(
        "media_id",
        "title",
        F.coalesce("daily_loads", F.lit(0)).cast("bigint").alias("daily_loads"),
        "cumulative_loads",
        daily_plays.alias("daily_plays"),
        "cumulative_plays",
        F.coalesce("event_plays", F.lit(0)).cast("bigint").alias("event_plays"),
        F.when(
            F.col("cumulative_plays") != 0,
            (daily_plays - F.col("cumulative_plays")).cast("double") / F.col("cumulative_plays").cast("double"),
        ).alias("play_gap"),
    )
