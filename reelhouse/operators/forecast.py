"""Forecast of daily plays: each media's level and the strongest wave in its own history."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 14
HISTORY_DAYS = 360
#: Shortest and longest wave, in days: from a weekly rhythm to a season.
PERIODS = (7, 120)


def forecast_daily_plays(daily: DataFrame, horizon: int = HORIZON, periods: tuple[int, int] = PERIODS) -> DataFrame:
    """Plays of each media for the `horizon` days after the last date, and a backtest over as many days before.

    For every whole number of days within `periods` the history is compared with a wave of that length; the one that explains
    most is carried on around the media's mean.  A wave counts only if the history holds it one and a half times, so a
    young media gets its mean.  The backtest learns from rows before its first day alone.
    """
    last = F.lit(daily.agg(F.max("date")).first()[0]).cast("date")
    origins = F.explode(F.array(F.date_sub(last, horizon), last)).alias("origin")
    known = daily.where("play_count is not null").select("media_id", "date", "play_count", origins).where("date <= origin")
    series = Window.partitionBy("media_id", "origin")
    recent = known.withColumn("newest", F.max("date").over(series)).where(F.datediff("newest", "date") < HISTORY_DAYS)
    recent = recent.withColumn("level", F.avg("play_count").over(series)).withColumn("day", F.datediff("date", "origin"))

    def turn(day):
        return F.lit(2 * math.pi) * day / F.col("period")

    above = F.col("play_count") - F.col("level")
    waves = recent.withColumn("period", F.explode(F.sequence(*map(F.lit, periods)))).groupBy("media_id", "origin", "level", "period")
    waves = waves.agg(F.count(F.lit(1)).alias("n"), F.sum(above * F.cos(turn(F.col("day")))).alias("c"), F.sum(above * F.sin(turn(F.col("day")))).alias("s"))
    for part in ("c", "s"):
        waves = waves.withColumn(part, F.when(F.col("period") * 1.5 <= F.col("n"), 2 * F.col(part) / F.col("n")).otherwise(0.0))
    strength = F.col("c") * F.col("c") + F.col("s") * F.col("s")
    best = waves.groupBy("media_id", "origin").agg(F.max(F.struct(strength, "period", "level", "c", "s")).alias("best"))
    days = best.select("media_id", "origin", "best.*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    value = F.col("level") + F.col("c") * F.cos(turn(F.col("ahead"))) + F.col("s") * F.sin(turn(F.col("ahead")))
    days = days.select("media_id", F.date_add("origin", F.col("ahead")).alias("date"), F.greatest(value, F.lit(0.0)).alias("plays_forecast"))
    actual = daily.select("media_id", "date", F.col("play_count").alias("plays"))
    return days.join(actual, ["media_id", "date"], "left").select("media_id", "date", "plays", "plays_forecast")
