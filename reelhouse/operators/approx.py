"""Approximate audience figures for traffic too large to count exactly.

Distinct visitors use HyperLogLog sketches of hashed keys, which stay small
for small groups and merge across partitions in bounded memory; quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``), whose rank error is at
most 1/accuracy of the group size.  Both are partial aggregates, so a hot
media is summarised on every partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the sketch's registers.  Groups of up to some hundred visitors are
# counted exactly; beyond that the relative standard error is about 1.6%.
SKETCH_BITS = 12
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def distinct_visitors(bits: int) -> Column:
    """Estimated number of distinct visitor keys, NULL not counted.

    Keys are hashed first: the sketch itself would pass over ``''``.
    """
    key = F.when(F.col("visitor_key").isNotNull(), F.xxhash64("visitor_key"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, bits)).cast("double")


def approx_daily_audience(tracked: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per media and UTC day: estimated distinct visitors and the exact session count."""
    return (
        tracked.where(F.col("received_at").isNotNull())
        .groupBy("media_id", F.to_date("received_at").alias("date"))
        .agg(
            distinct_visitors(bits).alias("unique_visitors_approx"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def approx_monthly_visitors(tracked: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per media and UTC calendar month: estimated distinct visitors and exact sessions."""
    return (
        tracked.where(F.col("received_at").isNotNull())
        .groupBy("media_id", F.year("received_at").alias("year"), F.month("received_at").alias("month"))
        .agg(
            distinct_visitors(bits).alias("visitors_approx"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("media_id", F.col("year").cast("int"), F.col("month").cast("int"), "visitors_approx", "events")
    )


def approx_watch_depth_quantiles(tracked: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per media: exact count and approximate median and 90th percentile of percent viewed x 100."""
    pct = F.col("percent_viewed") * 100.0
    q = F.percentile_approx(pct, [0.5, 0.9], accuracy)
    return (
        tracked.where(F.col("percent_viewed").isNotNull())
        .groupBy("media_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("media_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
