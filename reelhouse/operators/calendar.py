"""The calendar dimension: one row per day with its date parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import date_key

# Default span of the calendar: four whole years, 1,461 days.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2027, 12, 31)


def date_dimension(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    date_key is ``yyyyMMdd``; day_of_week runs 1 (Sunday) to 7 (Saturday);
    week_of_year is the ISO week, paired with the calendar year (so
    2027-01-01 is week 53 of year 2027); is_weekend marks Saturday and Sunday.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    return days.select(
        date_key("date").alias("date_key"),
        F.col("date"),
        F.dayofweek("date").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.weekofyear("date").alias("week_of_year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )
