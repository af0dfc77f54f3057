"""How many different people watch: over trailing days, and month after month since their first play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = (1, 7, 28)


def rolling_reach(tracked: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Exact distinct visitors over the trailing `spans` days, per media and (NULL media_id) for all media together.

    A visitor counts in an n-day window from a day with a session until n days later or the next such day, whichever
    comes first.  So each visitor and day adds one at its start and takes one away at its end, and running sums of
    those steps are the distinct counts.  Rows are never repeated per window day, and a hot media is reduced to
    one row per day before its running sum.
    """
    days = tracked.where("received_at is not null").select("media_id", "visitor_key", F.to_date("received_at").alias("date")).distinct()
    days = days.union(days.select(F.lit(None).cast("string"), "visitor_key", "date").distinct())
    again = F.lead("date").over(Window.partitionBy("media_id", "visitor_key").orderBy("date"))

    def step(date, changes: dict[int, int], starts: int):
        return F.struct(date.alias("date"), F.lit(starts).alias("starts"), *[F.lit(changes.get(n, 0)).alias(f"step_{n}") for n in spans])

    begin = step(F.col("date"), dict.fromkeys(spans, 1), 1)
    ends = [step(F.least(F.date_add("date", n), "again"), {n: -1}, 0) for n in spans]
    steps = days.withColumn("again", again).select("media_id", F.inline(F.array(begin, *ends)))
    daily = steps.groupBy("media_id", "date").agg(F.sum("starts").alias("starts"), *[F.sum(f"step_{n}").alias(f"step_{n}") for n in spans])

    media = Window.partitionBy("media_id")
    so_far = media.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = daily.select(
        "media_id",
        "date",
        F.lead("date").over(media.orderBy("date")).alias("next"),
        F.max(F.when(F.col("starts") > 0, F.col("date"))).over(media).alias("last"),
        *[F.sum(f"step_{n}").over(so_far).alias(f"visitors_{n}d") for n in spans],
    )
    # Counts stay the same until the next step, so days without one are filled from the row before.
    filled = F.explode(F.sequence("date", F.least(F.date_sub("next", 1), "last")))
    return counts.where("date <= last").select("media_id", filled.alias("date"), *[f"visitors_{n}d" for n in spans])


def visitor_retention_cohorts(tracked: DataFrame) -> DataFrame:
    """Per month of first play and months since: how many of the month's new visitors watch again then.

    Sessions are reduced to one row per visitor and month first; what follows the count has one row per pair of months.
    """
    month = F.trunc("received_at", "month").alias("month")
    active = tracked.where("received_at is not null").select("visitor_key", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("visitor_key")).alias("cohort_month")
    later = F.months_between("month", "cohort_month").cast("int").alias("later")
    counts = active.select("month", cohort).groupBy("month", "cohort_month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct(later, "n"))).alias("active"), F.max("month").alias("month")
    )
    latest = F.max("month").over(Window.partitionBy(F.lit(0)))
    grid = cohorts.select("cohort_month", "active", F.months_between(latest, "cohort_month").cast("int").alias("months"))
    grid = grid.select("cohort_month", "active", F.explode(F.sequence(F.lit(0), "months")).alias("months_later"))
    visitors = F.coalesce(F.try_element_at("active", "months_later"), F.lit(0).cast("long"))
    size = F.try_element_at("active", F.lit(0))
    return grid.select(
        "cohort_month", "months_later", size.alias("cohort_size"), visitors.alias("active_visitors"), (visitors / size).alias("retention")
    )
