"""The scheduled daily refresh: land pages, fold silver, rebuild gold, in order.

Each stage starts only when the one before succeeded and records one audit
row per stage and run date.  Every stage is idempotent (landing replaces
the date's pages, folding a folded date changes nothing, gold is
checked before it replaces the stored tables), so a stopped run started again
with the same arguments ends with the same tables.  High-water marks move
only after landing succeeded.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import incremental
from reelhouse.operators.calendar import date_dimension
from reelhouse.plans import gold as gold_plan
from reelhouse.plans import silver as silver_plan
from reelhouse.session import ensure_utc, stored
from reelhouse.sources import bronze
from reelhouse.sources.pulls import Pulls, on_ingest_date
from reelhouse.sources.store import TableStore

STAGES = ("landing", "silver", "gold")
MARKS = "feed_marks"
PLANS = "request_plans"


def stored_plan(store: TableStore, run_date, make: Callable[[], DataFrame]) -> DataFrame:
    """The request plan stored for ``run_date``; the first run of a date makes it, so a rerun asks for the same windows."""
    of_date = F.col("part_date") == str(run_date)
    plans = store.read(PLANS)
    if plans is None or plans.where(of_date).isEmpty():
        store.replace(make().withColumn("part_date", F.lit(str(run_date))), PLANS, "part_date")
        plans = store.read(PLANS)
    return plans.where(of_date).drop("part_date")


def advance_and_store_marks(store: TableStore, marks: DataFrame, media: DataFrame, landed: Pulls, run_date) -> None:
    """Advance the stored marks (at first ``marks``) with the landed batch."""
    known = store.read(MARKS)
    state = incremental.watermark_state(marks if known is None else known, media)
    advanced = incremental.advance_watermarks(state, incremental.batch_maxima(landed, run_date))
    as_text = F.date_format("new_watermark", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    store.replace(advanced.select("feed", "media_id", as_text.alias("watermark")), MARKS)


def daily_refresh(
    spark: SparkSession,
    pulls: Pulls,
    marks: DataFrame,
    bronze_root: str,
    store: TableStore,
    run_date,
    full_rebuild: bool = False,
) -> DataFrame:
    """Run landing, silver and gold for ``run_date``; returns ``(stage, run_date, status)``.

    A failed stage is logged with its error, which its audit record keeps too.  Only a full rebuild reads landed pages of
    other dates.
    """
    ensure_utc(spark)

    @cache
    def landed() -> Pulls:
        """The pages of the run date: many small files, so they are opened once and kept together for all steps."""
        feeds = bronze.scan_landed(spark, bronze_root, run_date).by_feed()
        return Pulls(*gold_plan.side_by_side(stored, feeds.values()))

    def land() -> None:
        bronze.land_pulls(pulls.restrict(lambda df: on_ingest_date(df, run_date)), bronze_root)
        advance_and_store_marks(store, marks, incremental.tracked_media(pulls.media), landed(), run_date)
        store.write_audit("landing", run_date, "succeeded", {})

    def fold() -> None:
        if full_rebuild:
            silver_plan.rebuild_silver(spark, bronze.scan_landed(spark, bronze_root), store, run_date)
        else:
            silver_plan.fold_ingest_date(spark, landed(), store, run_date)

    def model() -> None:
        gold_plan.build_and_publish(spark, silver_plan.read_silver(store), date_dimension(spark), store, run_date)

    status = dict.fromkeys(STAGES, "skipped")
    for stage, run in zip(STAGES, (land, fold, model), strict=True):
        try:
            run()
            status[stage] = "succeeded"
        except Exception as error:
            logging.getLogger(__name__).exception("%s of %s failed", stage, run_date)
            store.write_audit(stage, run_date, "failed", {"error": str(error)})
            status[stage] = "failed"
            break
    return spark.createDataFrame([(s, run_date, status[s]) for s in STAGES], "stage string, run_date date, status string")
