"""Results do not depend on how the data is partitioned or in what order rows arrive."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.operators.merge import merge_latest
from reelhouse.sources.pulls import Pulls, read_pulls
from reelhouse.warehouse import Warehouse
from tests.frames import rows

TABLES = ("events", "visitors", "stats_daily", "dim_visitor", "fact_media_engagement", "fact_media_daily")


def test_partitioning_and_order_do_not_matter(spark, data_dir):
    root = f"{data_dir}/odd"
    base = read_pulls(spark, root)
    shuffled = Pulls(*(df.repartition(5).sortWithinPartitions(df.columns[-1]) for df in (
        base.media, base.stats, base.daily, base.curves, base.events, base.visitors)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, pulls in (("3", base), ("13", shuffled)):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            w = Warehouse(spark, root, pulls)
            results.append({t: rows(getattr(w, t).toPandas()) for t in TABLES})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for t in TABLES:
        assert results[0][t] == results[1][t], t


def test_merging_a_batch_twice_changes_nothing_and_new_columns_are_added(spark):
    stored = spark.createDataFrame([(1, 5, "old"), (2, 5, "kept")], "id int, day int, text string")
    batch = spark.createDataFrame([(1, 6, "new", True), (3, 1, None, None)], "id int, day int, text string, more boolean")
    once = merge_latest(stored, batch, ["id"], [F.col("day").desc()])
    expected = {(1, 6, "new", True), (2, 5, "kept", None), (3, 1, None, None)}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in merge_latest(once, batch, ["id"], [F.col("day").desc()]).collect()} == expected
