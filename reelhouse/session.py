"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Days, hours and weekdays in every report are UTC ones, and timestamp
    text with an offset is read as the UTC instant, so the zone must not
    depend on where the job happens to run.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stateful jobs (silver folds, gold builds, stream checkpoints) keep their
    tables below it so that every executor can read them back after a task
    or an executor is lost.  A session without the setting (a test or a
    laptop) gets a fresh folder of its own, set once on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="reelhouse-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the session's shared checkpoint folder and go on from there, so lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def list_in_few_tasks(spark: SparkSession) -> SparkSession:
    """Let Spark list partition folders in a few tasks per core.

    By default each folder gets a task of its own, up to 10,000.  A table with a folder per media has thousands, and starting a
    task takes far longer than listing one.  A value that the session has set stays.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    return spark


# Settings for large clusters.  Adaptive execution re-plans joins and
# partition counts from measured sizes, splits skewed join partitions and
# coalesces small ones; the shuffle partition count is an upper bound that
# adaptive execution coalesces down from.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def _is_set(spark: SparkSession, key: str) -> bool:
    """Whether the cluster or the user set ``key`` (not just Spark's default)."""
    return key in dict(spark.sparkContext.getConf().getAll())


def apply_scale_settings(spark: SparkSession, total_cores: int | None = None) -> dict[str, str]:
    """Apply :data:`SCALE_SETTINGS` where the session does not set them already.

    With ``total_cores``, the shuffle partition count becomes three times the
    cluster's cores (adaptive execution coalesces it down for small stages).
    Returns the settings that were applied.
    """
    wanted = dict(SCALE_SETTINGS)
    if total_cores:
        wanted["spark.sql.shuffle.partitions"] = str(3 * total_cores)
    applied = {}
    for key, value in wanted.items():
        explicit = key == "spark.sql.shuffle.partitions" and total_cores
        if explicit or not _is_set(spark, key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
