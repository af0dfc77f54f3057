"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder), where `folder` holds the side tables (`labels`, `benchmark`), and returns documents
for the next one.  `run` writes every stage's result to the session's shared checkpoint folder and reads it back, so a lost
executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import decontamination, mixing, passages, quality_compression, simhash
from reelhouse.llm.frames import table
from reelhouse.session import new_workspace


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier, fitted on all labelled ones, takes for bad."""
    model = quality_compression.train(docs, table(spark, folder, "labels"))
    return quality_compression.score_quality(docs, model).where("predicted = 1").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of SimHash near duplicates, the one with the smallest id."""
    return simhash.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    return passages.cut_repeated_passages(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited."""
    return decontamination.without_leaks(docs, table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw sources by weight: a row for each document and epoch in which the mix reads it."""
    return mixing.mixed_texts(mixing.mix_sources(docs))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` in `folder`."""
    docs, workspace = table(spark, folder, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
