"""Bounded samples of labelled texts, on which models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import stored

#: Labelled texts of each class that a model is fitted on, at most.
TEXTS_PER_CLASS = 2_000
#: A longer text teaches by a stretch of this many characters.
STRETCH = 50_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = TEXTS_PER_CLASS, stretch: int = STRETCH) -> tuple[dict[int, list[bytes]], dict[int, int]]:
    """At most `per_class` labelled texts of each class 0 and 1, those with the lowest hashes of their ids, and the size of each whole class.

    Ids are chosen first, at most `per_class` of them are broadcast, and no other text leaves the task that reads it.
    A text of more than `stretch` characters gives that many, from a place picked by its hash; so the driver gets at most
    2 * `per_class` * `stretch` characters.  Labels that repeat count once.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col(label).alias("label")).distinct()
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.char_length("text") - stretch + 1))
    part = F.when(F.char_length("text") > stretch, F.substr("text", start.cast("int"), F.lit(stretch))).otherwise(F.col("text"))
    rows = docs.where("text is not null").select("doc_id", part.alias("text"))
    ids = stored(rows.select("doc_id").join(known, F.col("doc_id") == F.col("labelled")).select("doc_id", "label"))
    counts = ids.groupBy("label").agg(F.count(F.lit(1)), F.count_distinct("doc_id")).collect()
    sizes, texts = {0: 0, 1: 0} | {r[0]: r[1] for r in counts}, {0: [], 1: []}
    for value, _, distinct in counts:
        # Hashes are spread evenly, so this part of their range holds about twice the ids wanted: partitions need not send more.
        highest = min((1 << 63) - 1, (2 * per_class << 64) // distinct - (1 << 63))
        low = ids.where((F.col("label") == value) & (F.xxhash64("doc_id") <= F.lit(highest)))
        chosen = low.select(F.col("doc_id").alias("chosen")).distinct().orderBy(F.xxhash64("chosen")).limit(per_class)
        some = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).orderBy(F.xxhash64("doc_id"), "text").limit(per_class)
        texts[value] = [r[0].encode() for r in some.select("text").collect()]
    return texts, sizes
