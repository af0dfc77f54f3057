"""Mix sources to target weights by exact word budgets.

Every document gets a random but repeatable key, a hash of its id and text.  Within a source, documents
are laid out by that key in ranges of about equal size; prefix sums of words, first over ranges and then
inside each range, tell how much of the source lies before a document.  A source with a budget above its
own size is read in whole epochs first, and the rest of the budget is cut from the front of the layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.frames import packed, unpacked
from reelhouse.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
ROWS_PER_RANGE = 10_000


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words each source owes to a mix as large as all sources together.

    `sources` has one row per source with its `source_size`.  Weights repeat over the sources in code-point
    order, null last.  No source gives more than `max_epochs` times its size; what it can't give is shared
    among the others by weight.  The level at which that settles is the highest of the levels reached when
    sources fill up one by one, so no iteration is needed.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    weighed = weighed.withColumn("most", F.col("source_size").cast("double") * max_epochs)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    level = F.max("level").over(everything)
    return weighed.withColumn("level", left / open_weight).withColumn("target", F.least("most", level * F.col("weight"))).drop("weight", "most", "level")


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Every document with the words that the mix takes from it.

    Adds `size` (words of the text), `source_size`, `target` (words owed by its source) and `taken` (words
    taken, repeats counted).  Taken words of a source add up to its rounded target; at most one document per
    source is taken in part.  Null texts and texts without words have size 0 and give nothing; a null source
    is a source of its own.  Rows that repeat are taken one by one.  An empty table gives an empty result.
    Older columns named like the new ones are replaced.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    key = F.xxhash64(docs["doc_id"], text)
    sized = packed(docs, source=docs["source"], size=F.regexp_count(text, F.lit(WORD)).cast("long"), key=key)
    slim = stored(sized.select("source", "size", "key"))

    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = stored(source_targets(sources, weights, max_epochs).withColumn("ranges", F.ceil(F.col("rows") / rows_per_range)).drop("rows"))
    # The upper 31 bits of the key, as a fraction, place a document in one of its source's ranges.
    place = F.floor(F.shiftrightunsigned("key", 33) * F.col("ranges") / F.lit(float(1 << 31)))

    def ranged(df: DataFrame) -> DataFrame:
        other = sources.withColumnRenamed("source", "of")
        return df.join(other, df["source"].eqNullSafe(other["of"])).drop("of").withColumn("range", place)

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged(slim).groupBy("source", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("ahead"))

    rows = ranged(sized)
    rows = rows.join(ranges, rows["source"].eqNullSafe(ranges["of"]) & (rows["range"] == ranges["at"]))
    earlier = Window.partitionBy("of", "at").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("ahead") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - ahead))
    taken = (epochs * F.col("size") + part).cast("long")
    return unpacked(rows.withColumn("taken", taken), "size", "source_size", "target", "taken")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per document and `epoch` in which it is read.

    Takes the result of `mix_sources`.  The one document per source at the edge of the budget keeps as many
    leading words as the budget still holds, joined by single spaces; all other texts stay as they are.
    """
    last = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), last)))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, words), " ")
    rows = rows.withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("text")))
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in rows.columns else rows
