"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority over the hashes of a text's word shingles.  Two fingerprints within
`radius` bits agree on at least one of radius + 1 stretches of bits, so it is enough to compare those that
share a stretch.  Such a bucket is compared exactly, tile against tile, by exclusive-or and bit counts; tiles are
sorted by population count, and a pair whose counts differ by more than the radius can't hold a match.
Equal fingerprints are compared once.  Buckets above `TILE` fingerprints are spread over pairs of parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import components
from reelhouse.llm.frames import packed, unpacked
from reelhouse.session import stored

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 512
PART = 8192
GROUP_ROWS = 1 << 17


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Majority bits of XXH64 over the word shingles of a text in ASCII lower case; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_intdigest
    ends = starts[shingle:] or starts[-1:]
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends, strict=False)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """`doc_id` and its signed 64-bit `fingerprint`; null and empty texts have 0."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            values = pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, fingerprint bigint")


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of items i and j; a label is the smallest index in its group."""
    while True:
        a, b = labels[i], labels[j]
        if np.array_equal(a, b):
            return labels
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        labels = parent[labels]


def near_groups(values: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Group labels of fingerprints sorted by population count, linked at `radius` differing bits or fewer."""
    labels, ones = np.arange(len(values)), np.bitwise_count(values).astype(int)
    for a in range(0, len(values), TILE):
        left = values[a : a + TILE, None]
        most = ones[min(a + TILE, len(values)) - 1]
        for b in range(a, len(values), TILE):
            if ones[b] - most > radius:
                break
            i, j = np.nonzero(np.bitwise_count(left ^ values[None, b : b + TILE]) <= radius)
            other = i + a < j + b
            if other.any():
                labels = merge_labels(labels, i[other] + a, j[other] + b)
    return labels


def _links(group: pa.Table, radius: int) -> pa.Table:
    """Links that join the near fingerprints of each bucket in a group of buckets."""
    bucket = group.column("bucket").to_numpy()
    values = group.column("fingerprint").to_numpy().view(np.uint64)
    ids = group.column("first_id").to_numpy()
    order = np.lexsort((np.bitwise_count(values), bucket))
    bucket, values, ids = bucket[order], values[order], ids[order]
    a, b = [ids[:0]], [ids[:0]]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
        if end - begin > 1:
            labels = near_groups(values[begin:end], radius)
            linked = np.flatnonzero(labels != np.arange(end - begin))
            a.append(ids[begin:end][linked])
            b.append(ids[begin:end][labels[linked]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _classes(distinct: DataFrame, radius: int) -> DataFrame:
    """The `component_id` of each fingerprint, here `value`: the smallest `first_id` reachable over links.

    `distinct` has every `fingerprint` once.  One without a `first_id` links nothing and has no component.
    """
    known = distinct.where("first_id is not null")

    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    stretches = [F.lit(i << 32) + F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << (b - a)) - 1) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
    rows = known.withColumn("stretch", F.explode(F.array(*stretches)))
    # There are at most (radius + 1) * 2^13 stretches, whatever the number of documents, so their sizes can be broadcast.
    parts = rows.groupBy("stretch").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts")).where("parts > 1")
    rows = rows.join(F.broadcast(parts), "stretch", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    bucket = F.xxhash64("stretch", F.least("part", "other"), F.greatest("part", "other"))
    groups = distinct.count() * (radius + 1) // GROUP_ROWS + 1
    rows = rows.select(F.pmod(bucket, F.lit(groups)).alias("group"), bucket.alias("bucket"), "fingerprint", "first_id")
    links = rows.groupBy("group").applyInArrow(lambda group: _links(group, radius), "a bigint, b bigint")

    found = components(links)
    classes = distinct.join(found, distinct["first_id"] == found["node"], "left")
    return classes.select(F.col("fingerprint").alias("value"), F.coalesce("component", "first_id").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """All documents with their `fingerprint` (16 hexadecimal digits) and `component_id`.

    Documents whose fingerprints differ in `radius` bits or fewer are linked; `component_id` is the smallest doc_id
    reachable over links, the document's own included.  Texts without words have fingerprint zero and link like others.
    Ids are whole numbers.  A row without an id takes the component of its fingerprint, null if no row with an id has it,
    and links nothing.  Rows that repeat keep their number.  Columns named like the new ones are replaced.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), shingle))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("long")).alias("first_id")))
    classes = _classes(distinct, radius)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    by_value = marked.join(classes, marked["fingerprint"] == classes["value"])
    return by_value.select("doc_id", digits.alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Documents without near duplicates: exactly one row of each component stays, with all its columns.

    It is the one with the smallest id; rows without an id come last.  Hashes of the text and of the other columns decide
    between rows that share an id.  Here rows without an id link like others, and so do different texts with one id.
    """
    others = F.to_json(F.struct(F.lit(0).alias("_"), *[docs[c] for c in docs.columns if c not in ("doc_id", "text")]))
    place = F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].cast("long").alias("id"), F.xxhash64(docs["text"]).alias("text"), F.xxhash64(others).alias("others"))
    marked = fingerprints(docs.select(place.alias("doc_id"), "text"), shingle).withColumnRenamed("doc_id", "place")
    counted = marked.groupBy("fingerprint", "place").agg(F.count(F.lit(1)).alias("copies"))
    firsts = counted.groupBy("fingerprint").agg(F.min(F.struct("place", "copies")).alias("first"))
    distinct = stored(firsts.withColumn("first_id", F.col("fingerprint")))
    classes = _classes(distinct.select("fingerprint", "first_id"), radius)
    by_class = distinct.join(classes, distinct["fingerprint"] == classes["value"])
    kept = stored(by_class.groupBy("component_id").agg(F.min("first").alias("first")).select("component_id", "first.*"))
    # Only rows that equal each other in all columns are left to choose from, so only those are shuffled for it.
    rows = packed(docs, at=place)
    once, repeated = (rows.join(kept.where(which).withColumnRenamed("place", "kept"), F.col("at") == F.col("kept")) for which in ("copies = 1", "copies > 1"))
    return unpacked(once.select("row").union(repeated.groupBy("component_id").agg(F.first("row").alias("row")).select("row")))
