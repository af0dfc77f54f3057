"""Quality score from compression: does a text compress better with good or with bad texts at hand?

Labelled texts of each class fill a zstandard dictionary.  A text is compressed in pieces, each by itself, once with
either dictionary; the difference of the two sizes, relative to the text's own, is the evidence.  A logistic curve,
fitted on labelled texts that are in neither dictionary, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reelhouse.llm.frames import packed, unpacked
from reelhouse.llm.labels import TEXTS_PER_CLASS, labelled_sample
from reelhouse.llm.linear import calibrate, chance

DICTIONARY_BYTES = 512 << 10
#: Bytes that one text gives to a dictionary, so that many texts have room in it.
SAMPLE_BYTES = 2_000
PIECE_BYTES = 2_000
#: A text counts as longer by this many bytes of average evidence, so a few words decide little.
PRIOR_BYTES = 100
LEVEL = 9
ACCEPT = 0.3


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    usual: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(self.good), _compressor(self.bad)]

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return chance(self.evidence(texts), self.slope, self.offset)

    def evidence(self, texts: list[bytes | None]) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        both = self.compressors()
        return np.array([(saving(both, t or b"") + PRIOR_BYTES * self.usual) / (len(t or b"") + PRIOR_BYTES) for t in texts])


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)


def saving(compressors: list[zstandard.ZstdCompressor], text: bytes) -> int:
    """Bytes that the first compressor saves over the second one."""
    first, second = (sum(len(c.compress(text[i : i + PIECE_BYTES])) for i in range(0, len(text), PIECE_BYTES)) for c in compressors)
    return second - first


def _dictionary(texts: list[bytes], most: int, each: int) -> bytes:
    """Beginnings, middles and ends of texts by turns until the dictionary is full."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        start = (len(text) - each) * (i % 3) // 2 if len(text) > each else 0
        parts.append(text[start : start + each])
        size += len(parts[-1])
        if size >= most:
            break
    return b"\n".join(parts)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = TEXTS_PER_CLASS, dictionary_bytes: int = DICTIONARY_BYTES, sample_bytes: int = SAMPLE_BYTES) -> CompressionModel:
    """Fit on the labelled texts among `docs`: half of a bounded sample fills the dictionaries, the other half calibrates.

    The sample has at most `per_class` texts of each class.  Each gives up to `sample_bytes` to its dictionary, from its
    beginning, middle or end, until that holds `dictionary_bytes`.
    """
    texts, sizes = labelled_sample(docs, labels, label, per_class)
    model = CompressionModel(*(_dictionary(texts[value][::2], dictionary_bytes, sample_bytes) for value in (1, 0)))
    seen = {value: model.evidence(texts[value][1::2]) for value in (0, 1)}
    if all(map(len, seen.values())):
        model.usual = float(sum(sizes[v] * seen[v].mean() for v in seen) / sum(sizes.values()))
    zeros, ones = (model.evidence(texts[value][1::2]) for value in (0, 1))
    model.slope, model.offset = calibrate(zeros, ones, sizes[0], sizes[1])
    return model


def score_quality(docs: DataFrame, model: CompressionModel, accept: float = ACCEPT) -> DataFrame:
    """All documents with `score`, the chance that a whole text is good, and `predicted`, 1 if it is at least `accept`.

    A null or empty text gives no evidence and gets the score of evidence zero.  Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array((scores >= accept).astype(np.int32))], names=[*batch.schema.names, "score", "predicted"])

    rows = packed(docs, text=docs["text"])
    kind = rows.schema["row"].dataType.simpleString()
    return unpacked(rows.mapInArrow(score, f"row {kind}, text string, score double, predicted int"), "score", "predicted")
