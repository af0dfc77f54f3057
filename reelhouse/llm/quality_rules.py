"""Keep or drop documents by plain measures of a text and a learned verdict.

The measures are exact counts: words, symbols, repeated lines and repeated word windows.  What passes the fixed limits
on them is judged by a logistic regression over hashed words, word pairs and byte trigrams, fitted on rows labelled
for quality and calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.frames import packed, unpacked
from reelhouse.llm.labels import TEXTS_PER_CLASS, labelled_sample
from reelhouse.llm.linear import calibrate, chance, fit
from reelhouse.llm.words import Words, covered, mix, pieces

#: Each of the three kinds of features has this many weights.
BUCKETS = 1 << 17
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
KEEP = 0.3
SYMBOLS = b"#*$%&|<>"

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(texts: list[bytes | None], words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Exact counts of each text, named as in `judge_quality`."""

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), words.text_starts)

    black = np.zeros(len(words.buffer) + 1, np.int8)
    np.add.at(black, words.starts, 1)
    np.add.at(black, words.ends, -1)
    inside = np.cumsum(black[:-1], dtype=np.int8) > 0
    lines = [[line for line in (t or b"").split(b"\n") if line.strip()] for t in texts]
    at, found = words.windows(REPEAT_WINDOW, hashes)
    _, same, times = np.unique(found ^ mix(words.doc[at].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    repeated = covered(at[times[same] > 1], REPEAT_WINDOW, len(hashes))
    return {
        "n_words": words.counts,
        "word_chars": per_text(inside & (words.buffer & 0xC0 != 0x80)),
        "n_symbols": per_text(_SYMBOL[words.buffer]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": np.bincount(words.doc[repeated], minlength=len(texts)),
    }


def features(words: Words, hashes: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashed words, word pairs and byte trigrams, and for each kind where every text's features begin, closed by their number."""
    mask = np.uint64(BUCKETS - 1)
    at, pairs = words.windows(2, hashes)
    b = words.buffer.astype(np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) if len(b) > 2 else b[:0]
    trigrams = (codes >> np.uint32(15)).astype(np.int64)
    starts = np.minimum(np.append(words.text_starts, len(b)), len(trigrams))
    kinds = [(hashes & mask).astype(np.int64), (pairs & mask).astype(np.int64) + BUCKETS, trigrams + 2 * BUCKETS]
    return kinds, [words.first, np.searchsorted(at, words.first), starts]


@dataclass
class RulesModel:
    weights: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def values(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Mean weight of each text's features of each kind, added up."""
        total = np.full(len(words.counts), self.weights[-1])
        for kind, cuts in zip(*features(words, hashes), strict=True):
            sums = np.append(0.0, np.cumsum(self.weights[kind]))
            total += (sums[cuts[1:]] - sums[cuts[:-1]]) / np.maximum(1, np.diff(cuts)) / 3
        return total


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = TEXTS_PER_CLASS) -> RulesModel:
    """Fit on the labelled texts among `docs`: two thirds of a bounded sample set the weights, the rest calibrates."""
    texts, sizes = labelled_sample(docs, labels, label, per_class)
    documents, values = [], []
    for value in (0, 1):
        for text in [t for i, t in enumerate(texts[value]) if i % 3]:
            words = Words([text])
            documents.append(np.concatenate(features(words, words.hashes())[0]))
            values.append(value)
    model = RulesModel(fit(documents, np.array(values), 3 * BUCKETS))
    zeros, ones = (np.array([model.values(w := Words([t]), w.hashes())[0] for t in texts[v][::3]]) for v in (0, 1))
    model.slope, model.offset = calibrate(zeros, ones, sizes[0], sizes[1])
    return model


def judge_quality(docs: DataFrame, model: RulesModel, keep: float = KEEP) -> DataFrame:
    """All documents with their measures and a verdict.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols` (characters of `SYMBOLS`), `n_dup_lines` (lines with a
    word that equal an earlier line), `n_repeat_words` (words in five-word windows that occur twice or more in the text),
    `base_failed` (too few words or too many repeated ones), `score` (the model's probability of good quality) and `kept`.
    A null text counts as empty: it has too few words.  Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            words = Words(texts)
            hashes = words.hashes()
            found = measures(texts, words, hashes)
            failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"])
            score = chance(shared.value.values(words, hashes), shared.value.slope, shared.value.offset)
            columns = [pa.array(found[m].astype(np.int64)) for m in MEASURES]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns, pa.array(failed), pa.array(score), pa.array(~failed & (score >= keep))], ["row", *added])

    added = [*MEASURES, "base_failed", "score", "kept"]
    rows = packed(docs, text=docs["text"])
    kind = rows.schema["row"].dataType.simpleString()
    counts = ", ".join(f"{m} bigint" for m in MEASURES)
    return unpacked(rows.mapInArrow(judge, f"row {kind}, {counts}, base_failed boolean, score double, kept boolean"), *added)
