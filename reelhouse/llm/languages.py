"""Language of a text in two steps: its family, then the language within the family.

Both steps vote among linear support vector machines, one for each pair of classes, over hashed byte trigrams of the
text in lower case.  The second step only ever compares related languages, so its machines learn what tells those apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.frames import packed, unpacked
from reelhouse.llm.linear import chance, fit

#: ISO 639-1 codes by family; a code in none of them is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indic": ["as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sa", "si", "ur"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "uralic": ["et", "fi", "hu", "se"],
    "semitic": ["am", "ar", "he", "mt", "ti"],
}
UNDETERMINED = "und"
BUCKETS = 1 << 16
TEXTS_PER_LANGUAGE = 1_000
#: Machines learn from stretches of this many characters, so that they also know short texts.
STRETCH = 1_000

_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
_SIGNS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class Vote:
    """One machine for each pair of classes."""

    classes: list[str]
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def winner(self, trigrams: np.ndarray) -> tuple[str, float]:
        """The class with most votes, ties going to the larger sum of margins, and a score from its weakest duel."""
        votes, margins = dict.fromkeys(self.classes, 0), dict.fromkeys(self.classes, 0.0)
        weakest = dict.fromkeys(self.classes, 35.0)
        for (one, other), weights in self.machines.items():
            margin = float(weights[trigrams].mean() + weights[-1])
            for name, value in ((one, margin), (other, -margin)):
                votes[name] += value > 0
                margins[name] += value
                weakest[name] = min(weakest[name], value)
        best = max(self.classes, key=lambda c: (votes[c], margins[c], c))
        return best, float(chance(np.array(2 * weakest[best])))


@dataclass
class LanguageModel:
    families: Vote
    within: dict[str, Vote]

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Language and score (0 to 1); `und` and 0 if the text has no letter or nothing was learned."""
        found = letters(text)
        if found is None or not self.families.classes:
            return UNDETERMINED, 0.0
        trigrams = hashed(found)
        family, sure = self.families.winner(trigrams)
        language, certain = self.within[family].winner(trigrams)
        return language, min(sure, certain)


def letters(text: bytes | None) -> bytes | None:
    """A text in lower case with ASCII signs and digits as spaces; None if it has no letter."""
    lower = (text or b"").decode(errors="replace").lower()
    plain = lower.encode().translate(_SIGNS)
    if plain.isascii():
        return plain if plain.strip() else None
    return plain if any(map(str.isalpha, lower)) else None


def hashed(text: bytes) -> np.ndarray:
    b = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def _machines(texts: dict[str, list[np.ndarray]]) -> Vote:
    vote = Vote(sorted(texts))
    for one, other in combinations(vote.classes, 2):
        labels = np.repeat([1, 0], [len(texts[one]), len(texts[other])])
        vote.machines[one, other] = fit(texts[one] + texts[other], labels, BUCKETS, hinge=True)
    return vote


def _stretches(docs: DataFrame, per_language: int, stretch: int) -> DataFrame:
    """Up to `per_language` distinct texts of each `lang`, those with the lowest hashes, each as one stretch from anywhere in it."""
    known = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("turn"))
    # Hashes are spread evenly, so this part of their range holds about twice the texts wanted: no others leave their tasks.
    share = F.least(F.lit(1.0), 2.0 * per_language / F.approx_count_distinct("turn"))
    highest = known.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("highest"))
    start = 1 + F.pmod("turn", F.greatest(F.lit(1), F.char_length("text") - stretch + 1))
    low = known.join(F.broadcast(highest), "lang").where("turn <= highest")
    some = low.select("lang", "turn", F.substr("text", start.cast("int"), F.lit(stretch)).alias("text")).dropDuplicates(["lang", "turn"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("turn"))
    return some.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "text")


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, stretch: int = STRETCH) -> LanguageModel:
    """Fit on at most `per_language` texts of each `lang`, picked by a hash, and `stretch` characters of each.

    These two bound what reaches the driver.  Rows without lang, text or letters teach nothing; texts that repeat count once.
    """
    by_family: dict[str, dict[str, list[np.ndarray]]] = {}
    for lang, text in sorted(_stretches(docs, per_language, stretch).collect()):
        if found := letters(text.encode()):
            by_family.setdefault(_FAMILY_OF.get(lang, lang), {}).setdefault(lang, []).append(hashed(found))
    families = {family: [t for texts in languages.values() for t in texts] for family, languages in by_family.items()}
    return LanguageModel(_machines(families), {family: _machines(languages) for family, languages in by_family.items()})


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All documents with `lang_pred` and `score` for their whole texts.

    A null text, or one without a letter of any script, is `und` with score 0.  Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["row", "lang_pred", "score"])

    rows = packed(docs, text=docs["text"])
    return unpacked(rows.mapInArrow(predict, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"), "lang_pred", "score")
