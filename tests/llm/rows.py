"""Small made-up documents with every kind of odd row, and plain-Python counterparts of the text rules."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string, size int, block string"
WORD = r"[^\x20\x09-\x0D]+"


def sentence(seed: int, n: int) -> str:
    """n words that look random but come out alike for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(pick.randint(2, 7))) for _ in range(n))


def texts() -> list[str | None]:
    """Null, empty and blank texts, copies, near copies, shared passages, unusual white space, and one very long text."""
    shared, story = sentence(1, 40), sentence(2, 120)
    return [
        None, "", " \t\n ", "one", "two words", story, story, story.replace(story.split()[60], "changed"), story.upper(),
        f"{sentence(3, 30)}\n{shared}\n{sentence(4, 30)}", f"{shared} {sentence(5, 20)}", f"{sentence(6, 9)}\x0b{shared}\r\n", shared,
        "a a a a a a a a a a a a a a a a", "line one\nline one\n\nline two\nline one ", "nbsp is one word \x1c \x85", "## ** 50% <b>|</b> &",
        " ".join([sentence(7, 3000)] * 3), sentence(8, 13), sentence(8, 12), "语言 без 한국어",
    ]


def documents(spark):
    """The texts with ids out of order, nulls in every other column, and columns named like results."""
    rows = [((i * 7) % 23, t, ["en", None, "de"][i % 3], [None, "b", "a", "B"][i % 4], None, 0.5, "clash", None, None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def words(text: str | None, pattern: str = WORD) -> list[str]:
    return re.findall(pattern, text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
