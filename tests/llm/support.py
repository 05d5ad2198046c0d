"""Small tables that the tests of the corpus operators share. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, words: int) -> str:
    """Made-up words that repeat as little as real ones."""
    rng = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "tas", "vu", "é", "ß"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts, lang="en", source="a"):
    """Documents numbered from 0, with an extra column whose name some results use too."""
    rows = [(i, text, lang, source, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


#: Null, empty, blank, one word, odd white space, a long word, repeats of one word.
ODD_TEXTS = [None, "", " \n\t ", "word", "a\x0bb\x1cc d", "x" * 3000, "so " * 400]
