"""Made-up documents shared by the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, place string, score string, id string, digest string"


def documents(spark, texts, first_id: int = 0):
    """A table whose extra columns have names that the operators use inside."""
    rows = [(first_id + n, t, "somewhere", "high", "x", None) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Invented prose: sentences of made-up words."""
    draw = random.Random(seed)
    out = []
    for n in range(words):
        word = f"w{draw.randrange(vocabulary)}"
        out.append(word + ("." if n % 9 == 8 else ""))
    return " ".join(out)
