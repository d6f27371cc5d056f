"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, score double, spans string, code long"


def documents(spark, texts, ids=None, langs=None, sources=None, partitions=3):
    """Documents with extra columns whose names clash with those the operators use."""
    ids = ids or list(range(len(texts)))
    rows = [(i, t, (langs or ["en"] * len(texts))[n], (sources or ["a"] * len(texts))[n], -1.0, "x", 7)
            for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions, "doc_id")


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Invented words, the same for equal arguments."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))
