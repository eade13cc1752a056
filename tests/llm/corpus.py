"""Small tables the corpus tests build."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id bigint, text string, source string, rank string, text_sha256 string, shard int"


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names operators also use."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    rows = [(i, t, s, "r", "h", -1) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed: int, words: int, vocabulary: int = 500) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{int(vocabulary * draw.random() ** 2)}" for _ in range(words))
