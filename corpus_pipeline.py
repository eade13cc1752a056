"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept: unreadable text goes, copies go, near copies go, sources
are mixed to their target weights, and the rest is packed. Every stage's result
is written to the shared work folder and read back, so a lost executor costs
no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.llm import exact_copies, jobs, language_model, mixing, near_copies, packing
from namesieve.llm.shared import stored


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that read like the trusted text of their language."""
    return language_model.readable(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_copies.without_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares; a document taken twice is two rows."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens with the documents in them."""
    pieces = stored(packing.token_pieces(docs, jobs.tokenizer_file()), "token-pieces")
    return packing.training_sequences(packing.pack(pieces))


STAGES = [
    ("quality", drop_unreadable),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
