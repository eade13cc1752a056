"""The corpus operations over a folder of tables, as functions of (spark, tables_dir).

``tables_dir`` holds the tables as ``<table>.parquet``. Every function covers
all rows and whole texts and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.llm import (
    boundaries,
    exact_copies,
    language_model,
    languages,
    mixing,
    near_copies,
    nearest,
    packing,
    page_text,
    personal_data,
    phrases,
    templates,
)
from namesieve.llm.shared import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark, tables_dir):
    """Where every piece of every document lies in the packed sequences of 2048 tokens."""
    pieces = stored(packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file()), "token-pieces")
    return packing.pack(pieces.drop("ids"))


def source_mix(spark, tables_dir):
    """How many words of each document the mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"), columns=("doc_id",))
    return mix.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def exact_copy_owners(spark, tables_dir):
    """Every document with the smallest id that has the same text, white space aside."""
    owners = exact_copies.with_owner(_table(spark, tables_dir, "documents"), columns=("doc_id",))
    kept = F.col("keep_id") == F.col("row.doc_id")
    return owners.select("row.doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def near_copy_classes(spark, tables_dir):
    """Every document with the class of near duplicates it belongs to."""
    return near_copies.near_copy_classes(_table(spark, tables_dir, "documents"))


def text_quality(spark, tables_dir):
    """Every document's perplexity under a model of the trusted ones, and whether it is kept."""
    documents, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    found = language_model.scored(documents.select("doc_id", "text", "lang"), labels, columns=("doc_id", "lang"))
    return found.select("row.*", "perplexity", "limit", "kept")


def page_texts(spark, tables_dir):
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", page_text.page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def personal_data_spans(spark, tables_dir):
    """Where every document holds personal data: counts, a digest of the pattern matches, and all spans."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    counts = [
        F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
        for kind in personal_data.PATTERN_KINDS
    ]
    base = F.sha2(personal_data.listed("found", personal_data.PATTERN_KINDS).cast("binary"), 256)
    return documents.select("doc_id", *counts, base.alias("base_sha256"), personal_data.listed("found").alias("spans"))


def nearest_vectors(spark, tables_dir):
    """The five best matches among all vectors for every fiftieth one."""
    return nearest.nearest(_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def unrepeated_lines(spark, tables_dir):
    """Every document without the lines that many documents share."""
    found = templates.without_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", "n_lines", "n_dropped")


def fill_in_middle_digests(spark, tables_dir):
    """Where every document is cut as a fill-in-the-middle example, with digests of the example and the text restored from it."""
    examples = boundaries.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"), columns=("doc_id",))
    digests = [
        F.sha2(column.cast("binary"), 256).alias(name)
        for name, column in (("output_sha256", F.col("output")), ("restored_sha256", boundaries.restored("output", "form")))
    ]
    return examples.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def document_languages(spark, tables_dir):
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = documents.where(~held_out).select("text", F.col("lang").alias("language"))
    model = languages.trained(labelled, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = languages.with_language(documents.select("doc_id", "text"), model, columns=("doc_id",))
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", held_out)


def phrase_collocations(spark, tables_dir):
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents")).withColumnRenamed("language", "lang")
