"""Repeated lines across documents by a fixed-depth template tree.

A line descends the tree by its number of words and its leading words, with
fields that hold digits generalised. At the leaf it joins the first template it
agrees with in most words, and words that differ become fields as well.
Templates that recur in many documents are boilerplate and their lines go.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq, is_not

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.shared import stored
from namesieve.llm.texts import BASE, mix, span_hashes, text_bytes, word_spans

_DIGITS = np.zeros(256, bool)
_DIGITS[ord("0") : ord("9") + 1] = True
FIELD = np.uint32(0)


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all lines as 32-bit hashes, 0 for words with a digit; and per line its text, number and word count.

    Lines end at line feeds and are numbered from 0 in each text; lines without words are left out.
    """
    data, offsets = text_bytes(texts)
    first, last, _ = word_spans(data, offsets)
    digits = np.concatenate([[0], np.cumsum(_DIGITS[data])])
    words = np.maximum(span_hashes(data, first, last).astype(np.uint32), 1)
    words = np.where(digits[last] > digits[first], FIELD, words)
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    text = np.searchsorted(offsets, first, side="right") - 1
    number = feeds[first] - feeds[offsets[text]] if len(first) else first
    new = np.ones(len(first), bool)
    new[1:] = (text[1:] != text[:-1]) | (number[1:] != number[:-1])
    at = np.flatnonzero(new)
    return words, text[at], number[at], np.diff(np.append(at, len(first)))


def document_lines(documents: DataFrame, depth: int) -> DataFrame:
    """Rows (id, number, leaf, line, words): each line's leaf, hash and words (32 bits each)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                part = whole.slice(at, 512)
                words, text, number, count = line_words(part["text"])
                ends = np.cumsum(count)
                starts = ends - count
                leaf = mix(count.astype(np.uint64))
                for k in range(depth):
                    leading = np.where(count > k, words[np.minimum(starts + k, max(0, len(words) - 1))], 0) if len(words) else leaf
                    leaf = mix(leaf * BASE + leading.astype(np.uint64))
                raw = words.astype("<u4").tobytes()
                lines = pa.Array.from_buffers(
                    pa.binary(), len(count), [None, pa.py_buffer((4 * np.append(0, ends)).astype(np.int32)), pa.py_buffer(raw)]
                )
                line = span_hashes(np.frombuffer(raw, np.uint8), 4 * starts, 4 * ends)
                ids = part["id"].take(pa.array(text))
                columns = [ids, pa.array(number.astype(np.int32)), pa.array(leaf.astype(np.int64)), pa.array(line.astype(np.int64)), lines]
                yield pa.RecordBatch.from_arrays(columns, ["id", "number", "leaf", "line", "words"])

    return documents.select("id", "text").mapInArrow(cut, "id bigint, number int, leaf bigint, line bigint, words binary")


def template_of_lines(lines: DataFrame, agreement: float) -> DataFrame:
    """The template of every distinct line: (line, template), from rows (leaf, line, words).

    A template is named by the first line that it was made from. Lines of a leaf come sorted, so the result
    doesn't depend on how rows are spread.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, templates = None, []
        for batch in batches:
            found = []
            for leaf, line, words in zip(batch["leaf"].to_pylist(), batch["line"].to_pylist(), batch["words"]):
                if leaf != current:
                    current, templates = leaf, []
                own = memoryview(words.as_buffer()).cast("I").tolist()
                needed = agreement * len(own)
                for name, template in templates:
                    if sum(map(eq, own, template)) >= needed:
                        if any(map(is_not, own, template)):
                            template[:] = [a if a == b else 0 for a, b in zip(own, template)]
                        break
                else:
                    name = line
                    templates.append((name, own))
                found.append(name)
            yield pa.RecordBatch.from_arrays([batch["line"], pa.array(found, pa.int64())], ["line", "template"])

    distinct = lines.groupBy("leaf", "line").agg(F.first("words").alias("words"))
    return distinct.repartition("leaf").sortWithinPartitions("leaf", "line").mapInArrow(parse, "line bigint, template bigint")


def without_repeated_lines(
    documents: DataFrame,
    documents_at_least: int = 10,
    agreement: float = 0.8,
    depth: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Every document without the lines whose template occurs in ``documents_at_least`` documents or more.

    Returns ``row`` (a struct of the document's own columns), text (the lines that stay, as they
    were), n_lines and n_dropped. A document counts once for a template, however many
    of its lines have it, so repeats within one document stay. Lines without words always stay. A NULL text stays NULL
    and has no lines. Rows that repeat an id count as one document. Whole copies of documents share their
    lines: remove those first.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    templates = stored(template_of_lines(document_lines(texts, depth), agreement), "templates")
    lines = stored(document_lines(texts, depth).select("id", "number", "line"), "lines")
    uses = lines.select("id", "number", "line").join(templates, "line")
    counts = uses.select("template", "id").distinct().groupBy("template").agg(F.count("*").alias("n"))
    repeated = templates.join(counts.where(F.col("n") >= documents_at_least), "template", "left_semi").select("line")
    dropped = lines.select("id", "number", "line").join(repeated, "line", "left_semi")
    dropped = dropped.groupBy("id").agg(F.collect_set("number").alias("dropped"))
    split = F.split(F.col("row")[text], "\n")
    stay = F.filter(split, lambda line, number: ~F.array_contains("dropped", number))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).cast("bigint").alias("id")).join(dropped, "id", "left")
    return rows.select(
        "row",
        F.when(F.col("dropped").isNull(), F.col("row")[text]).otherwise(F.array_join(stay, "\n")).alias("text"),
        F.when(F.col("row")[text].isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )
