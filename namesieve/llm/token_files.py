"""Documents in flat token files that have no index.

A token file is nothing but ids, documents one after another, each followed by
an end-of-document id. Files are searched for that id on their own; documents
that run from one file into the next are put together by a running sum over
one row per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namesieve.llm.shared import stored


def document_lengths(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2") -> DataFrame:
    """Every document of the token files in ``path``: (document, start, n_tokens, closed).

    The files, in the order of their paths, are one stream of ``dtype`` ids. ``document`` numbers the
    documents from 0, ``start`` is the first token's place in the stream, and
    ``n_tokens`` leaves the end id out. Tokens after the last end id are a document that is not ``closed``. Two
    end ids in a row have an empty document between them; files without tokens change nothing. A file is
    read whole by one task, so files should be some tens of MB (2 GB at most).
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                tokens = np.frombuffer(content.as_buffer(), dtype)
                ends = pa.array([np.flatnonzero(tokens == end_id)], pa.list_(pa.int64()))
                columns = [pa.array([path.as_py()]), pa.array([len(tokens)]), ends]
                yield pa.RecordBatch.from_arrays(columns, ["path", "tokens", "ends"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    files = stored(files.mapInArrow(search, "path string, tokens bigint, ends array<bigint>"), "document-ends")

    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.when(F.size("ends") > 0, F.col("before") + F.try_element_at("ends", F.lit(-1)) + 1)
    scan = (
        files.select("path", "tokens", F.size("ends").alias("n"), F.slice("ends", -1, 1).alias("ends"))
        .withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .withColumn("documents", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("open_from", F.coalesce(F.last(last_end, ignorenulls=True).over(earlier), F.lit(0)))
        .withColumn("is_last", F.lead("path").over(Window.orderBy("path")).isNull())
        .select("path", "before", "documents", "open_from", "is_last")
    )
    places = F.transform("ends", lambda end: end + F.col("before"))
    total = F.col("before") + F.col("tokens")
    rest = F.when(F.col("is_last") & (F.coalesce(F.try_element_at(places, F.lit(-1)) + 1, "open_from") < total), F.array(total))
    placed = files.join(scan, "path").select(
        "documents", "open_from", F.size("ends").alias("n"), F.concat(places, F.coalesce(rest, F.array().cast("array<bigint>"))).alias("places")
    )
    each = placed.select("documents", "open_from", "n", "places", F.posexplode("places").alias("nth", "end"))
    start = F.when(F.col("nth") == 0, F.col("open_from")).otherwise(F.get("places", F.col("nth") - 1) + 1)
    return each.select(
        (F.col("documents") + F.col("nth")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("nth") < F.col("n")).alias("closed"),
    )
