"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected the same number of times in the mix.
The expected copies are summed up over the source's documents in order, one
random offset is added, and a document is taken once for every whole number
that its own share crosses. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.shared import WORD, preceding_rows, shard_count, stored


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    The sources in code point order, NULL last, take the weights in turn. They
    share the size of all sources by weight; a target stops at ``most`` times
    its source's size and the excess is shared again among the others. That
    ends at one common level: target = min(most * size, level * weight). Going
    through the sources from the first to reach its stop, the level rises with
    each source that stops and falls afterwards, so it is the largest of those
    levels.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    stop = F.col("source_size") * F.lit(float(most))
    everything = Window.partitionBy()
    sooner = Window.orderBy(stop / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(sooner), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(sooner), F.lit(0.0))
    )
    return (
        weighted.withColumn("level", level)
        .withColumn("target", F.least(stop, F.max("level").over(everything) * F.col("weight")))
        .drop("weight", "level")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    columns: tuple[str, ...] = ("*",),
) -> DataFrame:
    """How often each document is taken into a mix of the sources.

    Returns ``row`` (a struct of the document's own columns, so no name can
    clash, or of ``columns``, which must hold the id), size (its words), source_size, target (the words its source should
    give, see ``source_targets``) and copies, from 0 to ``most`` rounded up.
    Documents are taken in order of size class and then of a hash of their id, so the words taken come close
    to the target. The same seed gives the same copies in every run, whatever the session's settings. A NULL text
    or one without words has size 0; a source without words is never taken; a
    NULL source is a source of its own. Repeated rows are separate documents.

    A source is never gathered in one task: ranks are summed up over counts by
    size class and by shard of the id.
    """
    spark = documents.sparkSession
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = documents.select(
        F.struct(*columns).alias("row"),
        word_count(F.col(text)).alias("size"),
        key.alias("key"),
        F.shiftrightunsigned(F.xxhash64(id_column), 1).alias("draw"),
        F.xxhash64(text).alias("tie"),
    )
    # A shard is a range of the draw, so that the documents' order doesn't depend on the number of shards.
    shard = F.floor(F.shiftrightunsigned("draw", 32) * shard_count(spark) / F.lit(1 << 31)).cast("int")
    rows = rows.withColumn("shard", shard).withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
    cells = stored(
        rows.groupBy("key", "size_class", "shard").agg(F.count("*").alias("rows"), F.sum("size").alias("words")),
        "source-sizes",
    )
    name = F.when(F.col("key") != "", F.expr("substring(key, 2)"))
    sources = cells.groupBy("key").agg(F.sum("words").alias("source_size")).withColumn("source", name)
    targets = source_targets(sources, weights, most).drop("source")
    starts = preceding_rows(cells, ["key"], "size_class").drop("rows", "words").join(targets, "key")
    cell = ["key", "size_class", "shard"]
    order = Window.partitionBy(*cell).orderBy("draw", F.col("row")[id_column], "tie")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(F.col("rank") * expected + offset) - F.floor((F.col("rank") - 1) * expected + offset)
    return (
        rows.withColumn("position", F.row_number().over(order))
        .join(starts, cell)
        .withColumn("rank", F.col("before") + F.col("position"))
        .select("row", "size", "source_size", "target", F.least(crossed, F.ceil(expected)).alias("copies"))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' own columns, a document taken twice as two rows."""
    taken = mix_sources(documents, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")
