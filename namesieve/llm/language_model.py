"""Text quality by the perplexity of a Kneser-Ney n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over letters (code points).
N-grams are rows: they are counted, discounted and given their probabilities in
joins and groups. Documents are dealt over blocks, and each block gets the
probabilities of the n-grams that occur in it, so no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from namesieve.llm.shared import discard, stored
from namesieve.llm.texts import SPACES, mix, slices, span_array, span_hashes, text_bytes, word_spans

ORDER = 5
#: Letters of the documents in one block, about.
BLOCK = 1 << 24
#: Bytes of text that are worked on at once.
PART = 1 << 19
#: Hashes are looked up by their upper bits in tables of so many slots.
SLOTS = 1 << 21
SLOT = np.uint64(64 - 21)


def ngram_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter: bytes, each n-gram's first byte and end, each text's letters, and repeats.

    A text starts after ``ORDER - 1`` spaces. ``repeats`` marks the letters of words that equal the word before.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise(" " * (ORDER - 1), texts.fill_null(""), ""))
    data = np.where(SPACES[data], np.uint8(ord(" ")), data)  # all white space reads alike
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    before = np.searchsorted(starts, offsets)
    own = np.ones(len(starts), bool)
    own[before[:-1, None] + np.arange(ORDER - 1)] = False
    letter = np.flatnonzero(own)

    first, last, counts = word_spans(data, offsets)
    hashes = span_hashes(data, first, last)
    opening = np.zeros(len(first) + 1, bool)
    opening[np.cumsum(counts) - counts] = True
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & ~opening[1:-1]) + 1 if len(first) else first
    marks = np.zeros(len(data) + 1, np.int8)
    marks[first[again]] = 1
    marks[last[again]] -= 1
    repeats = np.cumsum(marks[:-1], dtype=np.int8)[starts[letter]] > 0
    return data, starts[letter - ORDER + 1], np.append(starts, len(data))[letter + 1], np.diff(before) - ORDER + 1, repeats


def ngram_counts(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the column ``text``: (gram, n), from all rows and whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", PART):
                data, first, last, _, _ = ngram_spans(part["text"])
                _, at, n = np.unique(span_hashes(data, first, last), return_index=True, return_counts=True)
                grams = span_array(data, first[at], last[at]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([grams, pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def alphabet(counts: DataFrame) -> int:
    """The number of different letters that n-grams end with, and one for all unknown letters."""
    return counts.select(F.substring("gram", ORDER, 1)).distinct().count() + 1


def _discount(counts: DataFrame) -> Column:
    """What is taken off a count ``n`` of 1, 2, or more."""
    some = counts.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
    share = some[0] / (some[0] + 2 * some[1]) if some[0] else 0.5
    one, two, more = (
        float(np.clip(k - (k + 1) * share * some[k] / some[k - 1], 0.1, k)) if some[k - 1] else 0.5 for k in (1, 2, 3)
    )
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def kneser_ney(grams: DataFrame, counts: DataFrame, letters: int) -> DataFrame:
    """The probability of the last letter of each of ``grams`` after the others: (gram, p).

    The highest order uses ``counts``, lower ones the number of different letters
    that come before. Each order gives what its discounts took to the order below; the lowest
    is uniform over ``letters``.
    """
    seen, wanted = [counts], [grams.select("gram").distinct()]
    for _ in range(ORDER - 1):
        shorter = F.substring("gram", 2, ORDER).alias("gram")
        seen.append(stored(seen[-1].groupBy(shorter).agg(F.count("*").alias("n")), "ngram-counts"))
        wanted.append(stored(wanted[-1].select(shorter).distinct(), "ngrams"))
    found = None
    for order in range(1, ORDER + 1):
        context = F.substring("gram", 1, order - 1).alias("context")
        table = seen[ORDER - order].withColumn("taken", _discount(seen[ORDER - order]))
        contexts = table.groupBy(context).agg(F.sum("n").alias("total"), F.sum("taken").alias("left"))
        rows = wanted[ORDER - order].join(table, "gram", "left").withColumn("context", context)
        rows = rows.join(contexts, "context", "left").withColumn("lower", F.substring("gram", 2, ORDER))
        if found is None:
            rows = rows.withColumn("p", F.lit(1 / letters))
        else:
            rows = rows.join(found.withColumnRenamed("gram", "lower"), "lower")
        own = F.coalesce(F.col("n") - F.col("taken"), F.lit(0.0))
        mixed = F.coalesce((own + F.col("left") * F.col("p")) / F.col("total"), "p")
        lower, found = found, stored(rows.select("gram", mixed.alias("p")), "ngram-probabilities")
        if lower is not None:
            discard(lower)
    discard(*seen[1:], *wanted[1:])
    return found


def gathered(batches: Iterator[pa.RecordBatch], least: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``least`` bytes or more, but for the last."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= least:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def bundles(placed: DataFrame) -> DataFrame:
    """The rows of each ``block`` in compressed bundles: (block, rows). They take a third less room in a shuffle."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in gathered(batches):
            blocks = batch["block"].to_numpy()
            order = np.argsort(blocks, kind="stable")
            found, first = np.unique(blocks[order], return_index=True)
            for block, at in zip(found, np.split(order, first[1:])):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write_batch(batch.take(pa.array(at)))
                yield pa.RecordBatch.from_pydict({"block": [int(block)], "rows": [sink.getvalue().to_pybytes()]})

    return placed.mapInArrow(bundle, "block bigint, rows binary")


def unbundled(rows: pa.Array | pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """The rows in some bundles."""
    for bundle in rows:
        yield from pa.ipc.open_stream(bundle.as_buffer())


def _block_ngrams(placed: DataFrame, text: str) -> DataFrame:
    """Every n-gram of the documents with its hash and the blocks it occurs in: (gram, code, blocks)."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest = np.zeros(SLOTS, np.uint64)  # most repetitions are left out here, the others when n-grams are grouped
        for batch in (rows for bundled in batches for rows in unbundled(bundled["rows"])):
            for part in slices(batch, "text", PART):
                data, first, last, lengths, _ = ngram_spans(part["text"])
                codes = span_hashes(data, first, last)
                block = np.repeat(part["block"].to_numpy(), lengths)
                keys = codes + mix(block.astype(np.uint64))
                fresh = np.flatnonzero(latest[keys >> SLOT] != keys)
                keys, at = np.unique(keys[fresh], return_index=True)
                latest[keys >> SLOT], at = keys, fresh[at]
                columns = [span_array(data, first[at], last[at]).cast(pa.string()), codes[at].view(np.int64), block[at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "code", "block"])

    found = bundles(placed.select("block", F.col("row")[text].alias("text"))).repartition("block")
    found = found.mapInArrow(distinct, "gram string, code bigint, block bigint")
    return found.groupBy("gram", "code").agg(F.collect_set("block").alias("blocks"))


def with_surprise(documents: DataFrame, counts: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (a struct of the document's own columns), its letters and its nats per letter (0 without letters).

    ``counts`` are the n-grams of trusted text. Letters of a word that equals the word before it count as
    unknown ones, since a model of letters would otherwise find repeated words likely.
    """
    size = documents.agg(F.sum(F.length(text))).first()[0] or 0
    block = F.pmod(F.xxhash64(id_column, text), F.lit(size // BLOCK + 1))
    placed = documents.select(F.struct("*").alias("row"), block.alias("block"))
    letters = alphabet(counts)
    grams = stored(_block_ngrams(placed, text), "block-ngrams")
    priced = grams.join(kneser_ney(grams, counts, letters), "gram")
    priced = priced.select(F.explode("blocks").alias("block"), "code", (-F.log("p")).alias("nats"))

    def surprise(bundled: pa.Table, priced: pa.Table) -> pa.Table:
        codes, costs = [np.zeros(0, np.int64)], [np.zeros(0)]
        for batch in unbundled(priced["rows"]):
            codes.append(batch["code"].to_numpy())
            costs.append(batch["nats"].to_numpy())
        codes, costs = np.concatenate(codes).view(np.uint64), np.concatenate(costs)
        order = np.argsort(codes)
        codes, costs = codes[order], costs[order]
        slots = np.searchsorted(codes >> SLOT, np.arange(SLOTS, dtype=np.uint64))
        rows, sizes, nats = [], [], []
        for batch in unbundled(bundled["rows"]):
            rows.append(batch["row"])
            texts = pa.RecordBatch.from_arrays([pc.struct_field(batch["row"], text)], ["text"])
            for part in slices(texts, "text", PART):
                data, first, last, lengths, repeats = ngram_spans(part["text"])
                hashes = span_hashes(data, first, last)
                at = slots[hashes >> SLOT]
                other = np.flatnonzero(codes[at] != hashes)
                while len(other):  # every n-gram of the block is there
                    at[other] += 1
                    other = other[codes[at[other]] != hashes[other]]
                cost = np.where(repeats, np.log(letters), costs[at])
                sums, ends = np.concatenate([[0.0], np.cumsum(cost)]), np.cumsum(lengths)
                sizes.append(lengths)
                nats.append((sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1))
        found = [pa.chunked_array(rows), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(nats))]
        return pa.table(found, ["row", "letters", "nats"])

    schema = StructType([placed.schema["row"], StructField("letters", LongType()), StructField("nats", DoubleType())])
    return bundles(placed).groupBy("block").cogroup(bundles(priced).groupBy("block")).applyInArrow(surprise, schema)


def scored(
    documents: DataFrame,
    labels: DataFrame,
    quantile: float = 0.99,
    slack: float = 2.0,
    least: float = 0.35,
    short: int = 50,
    held_out: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Every document with its perplexity and whether it reads like the trusted text of its language.

    ``labels`` (doc_id, quality) names the trusted documents: quality 1. Returns
    ``row`` (a struct of the document's own columns, or of ``columns``), perplexity
    (per letter), limit and kept. A language's limit lies ``slack`` times as far
    above the median of its trusted documents as their ``quantile`` does, in nats per
    letter, and ``least`` nats at least. So that a
    few letters don't condemn a text, it is judged as if ``short`` letters of
    median text came with it. One in ``held_out`` trusted documents sets the limits
    and the others train the model, since a model finds text it has seen too likely. Languages without trusted text share the limit of all
    trusted text; without any trusted text, and for texts without letters, all is kept.
    """
    trusted = labels.where("quality = 1").select(F.col("doc_id").alias("trusted")).distinct()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    limiting = F.pmod(F.xxhash64("trusted"), F.lit(held_out)) == 0
    training = texts.join(trusted.where(~limiting).hint("merge"), F.col("id") == F.col("trusted"), "left_semi")
    counts = stored(ngram_counts(training), "ngram-counts")
    row = F.col("row")
    kept_columns = F.struct(*[row[c].alias(c) for c in columns or documents.columns]).alias("row")
    used = dict.fromkeys([*(columns or documents.columns), id_column, text, language])
    rows = with_surprise(documents.select(*used), counts, id_column, text)
    rows = rows.select(kept_columns, row[id_column].alias("id"), row[language].alias("language"), "letters", "nats")
    rows = stored(rows, "surprise")
    known = rows.drop("row").where("letters > 0")
    known = known.join(trusted.where(limiting), F.col("id") == F.col("trusted"), "left_semi")
    middle, high = (F.percentile_approx("nats", F.lit(q), F.lit(10_000)) for q in (0.5, quantile))
    levels = [middle.alias("middle"), (middle + F.greatest(slack * (high - middle), F.lit(least))).alias("limit")]
    (overall,) = known.agg(*levels).collect()
    by_language = stored(known.where("language is not null").groupBy("language").agg(*levels), "limits")

    level = {c: F.coalesce(c, F.lit(overall[c]).cast("double")) for c in ("middle", "limit")}
    judged = (F.col("nats") * F.col("letters") + level["middle"] * short) / (F.col("letters") + short)
    return rows.join(by_language, "language", "left").select(
        "row",
        F.exp("nats").alias("perplexity"),
        F.exp(level["limit"]).alias("limit"),
        F.coalesce((judged <= level["limit"]) | (F.col("letters") == 0), F.lit(True)).alias("kept"),
    )


def readable(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that are kept, with their own columns."""
    return scored(documents, labels, **options).where("kept").select("row.*")
