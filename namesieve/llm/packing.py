"""Packing token sequences into as few fixed-length training sequences as possible.

The packing is minimum bin slack: each sequence takes the fullest feasible
combination of the pieces that are left. Pieces of one length are
interchangeable, so the search runs over a table of how many pieces have each
length, which never has more rows than the capacity. A combination found once
is repeated for as long as its lengths last. Which piece goes where then
follows from a piece's rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.shared import preceding_rows, shard_count, shard_of
from namesieve.llm.tokens import text_encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint"


def token_pieces(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's token ids with ``end_id`` appended, cut where they exceed ``capacity``.

    Columns: doc_id, piece (from 0), start, length, ids (little-endian unsigned
    32-bit) and ids_crc32. A document of more than ``capacity`` ids is cut into
    full pieces after a first one that takes the remainder. A NULL or empty
    text has the end id alone. Repeated rows give repeated pieces; other
    columns are not read.
    """
    end = end_id.to_bytes(4, "little")
    width = 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                part = batch.slice(at, 256)
                for doc_id, body in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                    ids = encoder.encode(body or "") + end
                    first = len(ids) % width or min(width, len(ids))
                    cuts = [0, *range(first, len(ids) + 1, width)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_id, piece, a // 4, (b - a) // 4, ids[a:b], zlib.crc32(ids[a:b])))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    return documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        encode, PIECES
    )


def fullest_combination(counts: dict[int, int], capacity: int) -> Counter[int]:
    """The lengths, with multiplicity, whose sum comes closest to ``capacity`` without exceeding it.

    The largest length left is always part of it, since it is the hardest to
    place later. A bitset holds the sums that can be reached: adding a length
    shifts it. Lengths are added from the largest, multiples by doubling, until
    the capacity is reached or nothing is left; walking back over the stored
    bitsets gives the combination.
    """
    largest = max(counts)
    room = capacity - largest
    mask = (1 << (room + 1)) - 1
    reached = 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length] - (length == largest), room // length)
        times = 1
        while left > 0 and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << length * times & mask
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    found = Counter({largest: 1})
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            found[length] += times
            total -= length * times
    return found


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """How pieces of every length are dealt to sequences.

    Rows (length, first, last, each, sequence, offset): of the pieces of this
    length, those ranked ``first`` to ``last`` go ``each`` to a sequence, from
    sequence number ``sequence`` on, side by side from ``offset``.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used: Counter[int] = Counter()
    plan, sequence = [], 0
    while left:
        chosen = fullest_combination(left, capacity)
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, each in chosen.items():
            plan.append((length, used[length], used[length] + each * times - 1, each, sequence, offset))
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
            offset += each * length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, row_id: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Every row gets a place, and places are gapless from offset 0. ``pieces`` is
    read twice and should be stored. Only the counts by length (at most
    ``capacity`` rows) reach the driver, and the plan sent back is bounded by
    ``capacity`` as well. Ranks are counted over shards of ``row_id``, so a
    length that a third of all rows share is spread over all tasks. Rows equal
    in ``row_id`` take any of their places. No rows give no rows.
    """
    spark = pieces.sparkSession
    shards = shard_count(spark)
    rows = pieces.withColumn("shard", shard_of(shards, *row_id))
    cells = rows.groupBy("length", "shard").agg(F.count("*").alias("rows"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths run from {min(counts)} to {max(counts)}; they must lie in 1..{capacity}")
    plan = spark.createDataFrame(
        packing_plan(counts, capacity), "length bigint, first bigint, last bigint, each bigint, base bigint, side bigint"
    )
    starts = preceding_rows(cells, ["length"]).select("length", "shard", "before")
    ranked = rows.join(starts, ["length", "shard"]).withColumn("rank", F.col("before") + _position(row_id))
    placed = ranked.join(
        F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first"), F.col("last"))
    )
    nth = F.col("rank") - F.col("first")
    return placed.select(
        *[pieces[c] for c in pieces.columns],
        (F.col("base") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("side") + nth % F.col("each") * pieces["length"]).alias("offset"),
    )


def _position(row_id: tuple[str, ...]) -> Column:
    return F.row_number().over(Window.partitionBy("length", "shard").orderBy(*row_id)) - 1


def training_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length, ids and the documents in them.

    ``ids`` is the pieces' ids in order of their offsets (little-endian unsigned
    32-bit), ``doc_ids`` and ``lengths`` say which piece each stretch comes
    from, so that attention can be kept within documents. A sequence holds at
    most the capacity of ids, whatever the size of the corpus. Pieces are moved to their
    sequence as plain rows, since half-collected lists take more room in a shuffle.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (
        placed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            joined.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.piece").alias("pieces"),
            F.col("parts.length").alias("lengths"),
        )
    )
