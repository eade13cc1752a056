"""Fill-in-the-middle examples, cut at token boundaries that a compressed set looks up by rank.

The places at which a text may be cut are kept as sets of offsets in chunks of
2^16. A chunk is stored in the smallest of three forms (offsets, a bitmap, or
runs) and the chunks' sizes are summed up, so the place after any number of
tokens is found by one search among the chunks and one within a chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namesieve.llm.texts import slices, text_bytes

CHUNK_BITS = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Offsets:
    """A chunk's members as sorted 16-bit numbers."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)
        self.nbytes = self.members.nbytes

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class Bitmap:
    """A chunk's members as 2^16 bits, with the number of members before every 512 of them."""

    nbytes = (1 << CHUNK_BITS) // 8 + 256

    def __init__(self, members: np.ndarray):
        bits = np.zeros(1 << CHUNK_BITS, bool)
        bits[members] = True
        self.bits = np.packbits(bits)
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 512).sum(axis=1))])[:-1].astype(np.uint16)

    def select(self, rank: int) -> int:
        block = int(np.searchsorted(self.before, rank, "right")) - 1
        members = np.flatnonzero(np.unpackbits(self.bits[block * 64 : block * 64 + 64]))
        return block * 512 + int(members[rank - int(self.before[block])])


class Runs:
    """A chunk's members as runs of neighbours: first member, and members before the run."""

    def __init__(self, members: np.ndarray):
        self.before = np.flatnonzero(np.diff(members, prepend=-2) != 1).astype(np.uint16)
        self.first = members[self.before].astype(np.uint16)
        self.nbytes = self.before.nbytes + self.first.nbytes

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


class BoundarySet:
    """A set of offsets that finds its member of any rank; made from sorted, distinct offsets."""

    def __init__(self, offsets: np.ndarray):
        chunks = offsets >> CHUNK_BITS
        starts = np.flatnonzero(np.diff(chunks, prepend=-1))
        self.keys = chunks[starts]
        self.before = starts
        self.chunks = [_smallest(part & ((1 << CHUNK_BITS) - 1)) for part in np.split(offsets, starts[1:])]
        self.size = len(offsets)

    def __len__(self) -> int:
        return self.size

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        if not 0 <= rank < self.size:
            raise IndexError(f"rank {rank} in a set of {self.size}")
        chunk = int(np.searchsorted(self.before, rank, "right")) - 1
        return (int(self.keys[chunk]) << CHUNK_BITS) + self.chunks[chunk].select(rank - int(self.before[chunk]))


def _smallest(members: np.ndarray) -> Offsets | Bitmap | Runs:
    runs = 1 + int(np.count_nonzero(np.diff(members) != 1))
    if 4 * runs < min(2 * len(members), Bitmap.nbytes):
        return Runs(members)
    return Offsets(members) if 2 * len(members) < Bitmap.nbytes else Bitmap(members)


def token_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the tokens of all texts start, in code points of their own text.

    A token is a run of ASCII letters or any other single character. Returns the
    starts in a row, where each text's starts begin and the last ones end, and each text's code points.
    """
    data, offsets = text_bytes(texts)
    letters = (data | 0x20) - np.uint8(ord("a")) < 26
    opens = (data & 0xC0) != 0x80
    points = np.concatenate([[0], np.cumsum(opens)])
    inner = np.zeros(len(data), bool)
    inner[1:] = letters[1:] & letters[:-1]
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(opens & ~inner)
    cuts = np.searchsorted(starts, offsets)
    own = np.repeat(points[offsets[:-1]], np.diff(cuts))
    return points[starts] - own, cuts, np.diff(points[offsets])


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts, one, other], ["text", "one", "other"])
    found = [np.zeros((0, 3), np.int64)]
    for part in slices(batch, "text"):
        starts, cuts, lengths = token_starts(part["text"])
        rows = np.empty((part.num_rows, 3), np.int64)
        for i, (x, y) in enumerate(zip(part["one"].to_pylist(), part["other"].to_pylist())):
            boundaries = BoundarySet(np.append(starts[cuts[i] : cuts[i + 1]], lengths[i]))
            first, second = sorted((x % len(boundaries), y % len(boundaries)))
            rows[i] = len(boundaries) - 1, boundaries.select(first), boundaries.select(second)
        found.append(rows)
    columns = np.concatenate(found).T
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["n", "first", "second"])


def fill_in_middle(
    documents: DataFrame,
    seed: int = 1,
    share: int = 90,
    suffix_first: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
    columns: tuple[str, ...] = ("*",),
) -> DataFrame:
    """Every document as a training example that asks for its middle.

    Each text is cut at two token boundaries drawn from a hash of ``seed`` and the id. Of 100
    documents about ``share`` are rearranged, ``suffix_first`` of 100 of these with the suffix
    first; the others, empty texts and texts that spell out one of the markers stay plain.

    Returns ``row`` (a struct of the document's own columns, or of ``columns``), n (tokens), form (plain, psm or
    spm), prefix_chars and middle_chars (NULL if plain) and output. A NULL text
    counts as empty. Rows that repeat an id are cut by the same draw; a NULL id draws 0. Nothing is shuffled.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)]
    draw = [F.coalesce(d, F.lit(0).cast("bigint")) for d in draw]
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.struct(*columns).alias("row"), whole.alias("text"), F.array(*draw).alias("draw"))
    rows = rows.withColumn("cut", _cuts("text", F.col("draw")[0], F.col("draw")[1]))
    marked = [F.contains("text", F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("draw")[2] % 100 >= share)
    form = F.when(plain, "plain").when(F.col("draw")[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select("row", "text", "cut", form.alias("form"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.lit(2**31 - 1))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut = F.col("form") != "plain"
    return rows.select(
        "row",
        F.col("cut.n").alias("n"),
        "form",
        F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that an example was made from. Markers can't occur in its parts, so each is found by search."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    body, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(marker: str) -> tuple[Column, Column]:
        opening = F.substring_index(body, marker, 1)
        return F.substring(opening, F.lit(4), F.lit(2**31 - 1)), F.substring_index(body, marker, -1)

    (prefix, suffix), (late_suffix, late_prefix) = parts(SUFFIX), parts(PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, middle, late_suffix))
        .otherwise(output)
    )
