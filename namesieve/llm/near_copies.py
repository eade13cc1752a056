"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is its set of word shingles, however often each occurs. Each
shingle sends arrivals of a Poisson process whose rate is its weight, which is
1 for all; every arrival falls on one register, and a register keeps the
shingle that came first. The share of registers on which two documents agree
then estimates the Jaccard similarity of their sets, which is also what is
verified. Shingles stop sending as soon as no register can still change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.shared import discard, stored
from namesieve.llm.texts import BASE, mix, slices, text_bytes, word_hashes

#: Shingles are counted in so many cells, whatever the size of the corpus.
RARITY_CELLS = 1 << 20
#: Bytes of text whose shingles are worked on at once.
PART = 1 << 19


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's position, the shingle's hash and its count.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    document = np.repeat(np.arange(len(counts)), counts)
    start = np.cumsum(counts) - counts
    nth = np.arange(len(hashes)) - start[document]
    length = np.minimum(counts, words)
    keep = nth <= (counts - length)[document]
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        ahead = np.zeros(len(hashes), np.uint64)
        ahead[: max(0, len(hashes) - k)] = hashes[k:]
        rolled = np.where(k < length[document], mix(rolled * BASE + ahead), rolled)
    document, rolled = document[keep], rolled[keep]
    order = np.lexsort((rolled, document))
    document, rolled = document[order], rolled[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    return document[at], rolled[at], np.diff(np.append(at, len(rolled)))


def signatures(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """ProbMinHash registers (rows x registers, 32 bits each) of weighted shingles.

    A register holds the arrival time in its upper bits, so that the smallest
    value is the first arrival, and a tag of the shingle in its lower 24 bits;
    the tag is what is returned. Rows without shingles have only zeros.
    """
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    tag_bits = np.uint64((1 << 24) - 1)
    table = np.full(rows * registers, none)
    tag = mix(shingle + np.uint64(7)) & tag_bits
    state, time = shingle, np.zeros(len(shingle))
    while len(state):
        state = mix(state + BASE)
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53)) / weight
        register = (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(registers)).astype(np.int64)
        arrival = (time.view(np.uint64) & ~tag_bits) | tag
        np.minimum.at(table, document * registers + register, arrival)
        latest = table.reshape(rows, registers).max(axis=1) | tag_bits
        active = (time.view(np.uint64) < latest[document])
        document, state, time, weight, tag = (x[active] for x in (document, state, time, weight, tag))
    table[table == none] = 0
    return (table & tag_bits).astype(np.uint32).reshape(rows, registers)


def sketches(
    documents: DataFrame, id_column: str, text: str, words: int, bands: int, rows: int, batch: int = 512
) -> DataFrame:
    """Per document: id, copy_key (a 128-bit hash of its words in order) and its band hashes.

    ``bands`` hashes cover ``rows`` registers each, and as many again cover two
    neighbouring bands at once. Texts without words have neither.
    """
    registers = bands * rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, "text", PART, batch):
                texts = part["text"]
                document, shingle, _ = shingles(texts, words)
                tags = signatures(document, shingle, np.ones(len(shingle)), len(texts), registers)
                narrow = np.full((len(texts), bands), np.uint64(0))
                for k in range(rows):
                    narrow = mix(narrow * BASE + tags[:, k::rows].astype(np.uint64) + np.uint64(1))
                narrow = mix(narrow + np.arange(bands, dtype=np.uint64))
                wide = mix(narrow * BASE + np.roll(narrow, 1, axis=1))
                keys = [_copy_key(t) for t in texts.to_pylist()]
                hashes = np.hstack([narrow, wide]).astype(np.int64)
                found = [h if k else None for k, h in zip(keys, hashes)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                    ["id", "copy_key", "bands"],
                )

    source = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(sketch, "id bigint, copy_key binary, bands array<bigint>")


def _copy_key(text: str | None) -> bytes | None:
    words = (text or "").encode().split()
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None


def shingle_sets(documents: DataFrame, words: int, batch: int = 512) -> DataFrame:
    """Rows (id, text) as (id, shingles): the sorted 64-bit hashes of the distinct shingles."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, "text", PART, batch):
                document, shingle, _ = shingles(part["text"], words)
                cuts = np.searchsorted(document, np.arange(part.num_rows + 1))
                sets = [shingle[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return documents.select("id", "text").mapInArrow(hashed, "id bigint, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have an exact Jaccard similarity of ``similarity`` or more."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                small, large = sorted((len(x), len(y)))
                if small < similarity * large:
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= similarity * (small + large - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "one", "other").mapInArrow(verify, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id it is connected to: (id, class_id).

    Labels spread along links and are then followed to their own labels, which
    halves the distance left in every pass. Each pass is stored.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), "a").alias("class_id")), "labels")
    while True:
        heard = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
        heard = heard.agg(F.min("class_id").alias("heard"))
        nearer = labels.join(heard, "id").select("id", F.col("class_id").alias("old"), F.least("class_id", "heard").alias("at"))
        further = labels.select(F.col("id").alias("at"), F.col("class_id").alias("next"))
        moved = stored(nearer.join(further, "at").select("id", "old", F.least("at", "next").alias("class_id")), "labels")
        labels = moved.select("id", "class_id")
        if moved.where("old != class_id").isEmpty():
            return labels


def _concatenated(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all sets in a row, and each set's size."""
    data, offsets = text_bytes(sets)
    return np.frombuffer(data.tobytes(), np.uint64), np.diff(offsets) // 8


def rarity(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall into each of ``RARITY_CELLS`` cells; a shingle's cell is given by its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CELLS, np.int64)
        for batch in batches:
            for part in slices(batch, "shingles"):
                cells, n = np.unique(_concatenated(part["shingles"])[0] % np.uint64(RARITY_CELLS), return_counts=True)
                total[cells.astype(np.int64)] += n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    counted = sets.select("shingles").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found, total = counted.toArrow(), np.zeros(RARITY_CELLS, np.int64)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """The first shingles of each set, in one order for all sets that begins with rare ones.

    Of two sets that are similar enough, the smaller one has a shingle marked ``brief`` that is among
    those of the larger one. Returns the sets' other columns with size, shingle, place and brief. Shingles
    that no other set has are left out, but keep their place.
    """
    cells = sets.sparkSession.sparkContext.broadcast(rarity(sets))
    others = [f for f in sets.schema.fields if f.name != "shingles"]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "shingles"):
                shingle, sizes = _concatenated(part["shingles"])
                row = np.repeat(np.arange(part.num_rows), sizes)
                n = cells.value[(shingle % np.uint64(RARITY_CELLS)).astype(np.int64)]
                order = np.lexsort((shingle, n, row))
                place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                least, least_brief = (np.ceil(sizes * share - 1e-6) for share in (similarity, 2 * similarity / (1 + similarity)))
                at = np.flatnonzero((place <= (sizes - least)[row]) & (n[order] > 1))
                row, place = row[at], place[at]
                brief = place <= (sizes - least_brief)[row]
                own = [part[f.name].take(pa.array(row)) for f in others]
                new = [sizes[row], shingle[order][at].view(np.int64), place, brief]
                yield pa.RecordBatch.from_arrays(
                    own + [pa.array(c) for c in new], [f.name for f in others] + ["size", "shingle", "place", "brief"]
                )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    return sets.mapInArrow(first, f"{schema}, size bigint, shingle bigint, place bigint, brief boolean")


def joined_within_groups(groups: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``classes`` (id, class_id) joined by every link between members of a group that are in different classes.

    ``groups`` has (id, band). Members of groups of several classes are paired where they share a rare shingle
    so early that enough others can follow in both sets; all other pairs are known to be less similar. So a large
    group isn't compared pair by pair, and no link is missed.
    """
    placed = groups.select("id", "band").join(classes, "id")
    mixed = placed.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low != high")
    open_members = placed.join(mixed.select("band"), "band", "left_semi").select("id", "class_id").distinct()
    open_sets = stored(sets.join(open_members, "id"), "open-sets")
    rare = stored(rare_shingles(open_sets, similarity), "rare-shingles")
    discard(open_sets)
    columns = ("id", "class_id", "size", "place")
    one, other = (rare.select("shingle", "brief", *[F.col(c).alias(f"{c}_{end}") for c in columns]) for end in "ab")
    follow = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    close = (
        (F.struct("size_a", "id_a") > F.struct("size_b", "id_b"))
        & (F.col("class_id_a") != F.col("class_id_b"))
        & (F.col("size_b") >= similarity * F.col("size_a") - 1e-6)
        & ((1 + similarity) * follow >= similarity * (F.col("size_a") + F.col("size_b")) - 1e-6)
    )
    pairs = one.drop("brief").join(other.where("brief").drop("brief"), "shingle").where(close)
    pairs = stored(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), "pairs")
    discard(rare)
    links = similar_pairs(pairs, sets, similarity)
    for end in ("a", "b"):
        links = links.join(classes.select(F.col("id").alias(end), F.col("class_id").alias(f"class_{end}")), end)
    joined = components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    joined = joined.select(F.col("id").alias("class_id"), F.col("class_id").alias("joined"))
    classes = classes.join(joined, "class_id", "left").select("id", F.coalesce("joined", "class_id").alias("class_id"))
    return stored(classes, "labels")


def near_copy_classes(
    documents: DataFrame,
    similarity: float = 0.8,
    words: int = 5,
    bands: int = 24,
    rows: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: its id, class_id (the smallest id of its class) and whether it stays.

    Documents are linked where their sets of ``words``-word shingles have a Jaccard
    similarity of ``similarity`` or more, and a class is what links connect.
    With the default bands a pair at 0.8 fails to become a candidate about once
    in 14,000. Texts with the same words in order count as one document until
    the end. A text shorter than a shingle is one shingle; NULL texts and texts
    without words are in classes of their own. Rows that repeat an id share its class.

    Within a band's group, members are first paired with one centre, which joins
    the groups that are copies of one text. In groups that still hold several classes
    every other link is then found by the rare shingles that its ends share. No group, link or
    class is gathered in one task or on the driver.
    """
    found = stored(sketches(documents, id_column, text, words, bands, rows), "sketches")
    copies = found.where("copy_key is not null").groupBy("copy_key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = stored(copies, "copies")
    firsts = found.join(copies.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    groups = firsts.select("id", F.posexplode("bands").alias("nth", "band"))
    by_id = groups.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = stored(groups.join(by_id, "band"), "groups")
    pairs = stored(groups.where("a != id").select("a", F.col("id").alias("b")).distinct(), "pairs")

    members = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    sets = stored(shingle_sets(texts.join(members.hint("merge"), "id").dropDuplicates(["id"]), words), "shingles")
    links = stored(similar_pairs(pairs, sets, similarity), "links")
    linked = members.join(components(links), "id", "left")
    classes = stored(linked.select("id", F.coalesce("class_id", "id").alias("class_id")), "labels")
    # A pair that shares two neighbouring bands shares each of them, so the single bands hold every pair.
    classes = joined_within_groups(groups.where(F.col("nth") < bands), classes, sets, similarity)
    discard(sets, groups, pairs, links)

    moved = copies.join(classes.withColumnRenamed("id", "first"), "first", "left")
    moved = moved.where("n > 1 or class_id is not null").select("copy_key", F.coalesce("class_id", "first").alias("class_id"))
    placed = found.select("id", "copy_key").join(moved, "copy_key", "left")
    class_id = F.coalesce("class_id", "id")
    return placed.select(F.col("id").alias(id_column), class_id.alias("class_id"), (class_id == F.col("id")).alias("kept"))


def without_near_copies(documents: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that stay, one of each class, with their own columns."""
    dropped = near_copy_classes(documents, id_column=id_column, text=text, **options).where("not kept")
    return documents.join(dropped.select(id_column), id_column, "left_anti").select(*[documents[c] for c in documents.columns])
