"""Exact duplicates by full comparison in compressed radix tries.

Texts are compared byte by byte in Patricia tries whose terminal nodes hold
the smallest document id. The key of a text starts with its length and content
hash, so sorting by these two brings each subtree's texts together: a finished
subtree is handed on and dropped, and what waits is spilled by Spark's sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.shared import WHITE_SPACE

OWNERS = "length bigint, hash bigint, text binary, owner bigint, members bigint"


class RadixTrie:
    """Byte strings as a compressed trie; each holds its smallest owner and its number of members.

    A node is [label, children by first byte or None, owner or None, members].
    """

    def __init__(self):
        self.root: list = [b"", {}, None, 0]
        self.size = 0

    def insert(self, key: bytes, owner: int, members: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            children = node[1]
            child = children.get(key[at])
            if child is None:
                children[key[at]] = node = [key[at:], {}, None, 0]
                self.size += len(key) - at + 200
                break
            label = child[0]
            if key.startswith(label, at):
                node, at = child, at + len(label)
                continue
            same = _common(label, key, at)
            upper = [label[:same], {label[same]: child}, None, 0]
            child[0] = label[same:]
            children[key[at]] = node = upper
            at += same
        node[2] = owner if node[2] is None else min(node[2], owner)
        node[3] += members

    def terminals(self) -> Iterator[tuple[bytes, int, int]]:
        """(byte string, smallest owner, members) of every string inserted."""
        waiting = [(b"", self.root)]
        while waiting:
            before, (label, children, owner, members) = waiting.pop()
            text = before + label
            if owner is not None:
                yield text, owner, members
            waiting.extend((text, child) for child in children.values())


def _common(label: bytes, key: bytes, at: int) -> int:
    """Bytes that ``label`` shares with ``key`` from ``at`` on, by halving."""
    low, high = 1, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def normalised(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as the empty text."""
    return F.coalesce(F.regexp_replace(text, WHITE_SPACE, " "), F.lit(""))


def _merge_owners(one_subtree: bool, memory: int):
    """Insert rows (length, hash, text, owner, members) into tries and return what they end in.

    With ``one_subtree`` the rows are sorted by length and hash, and every such
    pair gets a trie of its own; else a trie is handed on when it fills
    ``memory`` bytes.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[tuple[int, int], RadixTrie] = {}
        names = ["length", "hash", "text", "owner", "members"]

        def finished() -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for (length, digest), trie in tries.items():
                for text, owner, members in trie.terminals():
                    rows.append((length, digest, text, owner, members))
                    size += len(text)
                    if size > 8 << 20:
                        yield _batch(rows, names)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, names)
            tries.clear()

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                columns = [batch[c].slice(at, 512).to_pylist() for c in names]
                for length, digest, text, owner, members in zip(*columns):
                    subtree = (length, digest)
                    trie = tries.get(subtree)
                    if trie is None:
                        if held > memory or one_subtree and held > 1 << 20:
                            yield from finished()
                            held = 0
                        trie = tries[subtree] = RadixTrie()
                    before = trie.size
                    trie.insert(text, owner, members)
                    held += trie.size - before
        yield from finished()

    return merge


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def text_owners(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", memory: int = 64 << 20
) -> DataFrame:
    """One row per distinct normalised text: text (binary), owner (smallest id) and members.

    Copies are merged in the task that reads them before anything is moved, so
    even a text that a third of all documents share arrives as one row per task.
    """
    rows = documents.select(normalised(F.col(text)).alias("text"), F.col(id_column).cast("bigint").alias("owner")).select(
        F.octet_length("text").cast("bigint").alias("length"),
        F.xxhash64("text").alias("hash"),
        F.col("text").cast("binary").alias("text"),
        "owner",
        F.lit(1).cast("bigint").alias("members"),
    )
    return (
        rows.mapInArrow(_merge_owners(False, memory), OWNERS)
        .repartition("length", "hash")
        .sortWithinPartitions("length", "hash")
        .mapInArrow(_merge_owners(True, memory), OWNERS)
    )


def with_owner(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", columns: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Every document with the copy that stays in its place.

    Returns ``row`` (a struct of the document's own columns, or of ``columns``, which
    must hold the id), text_sha256 (of the
    normalised text), keep_id (the smallest id among equal texts) and group_size.
    NULL and empty texts are equal to each other. Rows that repeat both id and
    text count as members and have the same keep_id. Only groups of two or more
    are joined back, by a join that Spark splits where one group is very large.
    """
    digest = F.sha2(F.col("text"), 256)
    groups = text_owners(documents, id_column, text).where("members > 1")
    groups = groups.select(digest.alias("text_sha256"), F.col("owner"), F.col("members"))
    own_digest = F.sha2(normalised(F.col(text)).cast("binary"), 256)
    rows = documents.select(F.struct(*columns).alias("row"), own_digest.alias("text_sha256"))
    return rows.join(groups, "text_sha256", "left").select(
        "row",
        "text_sha256",
        F.coalesce("owner", F.col("row")[id_column].cast("bigint")).alias("keep_id"),
        F.coalesce("members", F.lit(1).cast("bigint")).alias("group_size"),
    )


def without_copies(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose text no document with a smaller id has, with their own columns."""
    return with_owner(documents, id_column, text).where(F.col("keep_id") == F.col("row")[id_column]).select("row.*")
