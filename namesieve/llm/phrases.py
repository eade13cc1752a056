"""Collocations: the phrases of each language whose words belong together most.

Phrases grow from words to pairs to triples. Only pairs of frequent words are
counted, and only those triples that can still matter: a pair's count bounds the score of
every triple that it starts, so pairs are taken in order of this bound until
no open pair can reach the last place that is listed. Texts are read once for words, once for pairs
and mostly twice for triples; the counts are always complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.shared import stored
from namesieve.llm.texts import BASE, byte_set, mix, slices, span_array, span_hashes, text_bytes, word_spans

GAPS = byte_set(b"\t ")
BREAKS = byte_set(b".,;:!?\n\v\f\r")
#: A score is a share in millionths.
SCALE = 1_000_000
#: Phrases are looked up in sets of 2^26 bits (8 MB), whatever the size of the corpus.
SET_WORDS = 1 << 20


class Words:
    """The words of some texts: their numbers (a hash of language and word), and which are neighbours in one piece."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = text_bytes(part["text"])
        self.data = np.where((data >= ord("A")) & (data <= ord("Z")), data | 0x20, data)
        self.first, self.last, counts = word_spans(self.data, offsets, GAPS | BREAKS)
        self.languages = part["language"].dictionary_encode()
        names, ends = text_bytes(self.languages.dictionary)
        text = np.repeat(np.arange(part.num_rows), counts)
        self.language = self.languages.indices.to_numpy()[text]
        spelled = span_hashes(self.data, self.first, self.last)
        self.ids = mix(spelled * BASE + span_hashes(names, ends[:-1], ends[1:])[self.language])
        piece = np.cumsum(BREAKS[self.data])[self.first] + text
        self.follows = np.zeros(len(piece), bool)
        self.follows[1:] = piece[1:] == piece[:-1]

    def runs(self, size: int) -> list[np.ndarray]:
        """The ids of every phrase of ``size`` words, one array for each place in the phrase."""
        end = np.arange(size - 1, len(self.ids))
        for k in range(size - 1):
            end = end[self.follows[end - k]]
        return [self.ids[end - k] for k in reversed(range(size))]


def pair_id(first, second):
    """One number for two words, from their ids as numpy arrays."""
    return (first << np.uint64(17) | first >> np.uint64(47)) ^ second


def _pair_id(first: Column, second: Column) -> Column:
    return F.shiftleft(first, 17).bitwiseOR(F.shiftrightunsigned(first, 47)).bitwiseXOR(second)


def holds(members: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether ids are in a bit set. Some others share a bit with a member, and count as in it too."""
    return members[ids >> np.uint64(6) & np.uint64(SET_WORDS - 1)] >> (ids & np.uint64(63)) & np.uint64(1) == 1


def bit_set(ids: DataFrame) -> np.ndarray:
    """The column ``id`` as a bit set; at most ``SET_WORDS`` rows come to the driver."""
    place = F.shiftrightunsigned("id", 6).bitwiseAND(F.lit(SET_WORDS - 1)).alias("place")
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bit")
    found = ids.select(place, bit).groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    members = np.zeros(SET_WORDS, np.uint64)
    members[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return members


def word_counts(texts: DataFrame) -> DataFrame:
    """(language, word, id, n) for every word, and one row without word and id for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part)
                ids, at, n = np.unique(words.ids, return_index=True, return_counts=True)
                totals = np.bincount(words.language, minlength=len(words.languages.dictionary))
                languages = pa.array(np.append(words.language[at], np.arange(len(totals))))
                nothing = pa.nulls(len(totals))
                columns = [
                    words.languages.dictionary.take(languages),
                    pa.concat_arrays([span_array(words.data, words.first[at], words.last[at]), nothing.cast(pa.binary())]),
                    pa.concat_arrays([pa.array(ids.view(np.int64)), nothing.cast(pa.int64())]),
                    pa.array(np.append(n, totals)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["language", "word", "id", "n"])

    found = texts.mapInArrow(count, "language string, word binary, id bigint, n bigint")
    return found.groupBy("language", "word", "id").agg(F.sum("n").alias("n"))


def phrase_counts(texts: DataFrame, size: int, wanted: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """(w1, w2, .., n) for the phrases of ``size`` words that ``wanted`` picks by the ids of their words."""
    names = [f"w{k + 1}" for k in range(size)]

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        *ids, n = np.concatenate(held, axis=1)
        key = ids[0]
        for more in ids[1:]:
            key = mix(key * BASE + more)
        order = np.argsort(key)
        starts = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        columns = [i[order[starts]].view(np.int64) for i in ids] + [np.add.reduceat(n[order], starts).view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids = Words(part).runs(size)
                at = np.flatnonzero(wanted(ids))
                if len(at):
                    held.append(np.stack([*(i[at] for i in ids), np.ones(len(at), np.uint64)]))
                    rows += len(at)
                if rows > 1 << 20:
                    yield summed(held)
                    held, rows = [], 0
        if held:
            yield summed(held)

    found = texts.mapInArrow(count, ", ".join(f"{c} bigint" for c in [*names, "n"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


def cut_score(count: str, left: str, right: str) -> Column:
    """floor(SCALE * count^2 / (left * right)), worked out in whole numbers of up to 38 digits."""
    count, left, right = (F.col(c).cast("decimal(19,0)") for c in (count, left, right))
    return F.call_function("div", count * count * F.lit(SCALE).cast("decimal(38,0)"), left * right)


def frequent_pairs(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Pairs of words with their counts, those of their words, their score, and the most that a triple they start can score."""
    spark = texts.sparkSession
    frequent = words.where("id is not null").where(F.col("n") >= least)
    known = spark.sparkContext.broadcast(bit_set(frequent.select("id")))
    pairs = phrase_counts(texts, 2, lambda ids: holds(known.value, ids[0]) & holds(known.value, ids[1]))
    for k in (1, 2):
        own = frequent.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("n").alias(f"n{k}"), "language")
        pairs = pairs.where(F.col("n") >= least).join(own if k == 1 else own.drop("language"), f"w{k}")
    most = F.greatest("score", F.call_function("div", F.col("n") * SCALE, F.col("n1")))
    return pairs.withColumn("score", cut_score("n", "n1", "n2")).withColumn("most", most)


def scored_triples(triples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with their language, words, and the counts on both sides of their weaker cut."""
    head = pairs.select("language", "w1", "w2", "word1", "word2", F.col("n1").alias("first"), F.col("n").alias("head"))
    tail = pairs.select(
        F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("word2").alias("word3"), F.col("n2").alias("last"), F.col("n").alias("tail")
    )
    cuts = triples.join(head, ["w1", "w2"]).join(tail, ["w2", "w3"])
    cuts = cuts.withColumn("early", cut_score("n", "first", "tail")).withColumn("late", cut_score("n", "head", "last"))
    later = F.col("late") < F.col("early")
    return cuts.select(
        "language",
        F.concat_ws(" ", *[F.col(f"word{k}").cast("string") for k in (1, 2, 3)]).alias("phrase"),
        F.col("n").alias("a"),
        F.when(later, F.col("head")).otherwise(F.col("first")).alias("l"),
        F.when(later, F.col("last")).otherwise(F.col("tail")).alias("r"),
        F.least("early", "late").alias("score"),
    )


def collocations(
    documents: DataFrame,
    most: int = 2000,
    least: int = 10,
    absorbed: int = 50,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language.

    Texts are lower-cased (A to Z), cut into pieces at ``.,;:!?`` and line ends, and into words at spaces and
    tabs. A phrase occurs wherever its words follow each other in one piece. One that occurs ``a >= least``
    times is cut after its first or second word into parts that occur l and r times; its score is floor(1000000
    a^2 / (l r)) for the cut that makes it lowest, the first such cut in a tie. A pair is dropped
    if some triple around it occurs at least ``absorbed`` percent as often.

    Returns language, rank, phrase, a, l, r, n (all words of the language) and score. Ranks go by score, then a, then the
    phrase's UTF-8 bytes. NULL languages are ``und``, NULL texts empty, and repeated rows count each time. Words and languages
    are told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(language, F.lit("und")).alias("language"))
    words = stored(word_counts(texts), "words")
    pairs = stored(frequent_pairs(texts, words, least), "pairs")
    candidates = spark.sparkContext.broadcast(bit_set(pairs.select(_pair_id(F.col("w1"), F.col("w2")).alias("id"))))

    by_bound = Window.partitionBy("language").orderBy(F.desc("most"))
    levels = pairs.withColumn("nth", F.row_number().over(by_bound)).where(F.col("nth") <= 2 * most)
    levels = stored(levels.groupBy("language").agg(F.min("most").alias("level"), F.lit(SCALE + 1).alias("before")), "levels")
    opened, triples = np.zeros(SET_WORDS, np.uint64), None
    while True:
        leveled = pairs.join(levels, "language")
        frontier = leveled.where((F.col("most") >= F.col("level")) & (F.col("most") < F.col("before")))
        new = opened | bit_set(frontier.select(_pair_id(F.col("w1"), F.col("w2")).alias("id")))
        found = stored(_around(texts, candidates, opened, new).where(F.col("n") >= least), "triples")
        opened, triples = new, found if triples is None else triples.union(found)

        around = triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n"))
        around = around.groupBy("w1", "w2").agg(F.max("n").alias("longest"))
        alone = leveled.where(F.col("most") >= F.col("level")).join(around, ["w1", "w2"], "left")
        alone = alone.where(F.coalesce(100 * F.col("longest") < absorbed * F.col("n"), F.lit(True))).select(
            "language",
            F.concat_ws(" ", F.col("word1").cast("string"), F.col("word2").cast("string")).alias("phrase"),
            F.col("n").alias("a"),
            F.col("n1").alias("l"),
            F.col("n2").alias("r"),
            "score",
        )
        order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = alone.union(scored_triples(triples, pairs)).withColumn("rank", F.row_number().over(order).cast("bigint"))
        best = stored(best.where(F.col("rank") <= most), "phrases")
        last = best.where(F.col("rank") == most).select("language", F.col("score").alias("last"))
        settled = levels.join(last, "language", "left").withColumn("last", F.coalesce("last", F.lit(0)))
        if settled.where("last < level").isEmpty():
            totals = words.where("word is null").select("language", F.col("n").alias("all"))
            return best.join(totals, "language").select(
                "language", "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score"
            )
        levels = settled.select("language", F.least("last", "level").alias("level"), F.col("level").alias("before"))
        levels = stored(levels, "levels")


def _around(texts: DataFrame, candidates, opened: np.ndarray, new: np.ndarray) -> DataFrame:
    """Counts of the triples of candidate pairs that hold a pair in ``new`` and none in ``opened``."""
    before, now = (texts.sparkSession.sparkContext.broadcast(s) for s in (opened, new))

    def wanted(ids: list[np.ndarray]) -> np.ndarray:
        head, tail = pair_id(ids[0], ids[1]), pair_id(ids[1], ids[2])
        fits = holds(candidates.value, head) & holds(candidates.value, tail)
        fits &= holds(now.value, head) | holds(now.value, tail)
        return fits & ~holds(before.value, head) & ~holds(before.value, tail)

    return phrase_counts(texts, 3, wanted)
