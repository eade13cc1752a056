"""Language identification by unigram models of word pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed byte vocabulary. A
word's probability under a language is the sum over all ways to cut the word
into pieces, which a forward pass over its bytes adds up. The probabilities are fitted to
the words of labelled text by expectation maximisation, with the same pass.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.llm.shared import stored
from namesieve.llm.texts import SpanHashes, slices, span_array, span_bytes, span_hashes, text_bytes, word_spans

#: Longer runs without white space are scored in stretches of so many bytes.
STRETCH = 40
#: A piece's probability is counted with this factor for each of its bytes, so that products stay in a double's range.
LIFT = 64.0
#: Numbers that are worked on at once when words are scored; so many stay in a processor's cache.
WORK = 1 << 19
#: Share of a piece's probability that comes from the language, from all languages together, and from all pieces alike.
SHARES = (0.989, 0.01, 0.001)


@dataclass
class Pieces:
    """The vocabulary: the pieces' lengths, and a table of all beginnings of pieces.

    The table has the beginnings' sorted hashes, the number of the piece that each one is (-1 if it is none),
    and where the hashes of each 20-bit prefix start.
    """

    lengths: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, path: str, longest: int = 16) -> Pieces:
        """The pieces of up to ``longest`` bytes in a file of base64 pieces and ranks. All single bytes must be among them."""
        with open(path, "rb") as lines:
            found = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
        found = [p for p in found if len(p) <= longest]
        if sum(len(p) == 1 for p in found) != 256:
            raise ValueError(f"{path} has no piece for some byte")
        whole = set(found)
        found += sorted({p[:k] for p in found for k in range(1, len(p))} - whole)
        ends = np.cumsum([len(p) for p in found])
        lengths = np.array([len(p) for p in found])
        hashes = span_hashes(np.frombuffer(b"".join(found), np.uint8), ends - lengths, ends)
        order = np.argsort(hashes)
        is_piece = order < len(found) - len(set(found) - whole)
        starts = np.searchsorted(hashes[order] >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        numbers = np.where(is_piece, np.cumsum(is_piece) - 1, -1)
        return cls(lengths[order][is_piece], hashes[order], numbers, starts.astype(np.int32))

    def __len__(self) -> int:
        return len(self.lengths)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are beginnings of pieces, and the numbers of the pieces they are (or -1)."""
        prefix = (hashes >> np.uint64(44)).astype(np.int64)
        piece, end = self.starts[prefix], self.starts[prefix + 1]
        at = np.flatnonzero(piece < end)
        piece, end = piece[at], end[at]
        places, numbers = [], []
        while len(at):
            same = self.hashes[piece] == hashes[at]
            places.append(at[same])
            numbers.append(self.numbers[piece[same]])
            more = ~same & (piece + 1 < end)
            at, piece, end = at[more], piece[more] + 1, end[more]
        return np.concatenate(places or [at]), np.concatenate(numbers or [piece])


@dataclass
class Lattice:
    """All pieces that occur in some words, by where they start: word, length and piece of each.

    Those that start at byte ``t`` of their word are ``cuts[t]`` to ``cuts[t + 1]``.
    """

    word: np.ndarray
    length: np.ndarray
    piece: np.ndarray
    cuts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> Lattice:
        sizes = np.diff(offsets)
        word = np.repeat(np.arange(len(sizes)), sizes)
        start = np.arange(len(data)) - offsets[word]
        left = sizes[word] - start
        hashes, at, found = SpanHashes(data), np.arange(len(data)), []
        for length in range(1, int(pieces.lengths.max()) + 1):
            at = at[left[at] >= length]
            same, piece = pieces.find(hashes.of(at, at + length))
            at, whole = at[same], piece >= 0  # only beginnings of pieces can go on to longer ones
            found.append((at[whole], np.full(whole.sum(), length), piece[whole]))
        at, length, piece = (np.concatenate(c) for c in zip(*found))
        begin = start[at].astype(np.uint8)
        order = np.argsort(begin, kind="stable")
        cuts = np.searchsorted(begin[order], np.arange(int(sizes.max(initial=0)) + 1))
        return cls(word[at][order], length[order], piece[order], cuts, sizes)

    def steps(self, backwards: bool = False) -> Iterator[tuple[int, slice]]:
        order = range(len(self.cuts) - 1)
        for t in reversed(order) if backwards else order:
            yield t, slice(self.cuts[t], self.cuts[t + 1])

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """For every word and byte, the summed weight of all segmentations up to there.

        ``weight`` has a row for each piece of the lattice and a column for each model.
        """
        words = len(self.sizes)
        sums = np.zeros((len(self.cuts) * words, weight.shape[1]))  # all words at one byte lie together
        sums[:words] = 1
        target = self.length * words + self.word
        for t, here in self.steps():
            # With its length, each word comes once, so nothing is added twice at one place.
            sums[t * words + target[here]] += sums[t * words : (t + 1) * words].take(self.word[here], axis=0) * weight[here]
        return sums.reshape(len(self.cuts), words, -1).swapaxes(0, 1)

    def expected(self, weight: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece of the lattice is used in ``times`` of its word, over all segmentations by weight."""
        ahead = self.forward(weight[:, None])[:, :, 0]
        behind = np.zeros_like(ahead)
        rows = np.arange(len(self.sizes))
        behind[rows, self.sizes] = times / ahead[rows, self.sizes]
        used = np.zeros(len(weight))
        for t, here in self.steps(backwards=True):
            word = self.word[here]
            rest = weight[here] * behind[word, t + self.length[here]]
            used[here] = ahead[word, t] * rest
            behind[:, t] += np.bincount(word, rest, len(self.sizes))
        return used


def stretches(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as bytes with a space in front, cut at ``STRETCH`` bytes: bytes, offsets and each stretch's word."""
    parts = np.maximum(1, -(-(last - first) // STRETCH))
    word = np.repeat(np.arange(len(first)), parts)
    nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = first[word] + nth * STRETCH
    end = np.minimum(begin + STRETCH, last[word])
    plain, at = span_bytes(data, begin, end)
    return np.insert(plain, at[:-1][nth == 0], ord(" ")), at + np.concatenate([[0], np.cumsum(nth == 0)]), word


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the texts of each language: (language, word, n), from columns text and language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                first, last, counts = word_spans(data, offsets)
                labels = part["language"].dictionary_encode()
                label = np.repeat(labels.indices.to_numpy(), counts)
                key = span_hashes(data, first, last) + label.astype(np.uint64)
                _, at, n = np.unique(key, return_index=True, return_counts=True)
                columns = [labels.dictionary.take(pa.array(label[at])), span_array(data, first[at], last[at]), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["language", "word", "n"])

    found = texts.select("text", "language").mapInArrow(count, "language string, word binary, n bigint")
    return found.groupBy("language", "word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Languages in order, the vocabulary, and each language's probability of each piece (a column per language)."""

    languages: list[str]
    pieces: Pieces
    probability: np.ndarray


def trained(texts: DataFrame, vocabulary: str, passes: int = 3) -> LanguageModel:
    """Fit piece probabilities to all rows (text, language) whose language is not NULL.

    Words are counted in Spark. In each of ``passes`` rounds, tasks add up how often every piece is used,
    so that at most one number for each language and piece comes back.
    """
    pieces = Pieces.read(vocabulary)
    words = stored(word_counts(texts.where("language is not null")), "language-words")
    languages = sorted(r.language for r in words.select("language").distinct().collect())
    model = LanguageModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    for _ in range(passes if languages else 0):
        used = np.zeros_like(model.probability)
        found = _piece_uses(words, model).toArrow()
        used[found["piece"].to_numpy(), found["language"].to_numpy()] = found["used"].to_numpy()
        own = used / used.sum(axis=0)
        common = used.sum(axis=1, keepdims=True) / used.sum()
        model.probability = SHARES[0] * own + SHARES[1] * common + SHARES[2] / len(pieces)
    return model


def _piece_uses(words: DataFrame, model: LanguageModel) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weight = _lifted(model)
        places = pa.array(model.languages)
        used = np.zeros(weight.size)
        for batch in batches:
            for part in slices(batch, "word", 1 << 17):
                data, offsets = text_bytes(part["word"])
                spelled, cuts, word = stretches(data, offsets[:-1], offsets[1:])
                lattice = Lattice.of(spelled, cuts, model.pieces)
                label = pc.index_in(part["language"], places).to_numpy()[word]
                place = lattice.piece * len(places) + label[lattice.word]
                times = part["n"].to_numpy()[word].astype(float)
                used += np.bincount(place, lattice.expected(weight.reshape(-1)[place], times), len(used))
        at = np.flatnonzero(used)
        columns = [pa.array(at // len(places)), pa.array(at % len(places)), pa.array(used[at])]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "language", "used"])

    found = words.mapInArrow(add_up, "piece bigint, language bigint, used double")
    return found.groupBy("piece", "language").agg(F.sum("used").alias("used"))


def _lifted(model: LanguageModel) -> np.ndarray:
    return model.probability * LIFT ** model.pieces.lengths[:, None].astype(float)


class Scorer:
    """Log probabilities of texts under each language, their words taken as independent.

    Words are scored once and remembered, up to ``memory`` numbers in all.
    """

    def __init__(self, model: LanguageModel, memory: int = 1 << 23):
        self.model = model
        self.weight = _lifted(model)
        self.limit = memory // len(model.languages)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.scores = np.zeros((0, len(self.model.languages)))

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """A row for each text and a column for each language."""
        data, offsets = text_bytes(texts)
        first, last, counts = word_spans(data, offsets)
        hashes, at, own = np.unique(span_hashes(data, first, last), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + new.sum() > self.limit:
            self.forget()
            new[:] = True
        merged = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(merged, kind="stable")
        self.scores = np.concatenate([self.scores, self._of_words(data, first[at[new]], last[at[new]])])[order]
        self.hashes = merged[order]
        scores = self.scores[np.searchsorted(self.hashes, hashes)]
        text = np.repeat(np.arange(len(texts)), counts)
        return np.stack([np.bincount(text, s[own], len(texts)) for s in scores.T], axis=1)

    def _of_words(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(first), len(self.model.languages)))
        block = max(1, WORK // ((STRETCH + 2) * len(self.model.languages)))
        for k in range(0, len(first), block):
            spelled, cuts, word = stretches(data, first[k : k + block], last[k : k + block])
            lattice = Lattice.of(spelled, cuts, self.model.pieces)
            sums = lattice.forward(self.weight[lattice.piece])[np.arange(len(word)), lattice.sizes]
            np.add.at(scores, k + word, np.log(sums) - lattice.sizes[:, None] * np.log(LIFT))
        return scores


def with_language(
    documents: DataFrame, model: LanguageModel, text: str = "text", columns: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Every document with its most probable language.

    Returns ``row`` (a struct of the document's own columns, or of ``columns``), lang_pred and score, the
    language's probability among those of the model, all being equally likely beforehand. Ties go to the first
    language by code point. Texts that are NULL or have no letter, and all texts if the model has no language, are
    ``und`` with score 0. Repeated rows are scored alike. Nothing is shuffled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        scorer, batch = Scorer(shared.value), pa.RecordBatch.from_arrays([texts], ["text"])
        labels, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in slices(batch, "text"):
            likely = scorer.of_texts(part["text"])
            labels.append(likely.argmax(axis=1))
            scores.append(1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1))
        names = pa.array(scorer.model.languages, pa.string()).take(pa.array(np.concatenate(labels)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    row, und = F.struct(*columns).alias("row"), F.lit("und")
    if not model.languages:
        return documents.select(row, und.alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    rows = documents.select(row, lettered.isNotNull().alias("lettered"), best(lettered).alias("found"))
    return rows.select(
        "row",
        F.when(F.col("lettered"), F.col("found.lang_pred")).otherwise(und).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
