from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus import documents
from namesieve.llm import languages
from namesieve.llm.texts import text_bytes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SYLLABLES = {"aa": "ka lo mi ten dra", "bb": "schu fen ger lich ste", "cc": "да ми тро вель ка", "dd": "ka lo mi fen ger"}


def words(language: str, n: int, seed: int) -> str:
    """Words of an invented language for the test."""
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language].split(), k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def pieces():
    return languages.Pieces.read(VOCABULARY)


def ways(word: bytes, probability: dict[bytes, float]):
    """Every way to cut a word into pieces, with its probability."""
    if not word:
        yield [], 1.0
    for k in range(1, len(word) + 1):
        if word[:k] in probability:
            for rest, p in ways(word[k:], probability):
                yield [word[:k], *rest], probability[word[:k]] * p


def test_all_segmentations_are_summed(pieces):
    spelled = [b" the", b" Xq", " größe".encode(), b" a", b" "]
    data, offsets = text_bytes(pa.array(spelled, pa.binary()).cast(pa.binary()))
    lattice = languages.Lattice.of(data, offsets, pieces)
    rng = np.random.default_rng(1)
    probability = rng.random(len(pieces)) / 100
    times = np.array([1.0, 2, 3, 4, 5])
    sums = lattice.forward(probability[lattice.piece][:, None])[np.arange(5), lattice.sizes, 0]
    used = lattice.expected(probability[lattice.piece], times)

    by_bytes = {}
    for w, t, k, p in zip(lattice.word, _starts(lattice), lattice.length, lattice.piece):
        by_bytes[spelled[w][t : t + k]] = probability[p]
    want = {}
    for i, word in enumerate(spelled):
        found = list(ways(word, by_bytes))
        total = sum(p for _, p in found)
        assert sums[i] == pytest.approx(total)
        for cut, p in found:
            for piece in cut:
                want[i, piece] = want.get((i, piece), 0) + times[i] * p / total
    got = {}
    for w, t, k, u in zip(lattice.word, _starts(lattice), lattice.length, used):
        key = w, spelled[w][t : t + k]
        got[key] = got.get(key, 0) + u
    assert got == pytest.approx(want)


def _starts(lattice):
    return np.repeat(np.arange(len(lattice.cuts) - 1), np.diff(lattice.cuts))


def test_long_runs_are_scored_in_stretches():
    data, offsets = text_bytes(pa.array(["ab", "x" * 95]))
    spelled, cuts, word = languages.stretches(data, offsets[:-1], offsets[1:])
    parts = [bytes(spelled[a:b]).decode() for a, b in zip(cuts, cuts[1:])]
    assert parts == [" ab", " " + "x" * 40, "x" * 40, "x" * 15] and word.tolist() == [0, 1, 1, 1]


def test_held_out_texts_get_their_language(spark):
    labels = [*SYLLABLES] * 60
    texts = [words(label, 5 + i, i) for i, label in enumerate(labels)]
    known = spark.createDataFrame(list(zip(texts, labels)) + [("ignored", None), (None, "aa"), ("", "bb")], "text string, language string")
    model = languages.trained(known, VOCABULARY)
    assert model.languages == sorted(SYLLABLES)
    assert model.probability.sum(axis=0) == pytest.approx(1)
    unseen = [words(label, 12, 1000 + i) for i, label in enumerate(labels)]
    odd = [None, "", " 12 - 3!", "ka" * 100_000, words("cc", 30_000, 7)]
    found = languages.with_language(documents(spark, unseen + odd), model).orderBy("row.doc_id").collect()
    right = [r.lang_pred == label for r, label in zip(found, labels)]
    assert sum(right) >= 0.98 * len(labels)
    assert [(r.lang_pred, r.score) for r in found[-5:-2]] == [("und", 0.0)] * 3
    assert found[-1].lang_pred == "cc" and all(0 <= r.score <= 1 for r in found)


def test_without_labelled_text_all_is_undetermined(spark):
    docs = documents(spark, ["some text", None])
    model = languages.trained(docs.select("text", F.lit(None).cast("string").alias("language")), VOCABULARY)
    assert [tuple(r)[1:] for r in languages.with_language(docs, model).collect()] == [("und", 0.0)] * 2
    assert languages.with_language(docs.limit(0), model).count() == 0


def test_only_beginnings_of_pieces_are_looked_up_further(pieces, monkeypatch):
    looked_up, find = [], languages.Pieces.find
    monkeypatch.setattr(languages.Pieces, "find", lambda self, hashes: looked_up.append(len(hashes)) or find(self, hashes))
    data, offsets = text_bytes(pa.array([" qzxjqzxjqzxjqzxj"] * 10))
    lattice = languages.Lattice.of(data, offsets, pieces)
    assert looked_up[0] == len(data) and sum(looked_up) < 4 * len(data)
    assert (np.bincount(lattice.word) >= 17).all()
