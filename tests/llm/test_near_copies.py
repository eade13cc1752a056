from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from corpus import documents, prose
from namesieve.llm import near_copies


def shingle_set(text, words=5):
    split = (text or "").encode().split()
    return {tuple(split[i : i + words]) for i in range(max(1, len(split) - words + 1))} if split else set()


def classes(texts, similarity=0.8):
    """Class of every text by comparing all pairs."""
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and len(x & sets[j]) >= similarity * len(x | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if k == high else k for k in label]
    return dict(enumerate(label))


def changed(text, words, seed):
    """The text with single words replaced, as a near copy for the test."""
    split, draw = text.split(), random.Random(seed)
    for at in draw.sample(range(len(split)), words):
        split[at] = f"new{draw.random()}"
    return " ".join(split)


def test_word_hashes_do_not_depend_on_the_place():
    texts = pa.array([" a b\tc", None, "", "a", "bc a", "é a\n"])
    hashes, counts = near_copies.word_hashes(texts)
    words = "a b c a bc a é a".split()
    assert counts.tolist() == [3, 0, 0, 1, 2, 2]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert np.array_equal(near_copies.word_hashes(texts.slice(3, 2))[0], hashes[3:6])


@pytest.mark.parametrize("weights", [(1, 1), (3, 1)])
def test_registers_estimate_weighted_similarity(weights):
    rng = np.random.default_rng(1)
    shingle = rng.integers(0, 2**63, 60).astype(np.uint64)
    weight = np.where(np.arange(60) < 20, *weights).astype(float)
    one, other = np.arange(60) < 50, np.arange(60) >= 10
    document = np.repeat([0, 1], [one.sum(), other.sum()])
    tags = near_copies.signatures(
        document, np.append(shingle[one], shingle[other]), np.append(weight[one], weight[other]), 2, 8192
    )
    share = lambda own: np.where(own, weight, 0)
    x, y = share(one), share(other)
    want = sum(
        1 / sum(max(x[k] / x[i], y[k] / y[i]) for k in range(60)) for i in range(60) if x[i] and y[i]
    )
    assert (tags[0] == tags[1]).mean() == pytest.approx(want, abs=0.02)


def test_classes_match_all_pairs(spark):
    base = [prose(i, 200, 5000) for i in range(6)]
    texts = [None, "", "one", "one", "two", "a b", "b a", *base]
    texts += [changed(t, 1 + k % 6, k) for k, t in enumerate(base * 5)]
    texts += [base[0].replace(" ", "\n"), *[base[1]] * 50]
    chain = base[2]
    for k in range(5):
        texts.append(chain := changed(chain, 3, k))
    found = near_copies.near_copy_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes(texts)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


def test_near_copies_among_documents_of_shared_passages(spark):
    draw = random.Random(5)
    clauses = [prose(100 + i, 12, 5000) for i in range(40)]
    texts = [" ".join(clauses[k] for k in sorted(draw.sample(range(40), 30))) for _ in range(1000)]
    texts += [changed(t, 6, k) for k, t in enumerate(texts[-100:])]
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(documents(spark, texts)).collect()}
    assert [k for k in range(1000, 1100) if found[k] != found[k - 100]] == []


def test_repeated_passages_do_not_hide_near_copies(spark):
    texts = [prose(i, 60, 100_000) for i in range(150)]
    passages = [" ".join(t.split()[:30]) for t in texts]
    texts += [" ".join([p] * 300 + [t]) for p, t in zip(passages, texts)]
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(documents(spark, texts)).collect()}
    assert [k for k in range(150) if found[k + 150] != k] == []


def test_documents_that_stay_keep_their_columns(spark):
    text = prose(1, 100)
    docs = documents(spark, [text, changed(text, 1, 1), prose(2, 100), None])
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert near_copies.near_copy_classes(docs.limit(0)).count() == 0
