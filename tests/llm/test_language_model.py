from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa

from corpus import documents, prose
from namesieve.llm import language_model as L


def test_codes_follow_each_text_alone():
    data, first, last, lengths, repeats = L.ngram_spans(pa.array(["ab é", None, "", "A1", "ж ж"]))
    assert lengths.tolist() == [4, 0, 0, 2, 3]
    grams = [bytes(data[a:b]).decode() for a, b in zip(first, last)]
    assert grams == ["    a", "   ab", "  ab ", " ab é", "    A", "   A1", "    ж", "   ж ", "  ж ж"]
    assert repeats.tolist() == [False] * 8 + [True]


def test_counts_cover_every_letter(spark):
    docs = documents(spark, [prose(i, 300) for i in range(40)] + [None, ""])
    counted = L.ngram_counts(docs).agg({"n": "sum"}).collect()[0][0]
    assert counted == docs.selectExpr("sum(length(text))").collect()[0][0]


def plain_probability(counts, gram, letters):
    """Kneser-Ney as the formulas read, for one n-gram."""
    order = len(gram)
    if not order:
        return 1 / letters
    tables = [counts]
    while len(next(iter(tables[-1]))) > order:
        lower = {}
        for longer in tables[-1]:
            lower[longer[1:]] = lower.get(longer[1:], 0) + 1
        tables.append(lower)
    table = tables[-1]
    some = [sum(c == k for c in table.values()) for k in range(1, 5)]
    share = some[0] / (some[0] + 2 * some[1]) if some[0] else 0.5
    discount = [0] + [
        min(max(k - (k + 1) * share * some[k] / some[k - 1], 0.1), k) if some[k - 1] else 0.5 for k in (1, 2, 3)
    ]
    after = {g: c for g, c in table.items() if g[:-1] == gram[:-1]}
    lower = plain_probability(counts, gram[1:], letters)
    if not after:
        return lower
    taken = sum(min(discount[min(c, 3)], c) for c in after.values())
    own = table.get(gram, 0)
    return (own - min(discount[min(own, 3)], own) + taken * lower) / sum(after.values())


def test_model_matches_the_formulas_and_sums_to_one(spark):
    draw = random.Random(5)
    counts = Counter("".join(draw.choices("aбc ", k=L.ORDER)) for _ in range(300))
    table = spark.createDataFrame(list(counts.items()), "gram string, n bigint")
    assert L.alphabet(table) == 5
    grams = ["".join(g) for g in product("aбc ?", repeat=L.ORDER)]  # "?" is unknown
    found = L.kneser_ney(spark.createDataFrame([(g,) for g in grams], "gram string"), table, 5).collect()
    model = {r.gram: r.p for r in found}
    assert len(found) == len(grams)
    sums = Counter()
    for gram, p in model.items():
        sums[gram[:-1]] += p
    assert np.allclose(list(sums.values()), 1)
    for gram in grams[::7]:
        assert np.isclose(model[gram], plain_probability(counts, gram, 5)), gram


def test_bundles_hold_every_row_in_less_room(spark):
    texts = [prose(i, 300) for i in range(200)] + [None, "", "é"]
    placed = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 3 block").coalesce(2)
    found = L.bundles(placed).collect()
    rows = [(b.block, r) for b in found for part in L.unbundled(pa.array([b.rows])) for r in part.to_pylist()]
    assert all(block == r["doc_id"] % 3 for block, r in rows)
    assert {r["doc_id"]: r["text"] for _, r in rows} == dict(enumerate(texts)) and len(rows) == len(texts)
    assert sum(len(b.rows) for b in found) < 0.6 * sum(len(t or "") for t in texts)


def test_letters_outside_ascii_are_told_apart(spark):
    """Invented words in Cyrillic letters, and the same letters in an order that no trusted text has."""
    words = "привет мир добрый день город река".split()
    texts = [" ".join(random.Random(i).choices(words, k=60)) for i in range(80)]
    docs = documents(spark, texts + [t[::-1] for t in texts[:5]]).selectExpr("*", "'ru' lang")
    labels = spark.range(60).selectExpr("id doc_id", "1 quality")
    kept = L.readable(docs, labels)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(80)]


def test_unlike_documents_go_and_the_rest_keeps_its_columns(spark):
    good = [prose(i, 40 + i) for i in range(120)]
    odd = ["", None, "w1", "$$ ## %% " * 30, "W1 " * 80, prose(7, 90).upper() + "!!"]
    docs = documents(spark, good + odd).selectExpr("*", "if(doc_id % 3 = 0, null, 'en') lang", "0 perplexity", "1 limit")
    labels = spark.createDataFrame([(i, i % 10 != 0) for i in range(100)], "doc_id int, good boolean")
    labels = labels.selectExpr("doc_id", "int(good) quality")
    kept = L.readable(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(123)]
    assert L.readable(docs, labels.limit(0)).count() == len(good + odd)
    assert L.readable(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark, sf001):
    """Documents labelled good and bad, told apart by a model of every other good document."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = L.scored(docs, labels.where("doc_id % 2 = 0"), columns=("doc_id",)).select("row.doc_id", "kept")
    right = found.join(labels.where("doc_id % 2 = 1"), "doc_id").selectExpr("avg(int(kept = (quality = 1)))")
    assert right.collect()[0][0] > 0.97
