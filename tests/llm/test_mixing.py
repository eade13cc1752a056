from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from corpus import documents, prose
from namesieve.llm import mixing


def shared_out(sizes: dict, weights=(1, 2, 3), most=3.0) -> dict:
    """Targets by resharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in stopped)
        open_weight = sum(weight[s] for s in order if s not in stopped)
        target = {s: most * sizes[s] if s in stopped else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in stopped and target[s] > most * sizes[s]}
        if not above:
            return target
        stopped |= above


@pytest.mark.parametrize(
    "sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 500, None: 2, "é": 30}, {"a": 0, "b": 7}, {"a": 5}]
)
def test_targets_match_repeated_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(shared_out(sizes))


def test_mix_comes_near_its_targets_and_repeats(spark):
    texts = [None, "", " \t\n", "one\x0btwo", *(prose(i, 5 + i % 90) for i in range(1500))]
    sources = [None, "a", "b", None, *("hot" if i % 3 else f"s{i % 5}" for i in range(1500))]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs).select("row.*", "size", "source_size", "target", "copies").toPandas()
    assert len(rows) == len(texts)
    assert rows["size"].tolist() == [len((texts[i] or "").split()) for i in rows.doc_id]
    assert rows.copies.between(0, 3).all()
    rows["taken"] = rows["size"] * rows.copies
    for _, of in rows.groupby("source", dropna=False):
        assert (of.source_size == of["size"].sum()).all()
        assert abs(of.taken.sum() - of.target.iloc[0]) <= 3 * of["size"].max()
    again = mixing.mix_sources(docs.repartition(5)).select("row.doc_id", "copies").toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(rows.doc_id, rows.copies))


def test_copies_match_one_running_sum_for_any_number_of_partitions(spark):
    docs = documents(spark, [prose(i, 1 + i * i % 70) for i in range(400)], [f"s{i % 4}" for i in range(400)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            draws = [F.xxhash64("row.doc_id").alias("hash"), F.xxhash64(F.concat(F.lit("="), "row.source"), F.lit(0)).alias("offset")]
            rows = mixing.mix_sources(docs).select("row.doc_id", "row.source", *draws, "size", "source_size", "target", "copies")
            found.append(sorted(rows.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]
    for source in {r.source for r in found[0]}:
        own = sorted((math.floor(8 * math.log2(r.size + 1)), (r.hash % 2**64) >> 1, r) for r in found[0] if r.source == source)
        place = (own[0][2].offset % 2**20) / 2**20
        for _, _, r in own:
            reached = place + r.target / r.source_size
            assert r.copies == math.floor(reached + 1e-9) - math.floor(place + 1e-9)
            place = reached


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark, [prose(i, 20) for i in range(60)])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).select("row.doc_id", "copies").collect()}
    counts = {r["doc_id"]: r["n"] for r in mixed.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {d: c for d, c in copies.items() if c}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_mixing_runs_no_python(spark):
    plan = mixing.mix_sources(documents(spark, ["a b", "c"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
