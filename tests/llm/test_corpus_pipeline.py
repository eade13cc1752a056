from __future__ import annotations

import random

import corpus_pipeline
from corpus import prose

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_keeps_one_of_each_text_and_packs_it(spark, tmp_path):
    texts = [prose(i, 40 + i % 50) for i in range(120)]
    near = texts[49].split()
    near[20] = "changed"
    texts += [None, "", texts[0], texts[1].replace(" ", "\t"), " ".join(near), prose(900, 6000)]
    rows = [(i, t, None if i % 9 == 0 else "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 120, 2)] + [(1, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    everything = set(range(len(texts)))
    assert left["quality"] == everything
    assert everything - left["exact dedup"] == {121, 122, 123}
    assert left["exact dedup"] - left["near dedup"] == {124}
    assert left["source mixing"] <= left["near dedup"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0


def test_unreadable_text_outside_ascii_goes(spark, tmp_path):
    """Invented Greek sentences; the last two documents have their letters in reverse."""
    words = "καλημέρα κόσμε πόλη θάλασσα βουνό δρόμος".split()
    texts = [" ".join(random.Random(i).choices(words, k=60)) for i in range(60)]
    texts += [t[::-1] for t in texts[:2]]
    docs = spark.createDataFrame([(i, t, "el", "a", len(t)) for i, t in enumerate(texts)], COLUMNS)
    spark.range(50).selectExpr("id doc_id", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_unreadable(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(60)]
