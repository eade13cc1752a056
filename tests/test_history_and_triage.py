"""Name history, weekly drift, triage and held-out scores."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from namesieve.operators import corrections, drift
from namesieve.plans import runs, triage_job


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("run, sql", [
    (runs.person_name_history, corrections.PERSON_NAME_HISTORY_SQL),
    (runs.source_quality_drift, drift.SOURCE_QUALITY_DRIFT_SQL),
    (runs.entry_triage, triage_job.ENTRY_TRIAGE_SQL),
])
def test_matches_sql(spark, request, tables, run, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(run(spark, folder).toPandas(), duck(folder).execute(sql).df())


def test_open_periods_are_the_corrected_persons(spark, sf001):
    current = runs.person_name_history(spark, sf001).where("valid_to IS NULL").drop("valid_to")
    merged = runs.person_corrections_merge(spark, sf001).withColumnRenamed("updated_at", "valid_from")
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_worklist_has_every_entry_to_review(spark, sf001):
    entries, reviews = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("name_entries", "name_reviews"))
    paths = triage_job.TriagePaths.under(os.path.join(tempfile.mkdtemp(prefix="namesieve-triage-"), "out"))
    triaged = triage_job.run_triage(entries, reviews, paths)
    listed = spark.read.parquet(paths.worklist)
    assert listed.agg(F.sum("entries")).first()[0] == triaged.where("status = 'review'").count()
    assert listed.groupBy("name_trimmed").count().where("count > 1").isEmpty()


def test_held_out_scores_beat_the_base_rate(spark, sf001):
    found = runs.holdout_invalid_name_scores(spark, sf001)
    scores = runs.anomaly_scores(spark, sf001).select("entry_id", "anomaly_score").distinct()
    table = found.join(scores, "entry_id").toPandas()
    assert len(table) == found.count() >= 100
    invalid = table.is_invalid.astype(bool)

    def area(score):
        ranks = score.rank()[invalid].sum()
        return (ranks - invalid.sum() * (invalid.sum() + 1) / 2) / (invalid.sum() * (~invalid).sum())

    def loss(probability):
        return -np.log(np.where(invalid, probability, 1 - probability)).mean()

    learned = spark.read.parquet(f"{sf001}/name_reviews.parquet").where("reviewed_at < timestamp'2026-05-01 00:00:00 UTC'")
    base = learned.agg(F.avg(F.col("is_invalid").cast("double"))).first()[0]
    assert area(table.invalid_probability) >= area(table.anomaly_score) - 0.01
    assert loss(table.invalid_probability) < loss(base)
