"""Streaming jobs: results equal the batch answer across batches and restarts.

The entry table is split into four files in load order and fed to each job
in two runs from one checkpoint, one file per micro-batch, as if the job had
been stopped half way. Copies of entries from the first half are added to
the second half, so dropping redelivered copies is tested across batches.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from namesieve.sources.sinks import SCORED_ENTRY_SCHEMA, read_back
from namesieve.sources.tables import NAME_ENTRIES_SCHEMA, read_table, rows
from namesieve.streaming import jobs as streams


@pytest.fixture(scope="module")
def chunks(spark, sf001):
    entries = read_table(spark, sf001, "name_entries")
    ordered = entries.withColumn("q", F.ntile(4).over(Window.orderBy("loaded_at", "entry_id")))
    parts = [ordered.where(F.col("q") == i).drop("q") for i in range(1, 5)]
    parts[2] = parts[2].unionByName(parts[0].orderBy("entry_id").limit(50))
    return parts


def feed(spark, chunks, run, label):
    folder = tempfile.mkdtemp(prefix=f"namesieve-{label}-")
    source, sink, checkpoint = (os.path.join(folder, x) for x in ("input", "sink", "checkpoint"))
    for half in (chunks[:2], chunks[2:]):
        for part in half:
            part.coalesce(1).write.mode("append").parquet(source)
        query = run(streams.entries_stream(spark, source, max_files_per_trigger=1), sink, checkpoint)
        streams.run_until_done(query)
    return folder, source, sink, checkpoint


def test_incremental_scoring_once_per_entry(spark, sf001, chunks):
    _, _, sink, _ = feed(spark, chunks, streams.incremental_scoring, "scoring")
    got = read_back(spark, sink, SCORED_ENTRY_SCHEMA).toPandas()
    want = duck(sf001).execute(streams.INCREMENTAL_NAME_SCORING_SQL).df()
    assert_same_rows(got, want)


def test_alerts_once_per_high_entry(spark, sf001, chunks):
    _, _, sink, _ = feed(spark, chunks, streams.high_priority_alerts, "alerts")
    got = spark.read.parquet(sink).select(*streams.ALERT_COLUMNS).toPandas()
    want = duck(sf001).execute(streams.STREAMING_HIGH_PRIORITY_ALERTS_SQL).df()
    assert_same_rows(got, want)


def test_category_counts_over_restarts(spark, sf001, chunks):
    _, _, sink, _ = feed(spark, chunks, streams.category_counts, "counts")
    got = streams.read_category_counts(spark, sink).toPandas()
    want = duck(sf001).execute(streams.STREAMING_CATEGORY_COUNTS_SQL).df()
    assert_same_rows(got, want)


def test_windows_do_not_depend_on_batches(spark, sf001, chunks):
    _, _, sink, _ = feed(spark, chunks, streams.prevalence_windows, "windows")
    want = duck(sf001).execute(streams.STREAMING_PREVALENCE_WINDOWS_SQL).df()
    written = set(streams.read_windows(spark, sink).collect())
    assert 0 < len(written) < len(want)
    for _ in range(2):
        streams.close_windows(spark, sink)
        assert_same_rows(streams.read_windows(spark, sink).toPandas(), want)
    assert written < set(streams.read_windows(spark, sink).collect())


def test_entries_out_of_load_order_are_all_scored(spark, odd):
    entries = spark.read.parquet(os.path.join(odd, "name_entries.parquet"))
    parts = [entries.where(F.pmod(F.hash("entry_id", "source_id"), F.lit(3)) == i) for i in range(3)]
    parts.append(parts[0].limit(500))
    _, _, sink, _ = feed(spark, parts, streams.incremental_scoring, "unordered")
    got = read_back(spark, sink, SCORED_ENTRY_SCHEMA).toPandas()
    assert_same_rows(got, duck(odd).execute(streams.INCREMENTAL_NAME_SCORING_SQL).df())


def test_an_entry_dated_ahead_closes_no_window(spark):
    # Made-up entries for the test: the first is dated a day after it was loaded.
    start = dt.datetime(2026, 3, 1, 12)
    hours = [dt.timedelta(hours=h) for h in range(4)]
    data = [(9, 1, "Ann", None, start + dt.timedelta(days=1), start)]
    data += [(i, 1, "Ben", None, start + h, start + h) for i, h in enumerate(hours)]
    found = []
    for size in (1, len(data)):
        chunks = [rows(spark, data[i : i + size], NAME_ENTRIES_SCHEMA) for i in range(0, len(data), size)]
        _, _, sink, _ = feed(spark, chunks, streams.prevalence_windows, "ahead")
        streams.close_windows(spark, sink)
        found.append(sorted(map(tuple, streams.read_windows(spark, sink).collect())))
    assert found[0] == found[1] and len(found[0]) == 5
