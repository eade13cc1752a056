"""Writers, loads and merges: round trips, replacement and idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namesieve.operators import corrections, features, scoring
from namesieve.plans.load_job import LoadPaths, run_validated_load
from namesieve.sources import sinks
from namesieve.sources.tables import (
    NAME_ENTRIES_SCHEMA,
    SchemaMismatch,
    check_every_file,
    read_catalog_table,
    read_parquet,
    rows,
)

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def entry_rows(spark, data):
    """Entries (id, source, name, entered, loaded) built for the test."""
    return rows(spark, [(i, s, n, "en-US", e, l) for i, s, n, e, l in data], NAME_ENTRIES_SCHEMA)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="namesieve-sink-")


def names_and_types(df):
    return [(f.name, f.dataType) for f in df.schema.fields]


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feature_export_round_trip_and_replace(spark, folder):
    df = entry_rows(spark, [(1, 1, "Ann Lee", T0, T0), (1, 1, "Ann Lee", T0, T0), (2, None, None, T0, T0)])
    path = os.path.join(folder, "features")
    first = sorted_rows(sinks.export_name_features(df, path))
    second = sinks.export_name_features(df, path)
    assert second.count() == 3
    assert names_and_types(second) == names_and_types(features.name_features(df))
    assert first == sorted_rows(features.name_features(df)) == sorted_rows(second)
    null_row = second.where("entry_id = 2").first()
    assert null_row.has_accents is False


def test_high_priority_partitioned_export_keeps_null_source(spark, folder):
    df = entry_rows(spark, [(1, 1, "", T0, T0), (2, None, None, T0, T0), (3, 2, "Ann", T0, T0), (4, 900, "@", T0, T0)])
    high = scoring.high_priority_names(df)
    path = os.path.join(folder, "by_source")
    sinks.export_partitioned(high, path, "source_id")
    back = sinks.export_partitioned(high, path, "source_id")
    assert names_and_types(back) == names_and_types(high)
    assert sorted(r.entry_id for r in back.collect()) == [1, 2, 4]
    assert back.where("source_id IS NULL").count() == 1
    folders = sorted(f for f in os.listdir(path) if f.startswith("source_id="))
    assert folders == ["source_id=1", "source_id=900", "source_id=__HIVE_DEFAULT_PARTITION__"]


def test_daily_partitions_replace_only_their_day(spark, folder):
    day1, day2 = T0, T0 + dt.timedelta(days=1)
    df = entry_rows(spark, [(1, 1, "a", day1, day1), (1, 1, "a", day1, day1), (2, 1, "b", day2, day2)])
    path = os.path.join(folder, "daily")
    sinks.score_load_days(df, path)
    before = sorted_rows(sinks.read_back(spark, path, sinks.SCORED_DAY_SCHEMA))
    changed = entry_rows(spark, [(2, 1, "b@", day2, day2)])
    sinks.score_load_days(changed, path, ["2026-03-02"])
    sinks.score_load_days(changed, path, ["2026-03-02"])
    after = sinks.read_back(spark, path, sinks.SCORED_DAY_SCHEMA)
    got = {r.entry_id: (str(r.load_date), r.name, r.anomaly_score) for r in after.collect()}
    assert got == {1: ("2026-03-01", "a", 3), 2: ("2026-03-02", "b@", 4)}
    assert len(before) == 2


def test_rerun_of_a_day_without_rows_empties_it(spark, folder):
    day = entry_rows(spark, [(1, 1, "a", T0, T0), (2, 1, "b", T0, T0 + dt.timedelta(days=1))])
    path = os.path.join(folder, "emptied")
    sinks.score_load_days(day, path)
    sinks.score_load_days(day.where("entry_id = 2"), path, ["2026-03-01"])
    assert [r.entry_id for r in sinks.read_back(spark, path, sinks.SCORED_DAY_SCHEMA).collect()] == [2]


def test_a_load_day_is_read_by_its_range(spark, sf0001):
    entries = spark.read.parquet(os.path.join(sf0001, "name_entries.parquet"))
    plan = sinks.loaded_on(entries, "2026-03-01")._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(loaded_at" in pushed and "LessThan(loaded_at" in pushed


def test_upsert_keeps_the_latest_merge_and_is_idempotent(spark, folder):
    target = os.path.join(folder, "scored")
    first = entry_rows(spark, [(i, 1, f"name{i}", T0, T0) for i in range(20)] + [(3, 1, "name3", T0, T0)])
    second = entry_rows(spark, [(3, 2, "", T0, T0), (50, 2, "new", T0, T0)])
    for batch, merge in ((first, 1), (second, 2)):
        sinks.upsert_scored_entries(spark, batch, target, merge)
    once = sorted_rows(sinks.read_scored_entries(spark, target))
    for batch, merge in ((second, 2), (first, 1)):
        sinks.upsert_scored_entries(spark, batch, target, merge)
    assert sorted_rows(sinks.read_scored_entries(spark, target)) == once
    got = {r[0]: r for r in once}
    assert len(got) == len(once) == 21
    assert got[3][2] == "" and got[3][5] == 13 and got[50][2] == "new"


def test_only_a_missing_folder_reads_as_an_empty_table(spark, folder):
    schema = sinks.SCORED_DAY_SCHEMA
    assert sinks.read_back(spark, os.path.join(folder, "none"), schema).count() == 0
    wrong = T.StructType([T.StructField("a", T.LongType()), T.StructField("a", T.LongType())])
    with pytest.raises(AnalysisException):
        sinks.read_back(spark, folder, wrong)


def test_validated_load_rejects_a_changed_schema(spark, folder):
    bad = os.path.join(folder, "bad_entries")
    rows(spark, [(1, "1", "a")], "entry_id long, source_id string, name string").write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_parquet(spark, bad, NAME_ENTRIES_SCHEMA)


def test_every_file_must_have_the_declared_schema(spark, folder):
    path = os.path.join(folder, "mixed entries")
    full = entry_rows(spark, [(1, 1, "a", T0, T0)])
    full.coalesce(1).write.parquet(path)
    check_every_file(spark, path, NAME_ENTRIES_SCHEMA)
    good = set(os.listdir(path))
    full.drop("source_id").coalesce(1).write.mode("append").parquet(path)
    (bad,) = [f for f in set(os.listdir(path)) - good if f.endswith(".parquet") and not f.startswith(".")]
    with pytest.raises(SchemaMismatch, match=bad):
        check_every_file(spark, path, NAME_ENTRIES_SCHEMA)


def test_validated_load_reasons(spark, folder):
    later = T0 + dt.timedelta(hours=1)
    data = [(1, 1, "a", T0, later), (1, 1, "a", T0, later), (2, None, "b", later, T0), (3, 999, "c", later, T0),
            (4, 2, "d", later, T0), (5, 2, None, T0, T0)]
    entries_path = os.path.join(folder, "entries")
    sources_path = os.path.join(folder, "sources")
    entry_rows(spark, data).write.parquet(entries_path)
    rows(spark, [(1, "s1", "crm", None, T0, True), (2, "s2", "crm", "emea", T0, False)],
         "source_id int, source_code string, system string, region string, created_at timestamp, is_active boolean"
         ).write.parquet(sources_path)
    clean, quarantine = run_validated_load(spark, entries_path, sources_path, LoadPaths.under(folder + "/out"))
    assert sorted(r.entry_id for r in clean.collect()) == [1, 5]
    got = {r.entry_id: r.reason for r in quarantine.collect()}
    assert got == {2: "missing_source", 3: "unknown_source", 4: "time_order"}


def test_catalog_lookup_fails_loudly(spark):
    entry_rows(spark, [(1, 1, "a", T0, T0)]).createOrReplaceTempView("catalog_names_for_test")
    assert read_catalog_table(spark, "catalog_names_for_test", ["name"]).count() == 1
    with pytest.raises(ValueError):
        read_catalog_table(spark, "catalog_names_for_test", ["full_name"])
    with pytest.raises(AnalysisException):
        read_catalog_table(spark, "no_such_table_anywhere", ["name"])


PERSON_SCHEMA = "record_id long, source_id int, first_name string, middle_name string, last_name string, age long, updated_at timestamp"
CHANGE_SCHEMA = "change_id long, record_id long, op string, first_name string, middle_name string, last_name string, age long, changed_at timestamp"


def test_corrections_precedence_and_rerun(spark):
    t = T0
    persons = rows(spark, [
        (1, 7, "Ann", None, "Lee", 30, t),
        (2, 7, "Bob", None, "Kim", 40, t),
        (3, 8, "Cy", None, "Ng", 50, t),
        (4, 8, "Di", None, "Ho", 60, t + dt.timedelta(days=2)),
    ], PERSON_SCHEMA)
    changes = rows(spark, [
        (10, 1, "U", "Anne", None, "Lee", 31, t),                       # equal time: change beats row
        (11, 2, "U", "Rob", None, "Kim", 41, t + dt.timedelta(hours=1)),
        (5, 2, "U", "Bobby", None, "Kim", 42, t + dt.timedelta(hours=1)),  # same time, smaller id loses
        (12, 3, "D", None, None, None, None, t + dt.timedelta(hours=2)),
        (13, 4, "U", "Old", None, "Ho", 1, t),                          # older than the row: ignored
        (14, 9, "I", "New", None, "One", 20, t),                        # new record
        (15, 1, None, "Ghost", None, "X", 1, t + dt.timedelta(days=9)),  # unknown op: set aside
    ], CHANGE_SCHEMA)
    merged = corrections.apply_corrections(persons, changes)
    got = {r.record_id: (r.source_id, r.first_name, r.age) for r in merged.collect()}
    assert got == {1: (7, "Anne", 31), 2: (7, "Rob", 41), 4: (8, "Di", 60), 9: (None, "New", 20)}
    again = corrections.apply_corrections(merged, changes)
    assert sorted_rows(again) == sorted_rows(merged)
    assert [r.change_id for r in corrections.rejected_changes(changes).collect()] == [15]


def test_anomaly_job_writes_every_listing(spark, folder):
    from namesieve.operators import examples, lengths
    from namesieve.plans.anomaly_job import AnomalyJobPaths, run_anomaly_job

    names = ["Ann Lee", "", None, "王芳", "x", "@", "J..D", "Noor D'Arcy-Ek", "a" * 60, "Dr. Who", "Ann Lee"]
    df = entry_rows(spark, [(i, 1, n, T0, T0) for i, n in enumerate(names)])
    paths = AnomalyJobPaths.under(os.path.join(folder, "anomaly"))
    report = {(r.section, r.metric): (r.value, r.pct) for r in run_anomaly_job(df, paths).collect()}
    assert len(report) == 21
    assert report[("totals", "total_records")] == (11.0, None)
    assert report[("categories", "HIGH")][0] == 3.0
    assert report[("quality", "null_count")] == (1.0, pytest.approx(100 / 11))
    assert report[("lengths", "max_length")] == (60.0, None)

    def back(path):
        return sorted_rows(spark.read.parquet(path))

    assert back(paths.features) == sorted_rows(features.name_features(df))
    assert back(paths.high_priority) == sorted_rows(scoring.high_priority_names(df))
    assert back(paths.examples) == sorted_rows(examples.flag_examples(df))
    assert back(paths.top_anomalies) == sorted_rows(scoring.top_anomalies(df, 10))
    assert back(paths.short_names) == sorted_rows(lengths.short_names(df).orderBy("name", "entry_id").limit(5))
    assert back(paths.long_names) == sorted_rows(lengths.long_names(df))


def test_parts_job_writes_every_output(spark, folder):
    from namesieve.operators import parts
    from namesieve.plans.parts_job import PartsJobPaths, run_parts_job

    people = rows(spark, [(i, 1, f, m, l, 30, T0) for i, (f, m, l) in enumerate([
        ("Ann", "K.", "Lee"), ("Bo", None, "Kim"), ("Cy Ro", "Jo", "Ng"), ("Dee", "", "Ho"),
        ("Annabellamaria", None, "Vanderbergenstein"), ("Ed", "R", None)])], PERSON_SCHEMA)
    paths = PartsJobPaths.under(os.path.join(folder, "parts"))
    metrics = {r.metric: r.value for r in run_parts_job(people, paths).collect()}
    assert metrics["records"] == 6 and metrics["space_records"] == 1
    assert (metrics["middle_initial"], metrics["full_middle_name"], metrics["missing_middle_name"]) == (1, 3, 2)
    assert metrics["outlier_pairs"] == spark.read.parquet(paths.length_outliers).count()
    assert sorted_rows(spark.read.parquet(paths.first_length_histogram)) == sorted_rows(
        parts.first_length_histogram(people))
    assert spark.read.parquet(paths.first_length_density).count() == 200
    assert sorted_rows(spark.read.parquet(paths.names_with_spaces)) == sorted_rows(parts.names_with_spaces(people))
