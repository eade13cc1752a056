"""Repaired names and names with look-alike letters."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from namesieve.operators import lookalikes, repair
from namesieve.plans import repair_job, runs
from namesieve.sources.tables import rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("run, sql", [
    (runs.name_repair_job, repair.NAME_REPAIR_JOB_SQL),
    (runs.lookalike_names, lookalikes.LOOKALIKE_NAMES_SQL),
])
def test_matches_sql(spark, request, tables, run, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(run(spark, folder).toPandas(), duck(folder).execute(sql).df())


REPAIRS = {
    "  Ann 　 Lee ": ("Ann Lee", None),
    "René ​Ka​y": ("René Kay", None),
    "DR. prof.Mrs.  Ada Byron": ("Ada Byron", "dr. prof. mrs."),
    "Dr Ada": ("Dr Ada", None),
    "Dr.": (None, "dr."),
    "mr. N/A": (None, "mr."),
    "xXx": (None, None),
    "​": (None, None),
    "Ann Jr.": ("Ann Jr.", None),
    None: (None, None),
}


def test_names_are_repaired_once_and_for_all(spark):
    df = rows(spark, [(n,) for n in REPAIRS], "name string")
    got = repair.repaired_names(df)
    assert {r.name: (r.clean_name, r.titles) for r in got.collect()} == REPAIRS
    again = repair.repaired_names(got.select("clean_name"), "clean_name").where("clean_name is not null")
    assert sorted(r.clean_name for r in again.collect()) == sorted(c for c, _ in REPAIRS.values() if c)


def test_clean_names_of_the_table_stay_as_they_are(spark, sf001):
    clean = runs.name_repair_job(spark, sf001).select("clean_name").where("clean_name is not null").distinct()
    again = repair.repaired_names(clean.selectExpr("clean_name as name"))
    assert again.where("titles is not null or not name <=> clean_name or clean_name = ''").isEmpty()


def test_a_rerun_replaces_both_tables(spark, tmp_path):
    paths = repair_job.RepairPaths.under(str(tmp_path))
    for names in (["Ann", "?"], ["Bo", None, "test"]):
        entries = rows(spark, list(enumerate(names)) * 2, "entry_id long, name string")
        assert repair_job.run_repair(entries, paths).count() == len(names)
    assert {r.entry_id for r in spark.read.parquet(paths.unusable).collect()} == {1, 2}


def test_only_disguised_words_are_spelled_out(spark):
    names = ["Аnn Lee", "Ann Lee", " Ann Lee ", "Анна Lee", "Bοb", "Bжb Аnn", "Ann А", "Leéс"]
    df = rows(spark, list(enumerate(names)), "entry_id long, name string")
    got = {r.entry_id: (r.latin_name, r.plain_entries) for r in lookalikes.lookalike_names(df).collect()}
    assert got == {0: ("Ann Lee", 2), 4: ("Bob", 0), 5: ("Bжb Ann", 0), 7: ("Leéc", 0)}
