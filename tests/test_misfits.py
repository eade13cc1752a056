"""Placeholders and names in scripts their locale doesn't use."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from namesieve.operators import misfits
from namesieve.plans import runs
from namesieve.sources.tables import rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("run, sql", [
    (runs.placeholder_values, misfits.PLACEHOLDER_VALUES_SQL),
    (runs.locale_script_mismatch, misfits.LOCALE_SCRIPT_MISMATCH_SQL),
])
def test_matches_sql(spark, request, tables, run, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(run(spark, folder).toPandas(), duck(folder).execute(sql).df())


def test_placeholders_match_whole_values(spark):
    names = ["N/A", " n/a\t", "xxx", "XxX", "xx", "😀😀😀", "Test User", "null", None, " ", "?"]
    df = rows(spark, [(None, n) for n in names], "source_id int, name string")
    got = {r.placeholder: r.row_count for r in misfits.placeholder_values(df).collect()}
    assert got == {"n/a": 2, "xxx": 2, "😀😀😀": 1, "null": 1, "?": 1}


def test_scripts_are_judged_by_language(spark):
    data = [("de-DE", "Иван"), ("RU_ru", "Иван"), ("ru", "王Иван"), ("fr", "王Иван"), (None, "王"), (" ", "王"), ("zh", "Ann")]
    df = rows(spark, [(i, 1, *d) for i, d in enumerate(data)], "entry_id long, source_id int, locale string, name string")
    got = {r.entry_id: r.unexpected_scripts for r in misfits.locale_script_mismatch(df).collect()}
    assert got == {0: "cyrillic", 2: "chinese", 3: "chinese,cyrillic"}
