"""Change points of sources and sessions of entries."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same_rows, duck
from namesieve.operators import activity
from namesieve.plans import runs
from namesieve.sources.tables import rows

ENTRY = "entry_id long, source_id int, name string, entered_at timestamp"
START = dt.datetime(2026, 1, 1, 23, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("run, sql", [
    (runs.source_change_points, activity.SOURCE_CHANGE_POINTS_SQL),
    (runs.entry_sessions, activity.ENTRY_SESSIONS_SQL),
])
def test_matches_sql(spark, request, tables, run, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(run(spark, folder).toPandas(), duck(folder).execute(sql).df())


def test_the_day_of_a_planted_change_is_named(spark):
    """Every tenth name is missing until day 30, every third from then on."""
    data = [(i, 1, None if i % (10 if i < 3000 else 3) == 0 else "Ann", START + dt.timedelta(days=i // 100)) for i in range(6000)]
    data += [(9000 + i, 2, "Ann", START + dt.timedelta(days=i)) for i in range(9)]
    one, two = activity.source_change_points(rows(spark, data, ENTRY)).orderBy("source_id").collect()
    assert one.changed and one.change_day == (START + dt.timedelta(days=30)).date()
    assert (two.change_day, two.strength, two.changed) == (None, 0.0, False)


def test_sessions_end_after_a_long_gap_only(spark):
    minutes = [0, 0, 30, 60, 90.1, 119, 150, 181]
    data = [(i, None, n, START + dt.timedelta(minutes=m)) for i, (m, n) in enumerate(zip(minutes, ["a", "a ", None, "", "b", "c", "b", "d"]))]
    found = activity.entry_sessions(rows(spark, data * 2, ENTRY)).orderBy("session_start").collect()
    assert [(r.entries, r.high, r.distinct_names) for r in found] == [(4, 2, 1), (2, 0, 2), (1, 0, 1), (1, 0, 1)]
