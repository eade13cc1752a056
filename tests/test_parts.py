"""Name-parts profile on a small table built here."""

from __future__ import annotations

import math
from statistics import mean, stdev

import pytest

from namesieve.operators import parts
from namesieve.sources.tables import rows

# Made up for the test: missing middle names, initials with and without a period, spaces.
PEOPLE = [
    ("Oluwaseun", "K.", "Adebayo", 31),
    ("Mei", None, "Lin", 22),
    ("Jo Ann", "Beth", "Carver", 58),
    ("Pia", "T", "Lindqvist", 44),
    ("Sam", "Lee", "Okafor", 19),
    ("Tomasz", None, "van Dijk", 63),
    ("Eve", "Quinn", "Stone", 27),
    ("Bartholomew", "R.", "Fitzwilliam", 71),
    ("Kai", None, "Moss", 35),
]
SCHEMA = "record_id long, source_id int, first_name string, middle_name string, last_name string, age long"


@pytest.fixture(scope="module")
def people(spark):
    return rows(spark, [(i, 1 + i % 2, *p) for i, p in enumerate(PEOPLE)], SCHEMA)


def test_part_features(people):
    got = {r.record_id: r for r in parts.name_part_features(people).collect()}
    assert (got[1].first_length, got[1].middle_length, got[1].last_length) == (3, None, 3)
    assert got[1].has_space is None and got[1].is_middle_initial is None
    assert got[2].has_space is True and got[5].has_space is True
    assert got[3].is_middle_initial is False and got[0].is_middle_initial is True
    assert got[4].has_space is False


def test_length_stats_and_bounds(people):
    first, last = ([len(p[k]) for p in PEOPLE] for k in (0, 2))
    s = parts.part_length_stats(people).first()
    assert (s.avg_first_length, s.avg_last_length) == pytest.approx((mean(first), mean(last)))
    assert (s.stddev_first_length, s.stddev_last_length) == pytest.approx((stdev(first), stdev(last)))
    b = parts.part_outlier_bounds(people).first()
    assert b.first_bound == pytest.approx(mean(first) + 2 * stdev(first))
    assert b.last_bound == pytest.approx(mean(last) + 2 * stdev(last))
    assert parts.length_outliers(people).count() == 0


def test_equal_lengths_have_no_density(spark):
    assert parts.length_density(spark.range(6_600_357).selectExpr("15 as l"), "l").count() == 0


def test_spaces_patterns_and_histogram(people):
    assert sorted(r.record_id for r in parts.names_with_spaces(people).collect()) == [2, 5]
    got = {r.pattern: r["count"] for r in parts.middle_name_patterns(people).collect()}
    assert got == {"Middle Initial": 2, "Full Middle Name": 4, "Missing Middle Name": 3}
    hist = [(r.length, r["count"]) for r in parts.first_length_histogram(people).collect()]
    assert hist == [(3, 5), (4, 0), (5, 0), (6, 2), (7, 0), (8, 0), (9, 1), (10, 0), (11, 1)]


def test_density_matches_direct_sum(people):
    got = parts.first_length_density(people).orderBy("grid_index").collect()
    assert len(got) == 200
    lengths = [len(p[0]) for p in PEOPLE]
    n = len(lengths)
    mean = sum(lengths) / n
    s = math.sqrt(sum((x - mean) ** 2 for x in lengths) / (n - 1))
    h = s * n ** -0.2
    for r in got[::37]:
        x = 3 + r.grid_index * 8 / 199
        want = sum(math.exp(-0.5 * ((x - l) / h) ** 2) / math.sqrt(2 * math.pi) / h for l in lengths)
        assert r.x == pytest.approx(x)
        assert r.expected_count == pytest.approx(want)


def test_density_needs_spread(spark):
    same = rows(spark, [(1, 1, "Ann", None, "Lee", 1), (2, 1, "Bob", None, "Kim", 2)], SCHEMA)
    assert parts.first_length_density(same).count() == 0
    one = rows(spark, [(1, 1, "Ann", None, "Lee", 1)], SCHEMA)
    assert parts.first_length_density(one).count() == 0
    assert parts.length_outliers(one).count() == 0


def test_middle_initial_edge_cases(spark):
    df = rows(spark, [(1, 1, "a", "1.", "b", 1), (2, 1, "a", "R", "b", 1), (3, 1, "a", "J.R.", "b", 1),
                      (4, 1, "a", "", "b", 1)], SCHEMA)
    got = {r.record_id: r.is_middle_initial for r in parts.name_part_features(df).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_configurable_outliers_keep_every_record(spark):
    data = [(i, 1, "Ann", "Kay", "Lee", 1) for i in range(30)] + [
        (100, 1, "Ann", "K" * 40, "Lee", 1), (101, 1, "Ann", "K" * 40, "Lee", 1)]
    df = rows(spark, data, SCHEMA)
    got = sorted(r.record_id for r in parts.configurable_length_outliers(df, ("middle",), 2.0).collect())
    assert got == [100, 101]
    assert parts.configurable_length_outliers(df, ("first", "last"), 2.0).count() == 0


def test_profile_by_source_and_part_prevalence(people):
    by_source = {r.source_id: r for r in parts.parts_profile_by_group(people).collect()}
    assert sum(r.records for r in by_source.values()) == 9
    for r in by_source.values():
        assert r.middle_initial + r.full_middle + r.missing_middle == r.records
    prev = parts.person_part_prevalence(people).collect()
    assert len(prev) == 39
    got = {(r.part, r.metric): r["count"] for r in prev}
    assert got[("middle", "null_count")] == 3
    assert got[("middle", "with_periods")] == 2
    assert got[("first", "purely_alpha")] == 9


def test_person_part_scores(people):
    got = {(r.record_id, r.part): r.anomaly_score for r in parts.person_part_scores(people).collect()}
    assert len(got) == 27
    assert got[(1, "middle")] == 10
    assert got[(3, "middle")] == 3
    assert got[(0, "first")] == 0
