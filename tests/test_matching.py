"""Matching person records by probability, and swapped name parts, against comparisons of all pairs."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from namesieve.operators import matching
from namesieve.operators.duplicates import letters_and_digits
from namesieve.sources.tables import read_table, rows

PERSON = "record_id long, first_name string, middle_name string, last_name string, age long"
#: Invented persons with missing, differing and odd values.
PERSONS = [
    (1, "Zoë", "Q.", "Byrd", 40), (2, "zoe", "Q", "Byrd", 40), (3, "Zoe", None, "Byrd", 40), (4, "Zoe", "R", "Bird", 40),
    (5, None, "Q", "Byrd", 40), (6, "-", None, None, None), (7, "Ann", "X", "Lee", 30), (8, "Ann", "X", "Lee", None),
    (9, "Ann", "Y", "Lee", 31), (10, "Lee", "Y", "Ann", 31), *((i, f"f{i % 7}", "m", f"l{i % 5}", i % 3) for i in range(20, 90)),
]


def fields(r):
    names = [letters_and_digits(x) for x in (r[1], r[3], r[2])]
    return names[0] or None, names[1] or None, names[2][:1] or None, r[4]


def best_matches(persons):
    records = {r[0]: fields(r) for r in persons}
    counts = [Counter(v[k] for v in records.values() if v[k] is not None) for k in range(4)]
    result = {}
    for x, own in records.items():
        scores = []
        for y, other in records.items():
            if x != y:
                score = -math.log2(len(records))
                for k in range(4):
                    if own[k] is not None and other[k] is not None:
                        same = own[k] == other[k]
                        score += math.log2(0.9 * counts[k].total() / counts[k][own[k]]) if same else math.log2(0.1)
                scores.append((-round(score, 9), y))
        if scores and -min(scores)[0] >= 3:
            result[x] = min(scores)[1], pytest.approx(-min(scores)[0])
    return result


@pytest.mark.parametrize("source", ["invented", "odd"])
def test_best_matches_equal_those_of_all_pairs(spark, request, source):
    persons = PERSONS if source == "invented" else [
        tuple(r) for r in read_table(spark, request.getfixturevalue(source), "person_names").limit(1200)
        .select("record_id", "first_name", "middle_name", "last_name", "age").collect()
    ]
    found = matching.probable_person_matches(rows(spark, persons, PERSON)).collect()
    assert {r.record_id: (r.match_id, r.score) for r in found} == best_matches(persons)
    assert len(found) > 3


def test_swapped_parts_fit_better_the_other_way(spark):
    persons = [(i, f"First{i % 4}", None, f"Last{i % 3}", None) for i in range(200)]
    persons += [(900, "LAST1", None, "first-2", None), (901, "Last1", None, "Last2", None), (902, "First1", None, None, None), (903, "Q", None, "q", None)]
    found = matching.swapped_name_parts(rows(spark, persons, PERSON)).collect()
    parts = [(letters_and_digits(r[1]), letters_and_digits(r[3])) for r in persons]
    first, last = (lambda x, skip, k=k: sum(p[k] == x for i, p in enumerate(parts) if i != skip) + 0.5 for k in (0, 1))
    want = {}
    for i, (a, b) in enumerate(parts):
        ratio = first(b, i) * last(a, i) / (first(a, i) * last(b, i)) if a and b else 0
        if ratio >= 10:
            want[persons[i][0]] = persons[i][1], persons[i][3], pytest.approx(ratio)
    assert {r.record_id: (r.first_name, r.last_name, r.ratio) for r in found} == want and 900 in want
