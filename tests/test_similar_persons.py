"""Misspelt surnames and duplicate person records against plain searches over all rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from namesieve.operators.duplicates import duplicate_person_records, letters_and_digits
from namesieve.operators.spelling import surname_spelling_suggestions
from namesieve.plans import runs
from namesieve.sources.tables import rows


def neighbours(a: str, b: str) -> bool:
    """Whether one insertion, removal, replacement or swap of adjacent letters turns a into b."""
    a, b = sorted((a, b), key=len)
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differing = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    if len(differing) == 2:
        i, j = differing
        return j == i + 1 and a[i] == b[j] and a[j] == b[i]
    return len(a) == len(b) and len(differing) == 1


def suggestions(names):
    """What the operator should return for surnames that are trimmed and in lower case."""
    counts = Counter(n for n in names if n)
    found = {}
    for name, n in counts.items():
        better = [(-m, other) for other, m in counts.items() if m >= 10 * n and neighbours(name, other)]
        if better and len(name) >= 4:
            found[name] = (n, min(better)[1], -min(better)[0])
    return found


def suggested(df):
    return {r.spelling: (r.records, r.suggestion, r.suggestion_records) for r in df.collect()}


def test_every_kind_of_slip_is_found(spark):
    common = ["martin"] * 40 + ["martín"] * 10 + ["marten"] * 40 + ["lee"] * 30 + ["abcd"] * 20
    slips = ["martn", "martiin", "mortin", "martni", "artin", "martinx", "matrin", "nartim", "mart:n", "martn:", "le", "lees",
             "bcda", "acbd", "bacd", "mart😀n", "marton"]
    df = rows(spark, [(n,) for n in [*common, *slips, None, ""]], "last_name string")
    want = suggestions([*common, *slips])
    assert {"martn", "martni", "matrin", "mart😀n", "lees"} <= want.keys() and "bcda" not in want
    assert suggested(surname_spelling_suggestions(df)) == want
    assert suggested(surname_spelling_suggestions(df.limit(0))) == {}


def test_suggestions_of_the_person_table(spark, sf0001):
    names = [r[0] for r in spark.read.parquet(f"{sf0001}/person_names.parquet").select("last_name").collect()]
    lowered = ["".join(c.lower() if c.isascii() else c for c in (n or "").strip(" \t\n\v\f\r")) for n in names]
    assert suggested(runs.surname_spelling_suggestions(spark, sf0001)) == suggestions(lowered)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_duplicates_of_the_person_table(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/person_names.parquet").collect():
        first, middle, last = (letters_and_digits(v) for v in (r.first_name, r.middle_name, r.last_name))
        if first and last and r.age is not None:
            groups[first, last, middle[:1], r.age].append(r.record_id)
    want = sorted((i, min(ids), len(ids)) for ids in groups.values() if len(ids) > 1 for i in ids)
    assert sorted(tuple(r) for r in runs.duplicate_person_records(spark, folder).collect()) == want


def test_what_counts_as_the_same_person(spark):
    people = [
        (1, "José", "K.", "O'Neil", 30), (2, " JOSE", "karl", "oneil", 30), (3, "Jose", None, "ONeil", 30),
        (4, "Jose", ".", "O Neil", 30), (5, "Jose", "K", "ONeil", 31), (6, "Jørn", None, "Li", 30),
        (7, "Jorn", None, "Li", 30), (8, "Ann", None, "Li", None), (9, "Ann", None, "Li", None), (10, "?", None, "Li", 3),
        (11, "-", None, "Li", 3),
    ]
    df = rows(spark, people, "record_id long, first_name string, middle_name string, last_name string, age long")
    assert sorted(tuple(r) for r in duplicate_person_records(df).collect()) == [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)]
