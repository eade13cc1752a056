"""Reviewers' error rates, estimated from names with several reviewers."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from namesieve.operators import reliability
from namesieve.plans import runs
from namesieve.sources.tables import read_table, rows


def plain_estimate(reviews, names, tolerance=1e-10):
    """The same estimate review by review: {reviewer: (reviews, hit rate, pass rate)}."""
    items = defaultdict(list)
    for entry, reviewer, invalid in reviews:
        if entry in names:
            name = names[entry]
            items[name if name is None else name.strip(" \t\n\r\v\f")].append((reviewer, invalid))
    items = {k: v for k, v in items.items() if len({r for r, _ in v}) > 1}
    p = {k: sum(i for _, i in v) / len(v) for k, v in items.items()}
    while True:
        prior = (sum(p.values()) + 1) / (len(p) + 2)
        sums = defaultdict(lambda: [0, 4.0, 5.0, 4.0, 5.0])
        for k, votes in items.items():
            for reviewer, invalid in votes:
                s = sums[reviewer]
                for at, more in enumerate((1, p[k] * invalid, p[k], (1 - p[k]) * (not invalid), 1 - p[k])):
                    s[at] += more
        rates = {r: (n, a / b, c / d) for r, (n, a, b, c, d) in sums.items()}
        new = {}
        for k, votes in items.items():
            odds = math.log(prior / (1 - prior))
            for reviewer, invalid in votes:
                _, hit, passed = rates[reviewer]
                odds += math.log(hit / (1 - passed)) if invalid else math.log((1 - hit) / passed)
            new[k] = 1 / (1 + math.exp(-odds))
        moved = max((abs(new[k] - p[k]) for k in p), default=0)
        p = new
        if moved <= tolerance:
            return {r: rates.get(r, (0, 0.8, 0.8)) for r in {r for _, r, _ in reviews}}


def estimate(spark, reviews, names):
    reviews = rows(spark, reviews, "entry_id long, reviewer string, is_invalid boolean")
    entries = rows(spark, list(names.items()) * 2, "entry_id long, name string")
    verdicts = reliability.shared_verdicts(reviews, entries)
    return {r.reviewer: (r.reviews, r.hit_rate, r.pass_rate) for r in reliability.reviewer_rates(reviews, verdicts.cache()).collect()}


def test_known_error_rates_are_recovered(spark):
    """Reviews made up by reviewers with set rates."""
    draw = random.Random(3)
    rates = {"careful": (0.95, 0.97), "strict": (0.95, 0.7), "lenient": (0.6, 0.98), "random": (0.5, 0.5)}
    names = {i: f"name {i}" for i in range(3000)}
    reviews = []
    for i in names:
        bad = draw.random() < 0.3
        for reviewer, (hit, passed) in rates.items():
            reviews.append((i, reviewer, draw.random() < hit if bad else draw.random() >= passed))
    got = estimate(spark, reviews, names)
    for reviewer, want in rates.items():
        assert got[reviewer][0] == 3000 and got[reviewer][1:] == pytest.approx(want, abs=0.05)


def test_matches_a_plain_estimate(spark, odd):
    reviews = [tuple(r) for r in read_table(spark, odd, "name_reviews").select("entry_id", "reviewer", "is_invalid").collect()]
    names = dict(map(tuple, read_table(spark, odd, "name_entries").select("entry_id", "name").collect()))
    got = {r.reviewer: (r.reviews, r.hit_rate, r.pass_rate) for r in runs.reviewer_reliability(spark, odd).collect()}
    want = plain_estimate(reviews, names)
    assert got.keys() == want.keys()
    for reviewer in want:
        assert got[reviewer] == pytest.approx(want[reviewer], abs=1e-7)


def test_reviewers_of_no_shared_name(spark):
    names = {1: "a", 2: " a ", 3: None, 4: "b"}
    reviews = [(1, "x", True), (1, "x", False), (4, "y", True), (9, "z", True)]
    assert estimate(spark, reviews, names) == {r: (0, 0.8, 0.8) for r in "xyz"}
    shared = estimate(spark, reviews + [(2, "y", True)], names)
    assert {r: s[0] for r, s in shared.items()} == {"x": 2, "y": 1, "z": 0}
