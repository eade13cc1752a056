"""Reviewer agreement on verdicts built here."""

from __future__ import annotations

import datetime as dt

from namesieve.functions.scoring import ScoreRules
from namesieve.operators import entries, parts
from namesieve.operators.reviews import reviewer_agreement
from namesieve.sources.tables import NAME_REVIEWS_SCHEMA, rows

T0 = dt.datetime(2026, 4, 1)


def test_agreement_with_majorities_and_ties(spark):
    # Verdicts made up for the test: entry 1 has a 2-1 invalid majority,
    # entry 2 is tied, entry 3 has a single review.
    verdicts = [
        (1, 1, "rv_a", True), (2, 1, "rv_b", True), (3, 1, "rv_c", False),
        (4, 2, "rv_a", True), (5, 2, "rv_b", False),
        (6, 3, "rv_c", True),
    ]
    reviews = rows(spark, [(i, e, r, v, None, T0) for i, e, r, v in verdicts], NAME_REVIEWS_SCHEMA)
    got = {r.reviewer: r for r in reviewer_agreement(reviews).collect()}
    assert (got["rv_a"].reviews, got["rv_a"].shared_reviews, got["rv_a"].majority_reviews,
            got["rv_a"].agreeing_reviews, got["rv_a"].agreement_share) == (2, 2, 1, 1, 1.0)
    assert (got["rv_c"].reviews, got["rv_c"].shared_reviews, got["rv_c"].agreeing_reviews) == (2, 1, 0)
    assert got["rv_c"].agreement_share == 0.0
    assert got["rv_b"].agreement_share == 1.0


def test_review_outcome_uses_the_given_bands(spark):
    entry_rows = rows(spark, [(1, "Ann"), (2, "Ann 7")], "entry_id long, name string")
    reviews = rows(spark, [(1, False), (2, True)], "entry_id long, is_invalid boolean")
    found = entries.review_outcome_by_category(entry_rows, reviews, ScoreRules(digits=9)).collect()
    assert {r.anomaly_category: r.invalid_share for r in found} == {"NORMAL": 0.0, "HIGH": 1.0}


def test_surname_concentration_counts_rows_without_a_source(spark):
    persons = rows(spark, [(None, "Ek"), (None, "Ek"), (1, "Osei")], "source_id int, last_name string")
    found = parts.surname_concentration(persons).collect()
    assert {(r.source_id, r.top_last_name, r.top_records) for r in found} == {(None, "Ek", 2), (1, "Osei", 1)}
