"""Learned and approximate results checked against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from helpers import duck
from namesieve.functions.scoring import RULE_NAMES
from namesieve.operators import lengths
from namesieve.operators.entries import DISTINCT_SCORED_ENTRIES_SQL
from namesieve.operators.prevalence import PREVALENCE_REPORT_SQL
from namesieve.plans import runs

RULES_SQL = f"""
SELECT CAST(is_empty AS DOUBLE) AS missing,
  CAST(has_chinese OR has_arabic OR has_cyrillic AS DOUBLE) AS script,
  CAST(has_digits AS DOUBLE) AS digits, CAST(has_special_chars AS DOUBLE) AS special,
  CAST(period_count > 1 AS DOUBLE) AS periods,
  CAST(coalesce(name_length < 2, false) AS DOUBLE) AS short,
  CAST(coalesce(name_length > 50, false) AS DOUBLE) AS long,
  CAST(r.is_invalid AS DOUBLE) AS label, e.anomaly_score
FROM name_reviews AS r JOIN ({DISTINCT_SCORED_ENTRIES_SQL}) AS e ON e.entry_id = r.entry_id"""


def newton_logistic(x: np.ndarray, y: np.ndarray, reg: float) -> np.ndarray:
    """Minimise mean log loss + reg/2 * |w|^2 (intercept free) by Newton's method."""
    n, d = x.shape
    a = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    penalty = np.full(d + 1, reg)
    penalty[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        grad = a.T @ (p - y) / n + penalty * w
        hess = (a.T * (p * (1 - p))) @ a / n + np.diag(penalty)
        step = np.linalg.solve(hess + 1e-12 * np.eye(d + 1), grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_rule_weights_equal_the_unique_minimiser(spark, sf001):
    got = {r.rule: r.weight for r in runs.learned_rule_weights(spark, sf001).collect()}
    train = duck(sf001).execute(RULES_SQL).df()
    x = train[list(RULE_NAMES)].to_numpy()
    y = train["label"].to_numpy()
    want = newton_logistic(x, y, 0.001)
    assert set(got) == set(RULE_NAMES) | {"intercept"}
    for i, rule in enumerate(RULE_NAMES):
        assert got[rule] == pytest.approx(want[i], abs=1e-6), rule
    assert got["intercept"] == pytest.approx(want[-1], abs=1e-6)


def test_learned_probabilities_rank_at_least_as_well_as_the_score(spark, sf001):
    probs = runs.learned_invalid_name_scores(spark, sf001).toPandas()
    con = duck(sf001)
    entries = con.execute("SELECT count(DISTINCT entry_id) FROM name_entries").fetchall()[0][0]
    assert len(probs) == entries and probs["entry_id"].is_unique
    assert probs["invalid_probability"].between(0, 1).all()
    reviews = con.execute(
        f"SELECT r.entry_id, CAST(r.is_invalid AS INTEGER) AS y, e.anomaly_score FROM name_reviews r "
        f"JOIN ({DISTINCT_SCORED_ENTRIES_SQL}) e ON e.entry_id = r.entry_id"
    ).df().merge(probs, on="entry_id")
    y = reviews["y"].to_numpy()
    p = reviews["invalid_probability"].to_numpy()
    assert auc(p, y) >= auc(reviews["anomaly_score"].to_numpy().astype(float), y) - 0.01
    eps = 1e-15
    loss = -np.mean(y * np.log(np.clip(p, eps, 1)) + (1 - y) * np.log(np.clip(1 - p, eps, 1)))
    base = y.mean()
    base_loss = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    assert loss < base_loss


def test_approx_distinct_names_within_five_percent(spark, sf001):
    got = runs.approx_distinct_names_by_source(spark, sf001).toPandas()
    exact = duck(sf001).execute(
        "SELECT source_id, count(DISTINCT name_trimmed) AS n FROM ("
        + lengths.NON_EMPTY_SQL + ") GROUP BY source_id"
    ).df()
    merged = exact.merge(got, on="source_id", how="outer")
    assert len(merged) == len(exact) == len(got)
    assert (abs(merged["distinct_names"] - merged["n"]) <= 0.05 * merged["n"]).all()


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = runs.approx_name_length_quantiles(spark, sf001).toPandas()
    values = duck(sf001).execute(f"SELECT name_length FROM ({lengths.NON_EMPTY_SQL})").df()["name_length"]
    assert sorted(got["q"]) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for q, v in zip(got["q"], got["length_value"]):
        assert v in set(values)
        assert (values < v).mean() <= q + 0.01
        assert (values <= v).mean() >= q - 0.01


def test_sampled_estimate_within_allowed_error(spark, sf001):
    got = runs.sampled_prevalence_estimate(spark, sf001).toPandas()
    exact = duck(sf001).execute(PREVALENCE_REPORT_SQL).df()
    merged = exact.merge(got, on=["section", "metric"])
    assert len(merged) == 13
    for _, r in merged.iterrows():
        p = r["pct"] / 100
        n = r["total_records"]
        bound = 100 * 4 * math.sqrt(p * (1 - p) / (0.05 * n)) + 0.05
        assert abs(r["est_pct"] - r["pct"]) <= bound, r["metric"]
        assert abs(r["est_count"] - r["count"]) <= n * bound / 100, r["metric"]


def test_sampling_everything_gives_the_exact_report(spark, sf001):
    from namesieve.operators import prevalence
    from namesieve.sources.tables import read_table

    entries = read_table(spark, sf001, "name_entries")
    exact = {(r.section, r.metric): (float(r["count"]), r.pct) for r in prevalence.prevalence_report(entries).collect()}
    full = {(r.section, r.metric): (r.est_count, r.est_pct)
            for r in prevalence.sampled_prevalence_estimate(entries, 1.0).collect()}
    assert full == exact
