"""Weighted anomaly score and severity bands, as data plus native expressions.

The score adds the weight of each rule that holds on a row's features. The
rules measure distance from a plain Latin-script name; they say nothing about
whether a name is valid, so weights and bands are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreRules:
    """Rule weights, limits and band thresholds of the anomaly score.

    missing: the name is NULL, empty or blank.
    script: any of the Chinese, Arabic or Cyrillic flags (counted once).
    digits, special: the digit and symbol flags.
    periods: more than ``period_limit`` periods.
    short: trimmed length below ``short_limit``.
    long: trimmed length above ``long_limit``.
    A NULL length matches neither length rule.
    """

    missing: int = 10
    script: int = 3
    digits: int = 2
    special: int = 4
    periods: int = 2
    short: int = 3
    long: int = 2
    short_limit: int = 2
    long_limit: int = 50
    period_limit: int = 1
    high_from: int = 7
    medium_from: int = 4
    low_from: int = 1


DEFAULT_RULES = ScoreRules()

# Names of the seven rules, in the order they are listed in ScoreRules.
RULE_NAMES = ("missing", "script", "digits", "special", "periods", "short", "long")


def rule_conditions(rules: ScoreRules = DEFAULT_RULES) -> dict[str, Column]:
    """Boolean condition of each rule over the feature columns; never NULL."""
    length = F.col("name_length")
    return {
        "missing": F.col("is_empty"),
        "script": F.col("has_chinese") | F.col("has_arabic") | F.col("has_cyrillic"),
        "digits": F.col("has_digits"),
        "special": F.col("has_special_chars"),
        "periods": F.col("period_count") > F.lit(rules.period_limit),
        "short": F.coalesce(length < F.lit(rules.short_limit), F.lit(False)),
        "long": F.coalesce(length > F.lit(rules.long_limit), F.lit(False)),
    }


def anomaly_score(rules: ScoreRules = DEFAULT_RULES) -> Column:
    """Sum of the weights of the rules that hold, as an int; never NULL."""
    weights = {name: getattr(rules, name) for name in RULE_NAMES}
    total = None
    for name, condition in rule_conditions(rules).items():
        term = F.when(condition, F.lit(weights[name])).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total.cast("int")


def anomaly_category(score: Column, rules: ScoreRules = DEFAULT_RULES) -> Column:
    """The first band whose lower bound the score reaches, else NORMAL."""
    return (
        F.when(score >= F.lit(rules.high_from), F.lit("HIGH"))
        .when(score >= F.lit(rules.medium_from), F.lit("MEDIUM"))
        .when(score >= F.lit(rules.low_from), F.lit("LOW"))
        .otherwise(F.lit("NORMAL"))
    )
