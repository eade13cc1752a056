"""Learning from human reviews: fitted rule weights and invalid-name probabilities.

Training rows are reviews joined to their entry (one row per distinct entry).
Every model input here is a 0/1 indicator, so the training set collapses to
one weighted row per distinct (inputs, label) pattern before fitting; the fit
then runs on a table whose size is bounded by the number of patterns, not by
the number of reviews. Pattern counts become instance weights, which leaves
the objective unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.scoring import DEFAULT_RULES, RULE_NAMES, ScoreRules, anomaly_score, rule_conditions
from namesieve.operators.entries import distinct_entries
from namesieve.operators.features import name_features


def reviewed_entries(entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each review with the name of its entry; copies of an entry count once."""
    names = distinct_entries(entries.select("entry_id", "name"))
    return reviews.select("entry_id", "is_invalid").join(names, "entry_id", "inner")


def _indicator(condition: Column) -> Column:
    return F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))


def rule_indicators(featured: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> list[Column]:
    """The seven scoring rules as 0/1 doubles named after the rules."""
    return [_indicator(cond).alias(name) for name, cond in rule_conditions(rules).items()]


def _fit_weighted(
    patterns: DataFrame, inputs: Sequence[str], reg: float, max_iter: int = 1000, tol: float = 1e-12
):
    assembled = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(patterns)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    model = lr.fit(assembled)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the fit did not converge within {max_iter} iterations")
    return model


def _patterns(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """One weighted row per distinct (inputs, label); at most 2^len(inputs) * 2 rows."""
    return rows.groupBy(*inputs, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def weighted_newton_logistic(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, reg: float, max_iter: int = 100
) -> np.ndarray:
    """Minimise weighted mean log loss + reg/2 * |coefficients|^2 by Newton's method.

    The intercept is the last entry and is not penalised. The objective is
    strictly convex, so the iteration converges to its unique minimiser.
    """
    a = np.hstack([x, np.ones((x.shape[0], 1))])
    beta = np.zeros(a.shape[1])
    penalty = np.full(a.shape[1], reg)
    penalty[-1] = 0.0
    total = w.sum()
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-(a @ beta)))
        grad = a.T @ (w * (p - y)) / total + penalty * beta
        hess = (a.T * (w * p * (1 - p))) @ a / total + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def learned_rule_weights(
    entries: DataFrame, reviews: DataFrame, reg: float = 0.001, rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """Weights of the seven rules and an intercept, fitted to the review verdicts.

    Minimises mean log loss + reg * (sum of squared rule weights) / 2, the
    intercept not penalised; the objective is strictly convex, so the
    minimiser is unique. Spark reduces all reviews to their (rules, label)
    patterns, of which there are at most 2^7 * 2 = 256 whatever the data
    size; Newton's method on that table then finds the minimiser exactly.
    """
    featured = name_features(reviewed_entries(entries, reviews))
    rows = featured.select(
        *rule_indicators(featured, rules), F.col("is_invalid").cast("double").alias("label")
    )
    limit = 2 ** len(RULE_NAMES) * 2
    patterns = _patterns(rows, RULE_NAMES).limit(limit + 1).collect()
    if len(patterns) > limit:
        raise ValueError("rule indicators must be 0/1; found more patterns than possible")
    spark = entries.sparkSession
    if not patterns:
        return spark.createDataFrame(
            [(r, None) for r in (*RULE_NAMES, "intercept")], "rule string, weight double"
        )
    x = np.array([[p[r] for r in RULE_NAMES] for p in patterns], dtype=float)
    y = np.array([p["label"] for p in patterns], dtype=float)
    w = np.array([p["weight"] for p in patterns], dtype=float)
    beta = weighted_newton_logistic(x, y, w, reg)
    data = [(r, float(b)) for r, b in zip((*RULE_NAMES, "intercept"), beta)]
    return spark.createDataFrame(data, "rule string, weight double")


# Length bands used as indicators: (label, lowest length, highest length or None).
LENGTH_BANDS = (
    ("len_0", 0, 0),
    ("len_1", 1, 1),
    ("len_2", 2, 2),
    ("len_3_4", 3, 4),
    ("len_5_8", 5, 8),
    ("len_9_15", 9, 15),
    ("len_16_30", 16, 30),
    ("len_31_50", 31, 50),
    ("len_51_up", 51, None),
)


def name_indicators(rules: ScoreRules = DEFAULT_RULES) -> dict[str, Column]:
    """0/1 inputs describing a name: scoring rules, the score itself, flags and shape.

    Shape covers case, letters outside the Latin blocks, inner or non-ASCII
    white space, symbols such as ``@`` and ``/``, and names made only of
    digits or punctuation.
    """
    t = F.col("name_trimmed")
    length = F.col("name_length")
    score = anomaly_score(rules)
    shape: dict[str, Column] = {
        "is_null": F.col("is_null"),
        "has_title": F.col("has_title"),
        "has_accents": F.col("has_accents"),
        "purely_alpha": F.col("is_purely_alphabetic"),
        "has_hyphen": F.col("hyphen_count") > 0,
        "has_apostrophe": F.col("apostrophe_count") > 0,
        "has_period": F.col("period_count") > 0,
        "all_upper": (t == F.upper(t)) & t.rlike(r"\p{L}"),
        "all_lower": (t == F.lower(t)) & t.rlike(r"\p{L}"),
        "no_letters": ~t.rlike(r"\p{L}"),
        "other_letters": t.rlike(r"[^\p{IsLatin}\p{IsCyrillic}\p{IsArabic}\p{IsHan}\P{L}]"),
        "hangul_or_kana": t.rlike(r"[\p{IsHangul}\p{IsHiragana}\p{IsKatakana}]"),
        "greek": t.rlike(r"\p{IsGreek}"),
        "mixed_latin_other": t.rlike(r"\p{IsLatin}") & t.rlike(r"[^\p{IsLatin}\P{L}]"),
        "combining_mark": t.rlike(r"\p{M}"),
        "symbol_other": t.rlike(r"\p{So}"),
        "at_sign": t.contains("@"),
        "slash": t.contains("/"),
        "double_space": t.contains("  "),
        "unicode_space": t.rlike(r"[\x{00A0}\x{2000}-\x{200B}\x{2028}\x{2029}\x{3000}\x{FEFF}]"),
        "one_word": ~t.contains(" "),
        "many_words": F.size(F.split(t, " ")) > 3,
        "repeated_char": t.rlike(r"(.)\1\1"),
        "has_special": F.col("has_special_chars"),
        "has_digits": F.col("has_digits"),
        "non_latin_script": F.col("has_chinese") | F.col("has_arabic") | F.col("has_cyrillic"),
        "raw_padded": F.col("name") != t,
        "few_vowels": t.rlike(r"\p{IsLatin}") & ~F.lower(t).rlike("[aeiouy]"),
    }
    bands = {
        label: (length >= lo) & (length <= hi if hi is not None else F.lit(True))
        for label, lo, hi in LENGTH_BANDS
    }
    scores = {f"score_{s}": score == s for s in range(0, 14)}
    columns = {**shape, **bands, **scores}
    return {n: _indicator(F.coalesce(c, F.lit(False))) for n, c in columns.items()}


def learned_invalid_name_scores(
    entries: DataFrame, reviews: DataFrame, reg: float = 1e-4, rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """Probability that each distinct entry's name is invalid, learned from reviews.

    A weighted logistic regression over the indicators of
    :func:`name_indicators` is fitted on the review patterns and applied to
    every distinct entry, reviewed or not. Applying the model is a narrow
    projection inside the JVM.
    """
    return _invalid_probabilities(entries, reviews, distinct_entries(entries.select("entry_id", "name")), reg, rules)


def holdout_invalid_name_scores(
    entries: DataFrame, reviews: DataFrame, cutoff: dt.datetime, reg: float = 1e-4, rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """The learned probability beside the verdict of each later review, to measure it out of sample.

    The model learns from the reviews before ``cutoff``. Later reviews are held out,
    but for those of entries it has learned from. Reviews of unknown entries are left out.
    """
    learned = reviews.where(F.col("reviewed_at") < F.lit(cutoff))
    later = reviews.where(F.col("reviewed_at") >= F.lit(cutoff))
    held_out = later.join(learned.select("entry_id").distinct(), "entry_id", "left_anti")
    names = distinct_entries(entries.select("entry_id", "name")).join(held_out, "entry_id", "left_semi")
    scores = _invalid_probabilities(entries, learned, names, reg, rules)
    return held_out.join(scores, "entry_id").select("review_id", "entry_id", "is_invalid", "invalid_probability")


def _invalid_probabilities(
    entries: DataFrame, reviews: DataFrame, names: DataFrame, reg: float, rules: ScoreRules
) -> DataFrame:
    """(entry_id, invalid_probability) of ``names`` (entry_id, name) by a model of ``reviews``."""
    indicators = name_indicators(rules)
    inputs = list(indicators)
    reviewed = name_features(reviewed_entries(entries, reviews))
    rows = reviewed.select(
        *[c.alias(n) for n, c in indicators.items()], F.col("is_invalid").cast("double").alias("label")
    )
    model = _fit_weighted(_patterns(rows, inputs), inputs, reg, tol=1e-6)
    scored_inputs = name_features(names).select("entry_id", *[c.alias(n) for n, c in indicators.items()])
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(scored_inputs)
    predicted = model.transform(assembled)
    return predicted.select(
        "entry_id", vector_to_array("probability")[1].alias("invalid_probability")
    )
