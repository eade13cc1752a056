"""Anomaly scoring, severity bands, rankings and band counts.

Scores are computed in the same projection as the features. Rankings use a
total order (score, then raw name, then a key column) so that results never
depend on partitioning, and top-k per group uses ``row_number`` with a limit
filter, which Spark plans as a partial per-task limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.scoring import (
    DEFAULT_RULES,
    ScoreRules,
    anomaly_category,
    anomaly_score,
)
from namesieve.operators.features import name_features, name_features_sql


def scored_features(df: DataFrame, name: str = "name", rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """All input columns, the fifteen features, ``anomaly_score`` and ``anomaly_category``."""
    featured = name_features(df, name)
    with_score = featured.withColumn("anomaly_score", anomaly_score(rules))
    return with_score.withColumn(
        "anomaly_category", anomaly_category(F.col("anomaly_score"), rules)
    )


def anomaly_scores(
    df: DataFrame,
    keep: Sequence[str] = ("entry_id", "name"),
    name: str = "name",
    rules: ScoreRules = DEFAULT_RULES,
) -> DataFrame:
    """The ``keep`` columns with score and band; one row per input row."""
    return scored_features(df, name, rules).select(*keep, "anomaly_score", "anomaly_category")


def custom_weight_scores(
    df: DataFrame,
    rules: ScoreRules,
    keep: Sequence[str] = ("entry_id", "name"),
    name: str = "name",
) -> DataFrame:
    """Scores with caller-given weights, limits and band thresholds."""
    return anomaly_scores(df, keep, name, rules)


def high_priority(scored: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Rows in the HIGH band of ``rules``, with every column.

    The filter is on the score: one on the band would test every pattern again.
    """
    return scored.where(F.col("anomaly_score") >= rules.high_from)


def high_priority_names(df: DataFrame, name: str = "name", rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    return high_priority(scored_features(df, name, rules), rules)


def _ranking_order(name: str, key: str | None):
    order = [F.col("anomaly_score").desc(), F.col(name).asc_nulls_first()]
    if key is not None:
        order.append(F.col(key).asc_nulls_first())
    return order


def top_anomalies(
    df: DataFrame,
    k: int = 10,
    name: str = "name",
    key: str | None = "entry_id",
    rules: ScoreRules = DEFAULT_RULES,
) -> DataFrame:
    """The ``k`` highest-scoring rows above zero, ranked 1..k.

    Ties are broken by raw name (NULL first) and then by ``key``. The limit is
    planned as a per-task top-k merged on one task, so only k rows per task move.
    """
    return rank_top(scored_features(df, name, rules), k, name, key)


def rank_top(scored: DataFrame, k: int = 10, name: str = "name", key: str | None = "entry_id") -> DataFrame:
    """:func:`top_anomalies` over a table that already carries ``anomaly_score``.

    Scores are never negative and zeros sort last, so the top k rows of the
    whole table, with the zeros then removed, are exactly the top k rows
    above zero. Filtering after the limit keeps the filter from being pushed
    below the feature projection, where it would evaluate every pattern twice.
    """
    keep = [key] if key is not None else []
    order = _ranking_order(name, key)
    top = (
        scored.select(*keep, name, "anomaly_score", "anomaly_category")
        .orderBy(*order)
        .limit(k)
        .where(F.col("anomaly_score") > 0)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keep, name, "anomaly_score", "anomaly_category")


def top_anomalies_per_group(
    df: DataFrame,
    group: str = "source_id",
    k: int = 3,
    name: str = "name",
    key: str | None = "entry_id",
    rules: ScoreRules = DEFAULT_RULES,
) -> DataFrame:
    """The ``k`` highest-scoring rows above zero within each ``group`` value.

    A NULL group is a group of its own. ``row_number() <= k`` lets Spark keep
    only k rows per group in each task before the shuffle, so a group holding
    a large share of the rows costs no more to move than a small one.
    """
    keep = [key] if key is not None else []
    scored = scored_features(df, name, rules)
    window = Window.partitionBy(group).orderBy(*_ranking_order(name, key))
    ranked = scored.select(group, *keep, name, "anomaly_score").withColumn(
        "rank", F.row_number().over(window)
    )
    # Zeros rank after every positive score of their group, so dropping them
    # after ranking leaves the ranks of the positive rows unchanged.
    return ranked.where((F.col("rank") <= k) & (F.col("anomaly_score") > 0)).select(
        group, F.col("rank").cast("int").alias("rank"), *keep, name, "anomaly_score"
    )


def anomaly_distribution(df: DataFrame, name: str = "name", rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Rows per severity band present, in alphabetical band order."""
    scored = scored_features(df, name, rules)
    return scored.groupBy("anomaly_category").agg(F.count(F.lit(1)).alias("count")).orderBy(
        "anomaly_category"
    )


def score_histogram(
    df: DataFrame,
    name: str = "name",
    rules: ScoreRules = DEFAULT_RULES,
    highest: int | None = None,
) -> DataFrame:
    """Rows at every integer score from 0 to ``highest``, with 0 for scores no row has.

    Without ``highest`` the range ends at the most that ``rules`` can give (13 by
    default): an empty name is missing and short, a name too short for two
    characters has one kind of character, and a longer one can have them all.
    """
    if highest is None:
        kinds = (rules.script, rules.digits, rules.special)
        together = sum(kinds) + rules.periods
        short = rules.short + (max(kinds) if rules.short_limit <= 2 else together)
        highest = max(rules.missing + rules.short, short, together + rules.long)
    counts = scored_features(df, name, rules).groupBy("anomaly_score").agg(
        F.count(F.lit(1)).alias("count")
    )
    spark = df.sparkSession
    scores = spark.range(0, highest + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("anomaly_score")
    )
    return (
        scores.join(counts, "anomaly_score", "left")
        .select("anomaly_score", F.coalesce(F.col("count"), F.lit(0)).alias("count"))
        .orderBy("anomaly_score")
    )


def scored_features_sql(source: str = "name_entries", name: str = "name") -> str:
    """DuckDB SQL of the features plus score and band with the default rules."""
    return f"""
SELECT *,
  CASE WHEN anomaly_score >= 7 THEN 'HIGH' WHEN anomaly_score >= 4 THEN 'MEDIUM'
       WHEN anomaly_score >= 1 THEN 'LOW' ELSE 'NORMAL' END AS anomaly_category
FROM (
  SELECT *, CAST(
      (CASE WHEN is_empty THEN 10 ELSE 0 END)
    + (CASE WHEN has_chinese OR has_arabic OR has_cyrillic THEN 3 ELSE 0 END)
    + (CASE WHEN has_digits THEN 2 ELSE 0 END)
    + (CASE WHEN has_special_chars THEN 4 ELSE 0 END)
    + (CASE WHEN period_count > 1 THEN 2 ELSE 0 END)
    + (CASE WHEN name_length < 2 THEN 3 ELSE 0 END)
    + (CASE WHEN name_length > 50 THEN 2 ELSE 0 END) AS INTEGER) AS anomaly_score
  FROM ({name_features_sql(source, name)})
)"""


NAME_FEATURES_SQL = name_features_sql()

SCORED_FEATURES_SQL = scored_features_sql()

ANOMALY_SCORES_SQL = f"""
SELECT entry_id, name, anomaly_score, anomaly_category FROM ({SCORED_FEATURES_SQL})"""

CUSTOM_WEIGHT_SCORES_SQL = f"""
SELECT entry_id, name, anomaly_score,
  CASE WHEN anomaly_score >= 8 THEN 'HIGH' WHEN anomaly_score >= 5 THEN 'MEDIUM'
       WHEN anomaly_score >= 2 THEN 'LOW' ELSE 'NORMAL' END AS anomaly_category
FROM (
  SELECT *, CAST(
      (CASE WHEN is_empty THEN 5 ELSE 0 END)
    + (CASE WHEN has_chinese OR has_arabic OR has_cyrillic THEN 1 ELSE 0 END)
    + (CASE WHEN has_digits THEN 3 ELSE 0 END)
    + (CASE WHEN has_special_chars THEN 6 ELSE 0 END)
    + (CASE WHEN period_count > 0 THEN 1 ELSE 0 END)
    + (CASE WHEN name_length < 3 THEN 2 ELSE 0 END)
    + (CASE WHEN name_length > 40 THEN 4 ELSE 0 END) AS INTEGER) AS anomaly_score
  FROM ({NAME_FEATURES_SQL})
)"""

HIGH_PRIORITY_NAMES_SQL = f"""
SELECT * FROM ({SCORED_FEATURES_SQL}) WHERE anomaly_category = 'HIGH'"""

ANOMALY_DISTRIBUTION_SQL = f"""
SELECT anomaly_category, count(*) AS count FROM ({SCORED_FEATURES_SQL})
GROUP BY anomaly_category ORDER BY anomaly_category"""

TOP_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY anomaly_score DESC, name ASC NULLS FIRST, entry_id) AS INTEGER) AS rank,
  entry_id, name, anomaly_score, anomaly_category
FROM ({SCORED_FEATURES_SQL}) WHERE anomaly_score > 0
ORDER BY rank LIMIT 10"""

SCORE_HISTOGRAM_SQL = f"""
SELECT CAST(s.anomaly_score AS INTEGER) AS anomaly_score, count(f.anomaly_score) AS count
FROM range(0, 14) AS s(anomaly_score)
LEFT JOIN ({SCORED_FEATURES_SQL}) AS f ON f.anomaly_score = s.anomaly_score
GROUP BY s.anomaly_score ORDER BY s.anomaly_score"""

TOP_ANOMALIES_PER_SOURCE_SQL = f"""
SELECT source_id, CAST(rank AS INTEGER) AS rank, entry_id, name, anomaly_score FROM (
  SELECT source_id, entry_id, name, anomaly_score,
    row_number() OVER (PARTITION BY source_id
                       ORDER BY anomaly_score DESC, name ASC NULLS FIRST, entry_id) AS rank
  FROM ({SCORED_FEATURES_SQL}) WHERE anomaly_score > 0
) WHERE rank <= 3"""
