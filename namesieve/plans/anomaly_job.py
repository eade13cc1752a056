"""The whole anomaly run over a name table.

Steps: write the feature export; read it back, so every later step reuses the
computed features instead of re-running the regular expressions; write the
HIGH export; write the example, short, long and top-score listings; return
the report. The report is one aggregate over the feature export, so apart
from the listings' few rows nothing reaches the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules, anomaly_category, anomaly_score
from namesieve.operators.examples import flag_examples_of_features
from namesieve.operators.features import name_features
from namesieve.operators.prevalence import (
    PREVALENCE_COUNTS_SQL,
    PREVALENCE_METRICS,
    flag_predicate,
    percent,
    prevalence_long_sql,
)
from namesieve.operators.scoring import SCORED_FEATURES_SQL, high_priority, rank_top
from namesieve.sources.sinks import read_back, write_parquet

BANDS = ("HIGH", "MEDIUM", "LOW", "NORMAL")


@dataclass(frozen=True)
class AnomalyJobPaths:
    """Where the run writes. Each path is replaced on every run."""

    features: str
    high_priority: str
    examples: str
    short_names: str
    long_names: str
    top_anomalies: str

    @classmethod
    def under(cls, folder: str) -> "AnomalyJobPaths":
        return cls(**{f: os.path.join(folder, f) for f in cls.__dataclass_fields__})


def _first(rows: DataFrame, n: int, key: str, name: str) -> DataFrame:
    return rows.orderBy(F.col(name).asc_nulls_first(), F.col(key).asc()).limit(n)


def _report(scored: DataFrame) -> DataFrame:
    aggregates = [
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(flag_predicate(f)).alias(m) for _, m, f in PREVALENCE_METRICS],
        *[F.count_if(F.col("anomaly_category") == b).alias(b) for b in BANDS],
        F.min(F.when(~F.col("is_empty"), F.col("name_length"))).alias("min_length"),
        F.max(F.when(~F.col("is_empty"), F.col("name_length"))).alias("max_length"),
        F.avg(F.when(~F.col("is_empty"), F.col("name_length"))).alias("avg_length"),
    ]
    wide = scored.agg(*aggregates)
    entries = [f"'{s}', '{m}', CAST(`{m}` AS DOUBLE), TRUE" for s, m, _ in PREVALENCE_METRICS]
    entries += [f"'lengths', '{m}', CAST(`{m}` AS DOUBLE), FALSE" for m in ("min_length", "max_length", "avg_length")]
    entries += [f"'categories', '{b}', CAST(`{b}` AS DOUBLE), TRUE" for b in BANDS]
    entries += ["'totals', 'total_records', CAST(total_records AS DOUBLE), FALSE"]
    stacked = wide.selectExpr(
        "total_records", f"stack({len(entries)}, {', '.join(entries)}) AS (section, metric, value, has_pct)"
    )
    return stacked.select(
        "section",
        "metric",
        "value",
        F.when(F.col("has_pct"), percent(F.col("value"), F.col("total_records"))).alias("pct"),
    )


def run_anomaly_job(
    entries: DataFrame,
    paths: AnomalyJobPaths,
    rules: ScoreRules = DEFAULT_RULES,
    key: str = "entry_id",
    name: str = "name",
    examples_per_flag: int = 5,
    listed: int = 5,
    top_k: int = 10,
) -> DataFrame:
    """Run the anomaly report end to end and return the report rows.

    Report rows are (section, metric, value, pct): the thirteen prevalence
    counts, the length range and mean over non-empty names, the row count of
    each band, and the total row count. Percentages are of all rows and NULL
    for the length and total rows or an empty table.
    """
    spark = entries.sparkSession
    featured = name_features(entries, name)
    write_parquet(featured, paths.features)
    features = read_back(spark, paths.features, featured.schema)

    score = anomaly_score(rules)
    scored = features.withColumn("anomaly_score", score).withColumn(
        "anomaly_category", anomaly_category(F.col("anomaly_score"), rules)
    )
    write_parquet(high_priority(scored, rules), paths.high_priority)

    write_parquet(flag_examples_of_features(features, examples_per_flag, key, name), paths.examples)
    non_empty = features.where(~F.col("is_empty"))
    short = non_empty.where(F.col("name_length") <= 2).select(key, name, "name_length")
    long = features.where(F.col("name_length") > 50).select(key, name, "name_length")
    write_parquet(_first(short, listed, key, name), paths.short_names)
    write_parquet(_first(long, listed, key, name), paths.long_names)

    write_parquet(rank_top(scored, top_k, name, key), paths.top_anomalies)

    return _report(scored)


def _anomaly_job_sql() -> str:
    bands = " UNION ALL ".join(
        f"SELECT 'categories', '{b}', CAST(count(*) FILTER (WHERE anomaly_category = '{b}') AS DOUBLE), "
        f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE anomaly_category = '{b}') "
        f"/ count(*) END FROM s"
        for b in BANDS
    )
    return f"""
WITH s AS ({SCORED_FEATURES_SQL}),
p AS ({prevalence_long_sql(PREVALENCE_COUNTS_SQL, "total_records")})
SELECT section, metric, CAST(count AS DOUBLE) AS value, pct FROM p
UNION ALL SELECT 'lengths', 'min_length', CAST(min(name_length) FILTER (WHERE NOT is_empty) AS DOUBLE), NULL FROM s
UNION ALL SELECT 'lengths', 'max_length', CAST(max(name_length) FILTER (WHERE NOT is_empty) AS DOUBLE), NULL FROM s
UNION ALL SELECT 'lengths', 'avg_length', avg(name_length) FILTER (WHERE NOT is_empty), NULL FROM s
UNION ALL {bands}
UNION ALL SELECT 'totals', 'total_records', CAST(count(*) AS DOUBLE), NULL FROM s"""


NAME_ANOMALY_JOB_SQL = _anomaly_job_sql()
