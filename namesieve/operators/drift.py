"""Name problems that became more or less common in a source from one week to the next.

Entries are reduced to counts per source and load week in one partial
aggregate. Comparing a week with those before it then works on these counts
alone, one row per source and week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.operators.entries import distinct_entries, utc_date
from namesieve.operators.features import name_features, name_features_sql
from namesieve.operators.prevalence import METRIC_NAMES, PREVALENCE_METRICS, prevalence_aggregates, wide_counts_sql


def source_quality_drift(
    entries: DataFrame, group: str = "source_id", baseline_weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Per group, load week and name problem: its share, the share before, and whether it drifted.

    Weeks start on Monday in UTC. The baseline is all entries of the
    ``baseline_weeks`` calendar weeks before. z is the two-proportion test
    statistic, NULL without a baseline or if no entry or every entry has the
    problem; a problem drifted if z is beyond ``threshold`` either way. A NULL
    group is a group of its own. Copies of an entry count once.
    """
    week = F.trunc(utc_date(F.col("loaded_at")), "week")
    featured = name_features(entries, "name").withColumn("week", week)
    unique = distinct_entries(featured.select("entry_id", group, "week", *[f for _, _, f in PREVALENCE_METRICS]))
    weekly = unique.groupBy(group, "week").agg(*prevalence_aggregates())

    day = F.unix_date("week").cast("bigint")
    before = Window.partitionBy(group).orderBy(day).rangeBetween(-7 * baseline_weeks, -7)
    totals = {f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("total_records", *METRIC_NAMES)}
    metrics = ", ".join(f"'{m}', `{m}`, `{m}_before`" for m in METRIC_NAMES)
    counted = weekly.withColumns(totals).selectExpr(
        f"`{group}`",
        "week",
        "total_records AS entries",
        "total_records_before AS baseline_entries",
        f"stack({len(METRIC_NAMES)}, {metrics}) AS (metric, n, n_before)",
    )
    n, entries_, baseline = F.col("n"), F.col("entries"), F.col("baseline_entries")
    both = (n + F.col("n_before")) / (entries_ + baseline)
    error = F.sqrt(both * (1 - both) * (1 / entries_ + F.try_divide(F.lit(1), baseline)))
    shares = counted.withColumns({"share": n / entries_, "baseline_share": F.try_divide("n_before", "baseline_entries")})
    return shares.withColumn("z", F.try_divide(F.col("share") - F.col("baseline_share"), error)).select(
        group, "week", "metric", "entries", "share", "baseline_entries", "baseline_share", "z",
        F.coalesce(F.abs("z") > threshold, F.lit(False)).alias("drifted"),
    )


_WEEKLY_ENTRIES_SQL = """(
  SELECT DISTINCT *, CAST(date_trunc('week', timezone('UTC', loaded_at)) AS DATE) AS week FROM name_entries)"""

SOURCE_QUALITY_DRIFT_SQL = f"""
WITH c AS ({wide_counts_sql(name_features_sql(_WEEKLY_ENTRIES_SQL), "source_id, week")}),
m AS (SELECT * FROM (UNPIVOT c ON {", ".join(METRIC_NAMES)} INTO NAME metric VALUE n)),
b AS (
  SELECT m.source_id, m.week, m.metric, m.total_records AS entries, m.n,
    coalesce(sum(o.total_records), 0) AS baseline_entries, coalesce(sum(o.n), 0) AS baseline_n
  FROM m LEFT JOIN m AS o ON o.source_id IS NOT DISTINCT FROM m.source_id AND o.metric = m.metric
    AND o.week BETWEEN m.week - 28 AND m.week - 7
  GROUP BY ALL
), s AS (
  SELECT *, n / entries AS share, baseline_n / nullif(baseline_entries, 0) AS baseline_share,
    (n + baseline_n) / (entries + baseline_entries) AS q FROM b
), t AS (
  SELECT *, (share - baseline_share)
    / nullif(sqrt(q * (1 - q) * (1 / entries + 1 / nullif(baseline_entries, 0))), 0) AS z FROM s
)
SELECT source_id, week, metric, entries, share, CAST(baseline_entries AS BIGINT) AS baseline_entries,
  baseline_share, z, coalesce(abs(z) > 3, false) AS drifted FROM t"""
