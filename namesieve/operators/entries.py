"""Entry-level operations: redelivered copies, validation and per-entry breakdowns.

Copies of an entry are identical rows, so removing them is a ``distinct``
over the columns an operator needs. Spark plans it as a hash aggregate with
a partial step in every task, which folds copies together before the
shuffle even if one id were repeated on a large share of the rows.
Operators that need one row per entry score first and keep only small
columns before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.scoring import SCORED_FEATURES_SQL, scored_features, scored_features_sql
from namesieve.sources.tables import bounded_broadcast


def redelivered_entries(df: DataFrame, key: str = "entry_id") -> DataFrame:
    """Ids carried by two or more rows, with the number of rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def distinct_entries(df: DataFrame) -> DataFrame:
    """One row per entry, for rows in which equal entry ids mean identical rows.

    ``distinct`` keys a hash aggregate on the projected columns. Unlike
    ``dropDuplicates`` on the id, whose ``first`` of string columns forces a
    sort-based aggregate on both sides of the shuffle, it needs no sort.
    """
    return df.distinct()


def scored_entries(
    df: DataFrame, columns: tuple[str, ...], key: str = "entry_id", rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """One scored row per distinct entry with ``key``, ``columns``, score and band.

    Scoring happens before deduplication, so only the named columns are shuffled.
    """
    scored = scored_features(df, "name", rules).select(
        key, *[c for c in columns if c != key], "anomaly_score", "anomaly_category"
    )
    return distinct_entries(scored)


def validate_entries(entries: DataFrame, sources: DataFrame, max_sources: int = 100_000) -> DataFrame:
    """Distinct entries with a ``reason`` column: NULL for valid rows, else the first failure.

    Reasons, in order: missing_source (NULL source id), unknown_source (not
    among ``sources``), time_order (entered after it was loaded). The source
    list is broadcast only when it holds at most ``max_sources`` ids;
    otherwise Spark plans a shuffle join.
    """
    known = bounded_broadcast(
        sources.select(F.col("source_id").alias("_known_source")).distinct(), max_sources
    )
    unique = distinct_entries(entries)
    joined = unique.join(known, unique["source_id"] == known["_known_source"], "left")
    reason = (
        F.when(F.col("source_id").isNull(), F.lit("missing_source"))
        .when(F.col("_known_source").isNull(), F.lit("unknown_source"))
        .when(F.col("entered_at") > F.col("loaded_at"), F.lit("time_order"))
    )
    return joined.withColumn("reason", reason).drop("_known_source")


def valid_entries(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("reason")


def quarantined_entries(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("entry_id", "source_id", "reason")


def anomaly_share_by_group(df: DataFrame, group: str = "source_id", rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Rows per (group, band) and their share of the group's rows; copies counted."""
    counts = (
        scored_features(df, "name", rules)
        .groupBy(group, "anomaly_category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy(group))
    return counts.select(
        group, "anomaly_category", "count", (F.col("count") / total).alias("share")
    )


def source_quality_ranking(
    entries: DataFrame, sources: DataFrame, rules: ScoreRules = DEFAULT_RULES, max_sources: int = 100_000
) -> DataFrame:
    """Registered sources ranked by the share of their distinct entries in HIGH.

    Entries are scored and reduced to one row per id, counted per source, and
    only then joined to the source list, so the join sees one row per source.
    Ties share a rank (1 + sources with a strictly larger share).
    """
    unique = scored_entries(entries, ("source_id",), rules=rules)
    per_source = unique.where(F.col("source_id").isNotNull()).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("anomaly_category") == "HIGH").alias("high_count"),
    )
    registered = bounded_broadcast(sources.select("source_id", "source_code"), max_sources)
    joined = per_source.join(registered, "source_id", "inner")
    share = joined.withColumn("high_share", F.col("high_count") / F.col("entries"))
    rank = F.rank().over(Window.orderBy(F.col("high_share").desc()))
    return share.select(
        "source_id", "source_code", "entries", "high_count", "high_share", rank.cast("int").alias("rank")
    )


def late_arrival_profile(entries: DataFrame, group: str = "source_id", lateness_hours: float = 2.0) -> DataFrame:
    """Per group: distinct entries, how many were loaded more than ``lateness_hours``
    after they were entered, their share, and the mean and largest delay in hours.

    A NULL group is a group of its own. The delay is loaded_at - entered_at;
    a negative delay (loaded before it was entered) is kept as it is.
    """
    delay = (F.unix_micros("loaded_at") - F.unix_micros("entered_at")) / F.lit(3_600_000_000.0)
    unique = distinct_entries(entries.select("entry_id", group, "entered_at", "loaded_at"))
    per_group = unique.withColumn("delay_hours", delay).groupBy(group).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("delay_hours") > F.lit(float(lateness_hours))).alias("late_entries"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
    return per_group.select(
        group, "entries", "late_entries", (F.col("late_entries") / F.col("entries")).alias("late_share"),
        "avg_delay_hours", "max_delay_hours",
    )


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_anomaly_trend(entries: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Per UTC day of entry: distinct entries, entries per band and the HIGH share."""
    unique = scored_entries(entries, ("entered_at",), rules=rules)
    daily = unique.groupBy(utc_date(F.col("entered_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        *[
            F.count_if(F.col("anomaly_category") == band).alias(band.lower())
            for band in ("HIGH", "MEDIUM", "LOW", "NORMAL")
        ],
    )
    return daily.withColumn("high_share", F.col("high") / F.col("entries")).orderBy("day")


def review_outcome_by_category(
    entries: DataFrame, reviews: DataFrame, rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """Reviews, invalid reviews and invalid share per band of the reviewed entry.

    Reviews are first summed per entry, so the join with the distinct scored
    entries carries one row per reviewed entry instead of one per review.
    """
    per_entry = reviews.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("is_invalid")).alias("invalid_reviews"),
    )
    unique = scored_entries(entries, (), rules=rules)
    joined = per_entry.join(unique, "entry_id", "inner")
    per_band = joined.groupBy("anomaly_category").agg(
        F.sum("reviews").alias("reviews"), F.sum("invalid_reviews").alias("invalid_reviews")
    )
    return per_band.withColumn("invalid_share", F.col("invalid_reviews") / F.col("reviews"))


DISTINCT_SCORED_ENTRIES_SQL = scored_features_sql("(SELECT DISTINCT * FROM name_entries)")

LATE_ARRIVAL_PROFILE_SQL = """
WITH e AS (
  SELECT DISTINCT entry_id, source_id, entered_at, loaded_at FROM name_entries
), d AS (
  SELECT source_id, (epoch_us(loaded_at) - epoch_us(entered_at)) / 3600000000.0 AS delay_hours FROM e
)
SELECT source_id, count(*) AS entries, count(*) FILTER (WHERE delay_hours > 2) AS late_entries,
  count(*) FILTER (WHERE delay_hours > 2) / count(*) AS late_share,
  avg(delay_hours) AS avg_delay_hours, max(delay_hours) AS max_delay_hours
FROM d GROUP BY source_id"""

REDELIVERED_ENTRIES_SQL = """
SELECT entry_id, count(*) AS copies FROM name_entries GROUP BY entry_id HAVING count(*) >= 2"""

ANOMALY_SHARE_BY_SOURCE_SQL = f"""
SELECT source_id, anomaly_category, count(*) AS count,
  count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS share
FROM ({SCORED_FEATURES_SQL}) GROUP BY source_id, anomaly_category"""

SOURCE_QUALITY_RANKING_SQL = f"""
WITH e AS ({DISTINCT_SCORED_ENTRIES_SQL}),
p AS (
  SELECT e.source_id, s.source_code, count(*) AS entries,
    count(*) FILTER (WHERE anomaly_category = 'HIGH') AS high_count
  FROM e JOIN name_sources AS s ON s.source_id = e.source_id GROUP BY e.source_id, s.source_code
)
SELECT source_id, source_code, entries, high_count, high_count / entries AS high_share,
  CAST(rank() OVER (ORDER BY high_count / entries DESC) AS INTEGER) AS rank FROM p"""

DAILY_ANOMALY_TREND_SQL = f"""
SELECT CAST(timezone('UTC', entered_at) AS DATE) AS day, count(*) AS entries,
  count(*) FILTER (WHERE anomaly_category = 'HIGH') AS high,
  count(*) FILTER (WHERE anomaly_category = 'MEDIUM') AS medium,
  count(*) FILTER (WHERE anomaly_category = 'LOW') AS low,
  count(*) FILTER (WHERE anomaly_category = 'NORMAL') AS normal,
  count(*) FILTER (WHERE anomaly_category = 'HIGH') / count(*) AS high_share
FROM ({DISTINCT_SCORED_ENTRIES_SQL}) GROUP BY 1 ORDER BY 1"""

REVIEW_OUTCOME_BY_CATEGORY_SQL = f"""
SELECT e.anomaly_category, count(*) AS reviews,
  count(*) FILTER (WHERE r.is_invalid) AS invalid_reviews,
  count(*) FILTER (WHERE r.is_invalid) / count(*) AS invalid_share
FROM name_reviews AS r JOIN ({DISTINCT_SCORED_ENTRIES_SQL}) AS e ON e.entry_id = r.entry_id
GROUP BY e.anomaly_category"""

_VALIDATED_SQL = """
SELECT e.*, CASE WHEN e.source_id IS NULL THEN 'missing_source'
  WHEN s.source_id IS NULL THEN 'unknown_source'
  WHEN e.entered_at > e.loaded_at THEN 'time_order' END AS reason
FROM (SELECT DISTINCT * FROM name_entries) AS e
LEFT JOIN (SELECT DISTINCT source_id FROM name_sources) AS s ON s.source_id = e.source_id"""

VALIDATED_ENTRY_LOAD_SQL = f"""
SELECT entry_id, source_id, name, locale, entered_at, loaded_at FROM ({_VALIDATED_SQL}) WHERE reason IS NULL"""

ENTRY_QUARANTINE_SQL = f"""
SELECT entry_id, source_id, reason FROM ({_VALIDATED_SQL}) WHERE reason IS NOT NULL"""
