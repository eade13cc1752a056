"""How common each name problem is: counts, shares and co-occurrence.

All thirteen counts come from one aggregate over one scan. Spark computes it
as partial counts in every task, so only one small row per task is shuffled
however large the table is. Reshaping to long form happens after the
aggregate, on one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.characters import TITLES
from namesieve.operators.features import NAME_FEATURES_SQL, name_features, name_features_sql

# (section, metric, feature) of the thirteen counts. A row counts when the
# feature is true or, for the three character counts, above zero.
PREVALENCE_METRICS: tuple[tuple[str, str, str], ...] = (
    ("quality", "null_count", "is_null"),
    ("quality", "empty_count", "is_empty"),
    ("scripts", "chinese_count", "has_chinese"),
    ("scripts", "arabic_count", "has_arabic"),
    ("scripts", "cyrillic_count", "has_cyrillic"),
    ("punctuation", "with_periods", "period_count"),
    ("punctuation", "with_hyphens", "hyphen_count"),
    ("punctuation", "with_apostrophes", "apostrophe_count"),
    ("punctuation", "with_titles", "has_title"),
    ("characters", "with_digits", "has_digits"),
    ("characters", "with_special", "has_special_chars"),
    ("characters", "with_accents", "has_accents"),
    ("characters", "purely_alpha", "is_purely_alphabetic"),
)

COUNT_FEATURES = frozenset({"period_count", "hyphen_count", "apostrophe_count"})

METRIC_NAMES = tuple(metric for _, metric, _ in PREVALENCE_METRICS)


def flag_predicate(feature: str, column: Column | None = None) -> Column:
    """The feature as a row flag: the boolean itself, or count > 0."""
    c = F.col(feature) if column is None else column
    return c > 0 if feature in COUNT_FEATURES else c


def flag_predicate_sql(feature: str) -> str:
    return f"{feature} > 0" if feature in COUNT_FEATURES else feature


def prevalence_aggregates() -> list[Column]:
    """``total_records`` and the thirteen counts, as aggregate expressions."""
    counts = [F.count_if(flag_predicate(f)).alias(metric) for _, metric, f in PREVALENCE_METRICS]
    return [F.count(F.lit(1)).alias("total_records"), *counts]


def prevalence_counts(df: DataFrame, name: str = "name", group: Sequence[str] = ()) -> DataFrame:
    """Wide counts: one row (or one per ``group`` value) with total and thirteen counts."""
    featured = name_features(df, name)
    if group:
        return featured.groupBy(*group).agg(*prevalence_aggregates())
    return featured.agg(*prevalence_aggregates())


def percent(count: Column, total: Column) -> Column:
    """100 * count / total as a double, NULL when total is 0."""
    return F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))


def _long_form(wide: DataFrame, keep: Sequence[str], total: str) -> DataFrame:
    entries = ", ".join(
        f"'{section}', '{metric}', `{metric}`" for section, metric, _ in PREVALENCE_METRICS
    )
    stacked = wide.selectExpr(
        *[f"`{c}`" for c in keep],
        f"`{total}`",
        f"stack({len(PREVALENCE_METRICS)}, {entries}) AS (section, metric, count)",
    )
    return stacked.select(
        *keep, "section", "metric", "count", total, percent(F.col("count"), F.col(total)).alias("pct")
    )


def prevalence_report(df: DataFrame, name: str = "name") -> DataFrame:
    """Thirteen rows (section, metric, count, total_records, pct) from one scan."""
    return _long_form(prevalence_counts(df, name), (), "total_records")


def missing_counts(df: DataFrame, name: str = "name") -> DataFrame:
    return prevalence_counts(df, name).select("null_count", "empty_count")


def script_counts(df: DataFrame, name: str = "name") -> DataFrame:
    return prevalence_counts(df, name).select("chinese_count", "arabic_count", "cyrillic_count")


def punctuation_prevalence(df: DataFrame, name: str = "name") -> DataFrame:
    return prevalence_counts(df, name).select(
        "with_periods", "with_hyphens", "with_apostrophes", "with_titles"
    )


def character_prevalence(df: DataFrame, name: str = "name") -> DataFrame:
    return prevalence_counts(df, name).select(
        "with_digits", "with_special", "with_accents", "purely_alpha"
    )


def total_records(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_records"))


def distinct_name_prevalence(df: DataFrame, name: str = "name") -> DataFrame:
    """The thirteen counts over distinct raw name values (NULL is one value).

    The distinct step is a partial aggregate, so a value repeated on a large
    share of rows is collapsed inside each task before anything is shuffled.
    """
    values = df.select(name).distinct()
    wide = prevalence_counts(values, name).withColumnRenamed("total_records", "total_values")
    return _long_form(wide, (), "total_values")


def prevalence_by_group(
    df: DataFrame,
    group: str,
    labels: DataFrame | None = None,
    label_columns: Sequence[str] = (),
    name: str = "name",
) -> DataFrame:
    """Row count and the thirteen counts per ``group`` value (NULL a group of its own).

    ``labels`` is an optional dimension joined on ``group`` after the
    aggregate, so the join sees one row per group instead of one per name.
    """
    wide = prevalence_counts(df, name, (group,))
    if labels is not None:
        wide = wide.join(labels.select(group, *label_columns), group, "left")
    return wide.select(group, *label_columns, "total_records", *METRIC_NAMES)


# The thirteen problem flags tested pairwise, in output order, with their features.
COOCCURRENCE_FLAGS: tuple[tuple[str, str], ...] = (
    ("is_null", "is_null"),
    ("is_empty", "is_empty"),
    ("has_chinese", "has_chinese"),
    ("has_arabic", "has_arabic"),
    ("has_cyrillic", "has_cyrillic"),
    ("has_periods", "period_count"),
    ("has_hyphens", "hyphen_count"),
    ("has_apostrophes", "apostrophe_count"),
    ("has_title", "has_title"),
    ("has_digits", "has_digits"),
    ("has_special_chars", "has_special_chars"),
    ("has_accents", "has_accents"),
    ("is_purely_alphabetic", "is_purely_alphabetic"),
)


def flag_cooccurrence(df: DataFrame, name: str = "name") -> DataFrame:
    """Rows on which each pair of the thirteen flags both hold (78 pairs).

    One aggregate with a count per pair: the work per row is fixed and no
    pair rows are ever generated per input row.
    """
    pairs = list(combinations(COOCCURRENCE_FLAGS, 2))
    aggs = [
        F.count_if(flag_predicate(a) & flag_predicate(b)).alias(f"p{i}")
        for i, ((_, a), (_, b)) in enumerate(pairs)
    ]
    wide = name_features(df, name).agg(*aggs)
    entries = ", ".join(f"'{na}', '{nb}', p{i}" for i, ((na, _), (nb, _)) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {entries}) AS (flag_a, flag_b, rows)")


def title_prefix_counts(df: DataFrame, name: str = "name", titles: Sequence[str] = TITLES) -> DataFrame:
    """Rows whose lower-cased trimmed name starts with each title; always one row per title."""
    lowered = F.lower(F.col("name_trimmed"))
    aggs = [F.count_if(F.startswith(lowered, F.lit(t))).alias(f"t{i}") for i, t in enumerate(titles)]
    wide = name_features(df, name).agg(*aggs)
    entries = ", ".join(f"'{t}', t{i}" for i, t in enumerate(titles))
    return wide.selectExpr(f"stack({len(titles)}, {entries}) AS (title, rows)")


def sampled_prevalence_estimate(
    df: DataFrame, fraction: float, seed: int = 17, name: str = "name"
) -> DataFrame:
    """Estimated counts and percentages from a Bernoulli sample of rows.

    Each row is kept with probability ``fraction``; counts and the total are
    scaled by 1 / fraction. Sampling happens in the scan, so the cost of the
    features and the aggregate shrinks with the fraction.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    report = prevalence_report(sample, name)
    return report.select(
        "section",
        "metric",
        (F.col("count").cast("double") / F.lit(fraction)).alias("est_count"),
        F.col("pct").alias("est_pct"),
    )


def prevalence_long_sql(wide_sql: str, total: str) -> str:
    """DuckDB SQL turning one wide counts row into the thirteen long rows."""
    metrics = ", ".join(metric for _, metric, _ in PREVALENCE_METRICS)
    sections = ", ".join(f"('{s}', '{m}')" for s, m, _ in PREVALENCE_METRICS)
    return f"""
SELECT m.section, u.metric, CAST(u.count AS BIGINT) AS count, u.{total},
  CASE WHEN u.{total} = 0 THEN NULL ELSE CAST(100 * u.count AS DOUBLE) / u.{total} END AS pct
FROM (UNPIVOT ({wide_sql}) ON {metrics} INTO NAME metric VALUE count) AS u
JOIN (VALUES {sections}) AS m(section, metric) ON m.metric = u.metric"""


def wide_counts_sql(features_sql: str, group: str | None = None, total: str = "total_records") -> str:
    """DuckDB SQL of the wide counts over a feature query, optionally per group."""
    select_group = f"{group}, " if group else ""
    group_by = f" GROUP BY {group}" if group else ""
    return f"""
SELECT {select_group}count(*) AS {total},
  count(*) FILTER (WHERE is_null) AS null_count,
  count(*) FILTER (WHERE is_empty) AS empty_count,
  count(*) FILTER (WHERE has_chinese) AS chinese_count,
  count(*) FILTER (WHERE has_arabic) AS arabic_count,
  count(*) FILTER (WHERE has_cyrillic) AS cyrillic_count,
  count(*) FILTER (WHERE period_count > 0) AS with_periods,
  count(*) FILTER (WHERE hyphen_count > 0) AS with_hyphens,
  count(*) FILTER (WHERE apostrophe_count > 0) AS with_apostrophes,
  count(*) FILTER (WHERE has_title) AS with_titles,
  count(*) FILTER (WHERE has_digits) AS with_digits,
  count(*) FILTER (WHERE has_special_chars) AS with_special,
  count(*) FILTER (WHERE has_accents) AS with_accents,
  count(*) FILTER (WHERE is_purely_alphabetic) AS purely_alpha
FROM ({features_sql}){group_by}"""


PREVALENCE_COUNTS_SQL = wide_counts_sql(NAME_FEATURES_SQL)

PREVALENCE_REPORT_SQL = prevalence_long_sql(PREVALENCE_COUNTS_SQL, "total_records")

MISSING_COUNTS_SQL = f"SELECT null_count, empty_count FROM ({PREVALENCE_COUNTS_SQL})"

SCRIPT_COUNTS_SQL = f"SELECT chinese_count, arabic_count, cyrillic_count FROM ({PREVALENCE_COUNTS_SQL})"

PUNCTUATION_PREVALENCE_SQL = f"""
SELECT with_periods, with_hyphens, with_apostrophes, with_titles FROM ({PREVALENCE_COUNTS_SQL})"""

CHARACTER_PREVALENCE_SQL = f"""
SELECT with_digits, with_special, with_accents, purely_alpha FROM ({PREVALENCE_COUNTS_SQL})"""

TOTAL_RECORDS_SQL = "SELECT count(*) AS total_records FROM name_entries"

DISTINCT_NAME_PREVALENCE_SQL = prevalence_long_sql(
    wide_counts_sql(name_features_sql("(SELECT DISTINCT name FROM name_entries)"), total="total_values"),
    "total_values",
)

PREVALENCE_BY_SOURCE_SQL = f"""
SELECT c.source_id, s.source_code, c.total_records, c.null_count, c.empty_count, c.chinese_count,
  c.arabic_count, c.cyrillic_count, c.with_periods, c.with_hyphens, c.with_apostrophes,
  c.with_titles, c.with_digits, c.with_special, c.with_accents, c.purely_alpha
FROM ({wide_counts_sql(NAME_FEATURES_SQL, "source_id")}) AS c
LEFT JOIN name_sources AS s ON s.source_id = c.source_id"""

PREVALENCE_BY_LOCALE_SQL = f"""
SELECT locale, total_records, null_count, empty_count, chinese_count, arabic_count, cyrillic_count,
  with_periods, with_hyphens, with_apostrophes, with_titles, with_digits, with_special, with_accents,
  purely_alpha
FROM ({wide_counts_sql(NAME_FEATURES_SQL, "locale")})"""

TITLE_PREFIX_COUNTS_SQL = f"""
SELECT t.title, count(f.name_trimmed) AS rows
FROM (VALUES ('mr.'), ('mrs.'), ('ms.'), ('dr.'), ('prof.'), ('sr.'), ('jr.')) AS t(title)
LEFT JOIN ({NAME_FEATURES_SQL}) AS f ON starts_with(lower(f.name_trimmed), t.title)
GROUP BY t.title"""

def _flag_cooccurrence_sql() -> str:
    predicates = {flag: flag_predicate_sql(feature) for flag, feature in COOCCURRENCE_FLAGS}
    pairs = list(combinations(predicates, 2))
    counts = ",\n  ".join(
        f"count(*) FILTER (WHERE ({predicates[a]}) AND ({predicates[b]})) AS \"{a}|{b}\""
        for a, b in pairs
    )
    columns = ", ".join(f'"{a}|{b}"' for a, b in pairs)
    return f"""
SELECT split_part(pair, '|', 1) AS flag_a, split_part(pair, '|', 2) AS flag_b, CAST(rows AS BIGINT) AS rows
FROM (UNPIVOT (SELECT {counts} FROM ({NAME_FEATURES_SQL})) ON {columns} INTO NAME pair VALUE rows)"""


FLAG_COOCCURRENCE_SQL = _flag_cooccurrence_sql()
