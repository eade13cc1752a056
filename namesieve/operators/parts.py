"""Profile of names held as first, middle and last parts.

Covers raw part lengths, embedded spaces, middle initials, length statistics
and upper-tail outliers, middle-name patterns, the first-length histogram and
its smoothed density. Bounds reach the outlier filters as scalar subqueries,
and the density is computed from the per-length counts, so no step ever moves
more than one row per distinct length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions import parts as P
from namesieve.functions import single
from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.features import name_features_sql
from namesieve.operators.lengths import integer_histogram, value_counts
from namesieve.operators.prevalence import (
    PREVALENCE_METRICS,
    flag_predicate,
    percent,
    prevalence_long_sql,
    wide_counts_sql,
)
from namesieve.operators.scoring import scored_features, scored_features_sql

# Part label -> column holding it.
PART_COLUMNS: Mapping[str, str] = {
    "first": "first_name",
    "middle": "middle_name",
    "last": "last_name",
}


def part_features(df: DataFrame, columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """Add ``has_space``, the three raw part lengths and ``is_middle_initial``."""
    first, middle, last = (F.col(columns[p]) for p in ("first", "middle", "last"))
    return df.withColumns(
        {
            "has_space": P.has_space(first, middle, last),
            "first_length": P.part_length(first),
            "middle_length": P.part_length(middle),
            "last_length": P.part_length(last),
            "is_middle_initial": P.is_middle_initial(middle),
        }
    )


def name_part_features(df: DataFrame, key: str = "record_id", columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    cols = [columns[p] for p in ("first", "middle", "last")]
    return part_features(df, columns).select(
        key, *cols, "has_space", "first_length", "middle_length", "last_length", "is_middle_initial"
    )


def name_part_preview(
    df: DataFrame, n: int = 10, key: str = "record_id", columns: Mapping[str, str] = PART_COLUMNS
) -> DataFrame:
    """The ``n`` records with the smallest key, with their part features."""
    cols = [columns[p] for p in ("first", "middle", "last")]
    return (
        part_features(df, columns)
        .select(key, *cols, "first_length", "has_space", "is_middle_initial")
        .orderBy(key)
        .limit(n)
    )


def names_with_spaces(df: DataFrame, key: str = "record_id", columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """Records with U+0020 inside any part; false and NULL are left out."""
    cols = [columns[p] for p in ("first", "middle", "last")]
    return part_features(df, columns).where(F.col("has_space")).select(key, *cols)


def part_length_stats(df: DataFrame, columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """Mean and sample deviation of first and last lengths (NULLs skipped)."""
    return part_features(df, columns).agg(
        F.avg("first_length").alias("avg_first_length"),
        F.stddev_samp("first_length").alias("stddev_first_length"),
        F.avg("last_length").alias("avg_last_length"),
        F.stddev_samp("last_length").alias("stddev_last_length"),
    )


def part_outlier_bounds(df: DataFrame, k: float = 2.0, columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """first_bound and last_bound: mean + k deviations; NULL when the deviation is."""
    stats = part_length_stats(df, columns)
    return stats.select(
        (F.col("avg_first_length") + F.lit(float(k)) * F.col("stddev_first_length")).alias("first_bound"),
        (F.col("avg_last_length") + F.lit(float(k)) * F.col("stddev_last_length")).alias("last_bound"),
    )


def _bounds(featured: DataFrame, lengths: Sequence[str], k: float):
    """One scalar subquery holding mean + k deviations of each length column.

    A single struct-valued subquery means one extra scan however many bounds
    are needed; Spark reuses it wherever a field is referenced.
    """
    return featured.agg(
        F.struct(
            *[(F.avg(c) + F.lit(float(k)) * F.stddev_samp(c)).alias(c) for c in lengths]
        )
    ).scalar()


def length_outliers(
    df: DataFrame,
    k: float = 2.0,
    columns: Mapping[str, str] = PART_COLUMNS,
    bounds: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Distinct (first, last, first_length, last_length) of records above a bound.

    Upper tail only, strictly greater, middle names not tested; a NULL bound
    or length never qualifies. Known ``bounds`` of first_length and last_length
    save the scan that finds them.
    """
    featured = part_features(df, columns)
    bounds = bounds or _bounds(featured, ("first_length", "last_length"), k)
    outliers = featured.where(
        F.coalesce(F.col("first_length") > bounds["first_length"], F.lit(False))
        | F.coalesce(F.col("last_length") > bounds["last_length"], F.lit(False))
    )
    return outliers.select(columns["first"], columns["last"], "first_length", "last_length").distinct()


def configurable_length_outliers(
    df: DataFrame,
    parts: Sequence[str] = ("first", "middle", "last"),
    k: float = 2.0,
    key: str = "record_id",
    columns: Mapping[str, str] = PART_COLUMNS,
) -> DataFrame:
    """Records, not deduplicated, with some tested part longer than mean + k deviations."""
    featured = part_features(df, columns)
    lengths = [f"{part}_length" for part in parts]
    bounds = _bounds(featured, lengths, k)
    test = F.lit(False)
    for length in lengths:
        test = test | F.coalesce(F.col(length) > bounds[length], F.lit(False))
    cols = [columns[p] for p in ("first", "middle", "last")]
    return featured.where(test).select(key, *cols, "first_length", "middle_length", "last_length")


def middle_pattern_aggregates(columns: Mapping[str, str]) -> list[Column]:
    middle = F.col(columns["middle"])
    return [
        F.count_if(F.col("is_middle_initial")).alias("middle_initial"),
        F.count_if(middle.isNotNull() & ~F.col("is_middle_initial")).alias("full_middle"),
        F.count_if(middle.isNull()).alias("missing_middle"),
    ]


def middle_name_patterns(df: DataFrame, columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """Always three rows: initials, other non-NULL middle names, and NULLs."""
    return middle_pattern_rows(part_features(df, columns).agg(*middle_pattern_aggregates(columns)))


def middle_pattern_rows(totals: DataFrame) -> DataFrame:
    """One row of middle-name counts as one row per pattern."""
    return totals.selectExpr(
        "stack(3, 'Middle Initial', middle_initial, 'Full Middle Name', full_middle, "
        "'Missing Middle Name', missing_middle) AS (pattern, count)"
    )


def first_length_histogram(df: DataFrame, columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """Records per first-name length from the shortest to the longest, zeros included."""
    return integer_histogram(part_features(df, columns), "first_length", "length")


def length_density(values: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of an integer column, scaled to row counts.

    Bandwidth h = s * n^(-1/5) (Scott's rule) with s the sample deviation and
    n the number of non-NULL values; the grid has ``points`` evenly spaced x
    from the minimum to the maximum. expected_count(x) = sum over lengths l of
    count_l * phi((x - l) / h) / h. No rows when s is NULL or 0.

    The table is scanned once, into per-length counts. n, s and the range
    come from window aggregates over those counts, whose size is the number
    of distinct lengths, and only the counts are expanded over the grid, so
    the work after the scan is points x distinct lengths.
    """
    return density_of_counts(value_counts(values, column, "l").withColumnRenamed("count", "c"), points)


def density_of_counts(counts: DataFrame, points: int = 200) -> DataFrame:
    """``length_density`` from rows (l, c): each length and how often it occurs."""
    whole = Window.partitionBy()
    c, l = F.col("c").cast("double"), F.col("l").cast("double")
    stats = counts.select(
        "l",
        "c",
        F.sum(c).over(whole).alias("n"),
        F.sum(c * l).over(whole).alias("s1"),
        F.sum(c * l * l).over(whole).alias("s2"),
        F.min("l").over(whole).alias("lo"),
        F.max("l").over(whole).alias("hi"),
    )
    n = F.col("n")
    variance = (F.col("s2") - F.col("s1") * F.col("s1") / n) / (n - F.lit(1.0))
    s = F.sqrt(F.greatest(variance, F.lit(0.0)))
    spread = stats.withColumn("s", F.when(n > 1, s)).withColumn("h", F.col("s") * F.pow(n, F.lit(-0.2)))
    grid = spread.where((F.col("s") > 0) & (F.col("hi") > F.col("lo"))).select(
        "l", "c", "lo", "hi", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")
    )
    step = F.lit(float(points - 1))
    x = F.col("lo").cast("double") + F.col("grid_index").cast("double") * (F.col("hi") - F.col("lo")).cast("double") / step
    z = (F.col("x") - F.col("l").cast("double")) / F.col("h")
    term = F.col("c").cast("double") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi)) / F.col("h")
    return (
        grid.withColumn("x", x)
        .groupBy("grid_index", "x")
        .agg(F.sum(term).alias("expected_count"))
        .select(F.col("grid_index").cast("int").alias("grid_index"), "x", "expected_count")
        .orderBy("grid_index")
    )


def first_length_density(df: DataFrame, points: int = 200, columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    return length_density(part_features(df, columns), "first_length", points)


def parts_profile_by_group(df: DataFrame, group: str = "source_id", columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """Per group: records, length statistics and the three middle-name pattern counts."""
    return part_features(df, columns).groupBy(group).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("first_length").alias("avg_first_length"),
        F.stddev_samp("first_length").alias("stddev_first_length"),
        F.avg("last_length").alias("avg_last_length"),
        F.stddev_samp("last_length").alias("stddev_last_length"),
        *middle_pattern_aggregates(columns),
    )


def surname_concentration(
    df: DataFrame, group: str = "source_id", columns: Mapping[str, str] = PART_COLUMNS
) -> DataFrame:
    """Per group: how much of it the single most common last name takes.

    Over records whose last name is not NULL: records, distinct last names
    (exact values), the most common last name (ties go to the smallest value
    in code point order), its record count and its share. A defaulted or
    copied surname shows as a high share. Counting is a partial aggregate
    on (group, last name), so a surname on a large share of the rows is
    summed inside each task; the top name per group is a partial limit.
    """
    last = columns["last"]
    counts = (
        df.where(F.col(last).isNotNull())
        .groupBy(group, last)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_group = counts.groupBy(group).agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_last_names")
    )
    window = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(last).asc())
    top = counts.withColumn("r", F.row_number().over(window)).where(F.col("r") == 1).select(
        group, F.col(last).alias("top_last_name"), F.col("n").alias("top_records")
    )
    joined = per_group.join(top, per_group[group].eqNullSafe(top[group]), "inner")
    return joined.select(
        per_group[group], "records", "distinct_last_names", "top_last_name", "top_records",
        (F.col("top_records") / F.col("records")).alias("top_share"),
    )


def unpivot_parts(df: DataFrame, key: str = "record_id", columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """One row per record and part: (key, part, value). A narrow expand, no shuffle."""
    entries = ", ".join(f"'{p}', `{c}`" for p, c in columns.items())
    return df.selectExpr(f"`{key}`", f"stack({len(columns)}, {entries}) AS (part, value)")


def person_part_scores(
    df: DataFrame, key: str = "record_id", rules: ScoreRules = DEFAULT_RULES, columns: Mapping[str, str] = PART_COLUMNS
) -> DataFrame:
    """Anomaly score and band of each part, scored as a single name."""
    parts = unpivot_parts(df, key, columns)
    return scored_features(parts, "value", rules).select(
        key, "part", "value", "anomaly_score", "anomaly_category"
    )


def person_part_prevalence(df: DataFrame, columns: Mapping[str, str] = PART_COLUMNS) -> DataFrame:
    """The thirteen prevalence rows for each part over all records (39 rows).

    Each part is trimmed and flagged in one projection and all 39 counts are
    one aggregate, so the table is scanned once and never expanded.
    """
    projected = {}
    for part, column in columns.items():
        raw = F.col(column)
        features = single.features_of_trimmed(raw, single.trimmed(raw))
        for _, metric, feature in PREVALENCE_METRICS:
            projected[f"{part}__{metric}"] = flag_predicate(feature, features[feature])
    flags = df.select(*[c.alias(n) for n, c in projected.items()])
    wide = flags.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(F.col(n)).alias(n) for n in projected],
    )
    entries = ", ".join(
        f"'{part}', '{section}', '{metric}', `{part}__{metric}`"
        for part in columns
        for section, metric, _ in PREVALENCE_METRICS
    )
    stacked = wide.selectExpr(
        "total_records", f"stack({len(projected)}, {entries}) AS (part, section, metric, count)"
    )
    return stacked.select(
        "part", "section", "metric", "count", "total_records",
        percent(F.col("count"), F.col("total_records")).alias("pct"),
    )


def part_features_sql(source: str = "person_names") -> str:
    """DuckDB SQL of the part features, used to cross-check the Spark plan."""
    return f"""
SELECT *,
  (contains(first_name, ' ') OR contains(middle_name, ' ') OR contains(last_name, ' ')) AS has_space,
  CAST(length(first_name) AS INTEGER) AS first_length,
  CAST(length(middle_name) AS INTEGER) AS middle_length,
  CAST(length(last_name) AS INTEGER) AS last_length,
  (length(middle_name) = 2 AND substr(middle_name, 2, 1) = '.') AS is_middle_initial
FROM {source}"""


PART_FEATURES_SQL = part_features_sql()

NAME_PART_FEATURES_SQL = f"""
SELECT record_id, first_name, middle_name, last_name, has_space, first_length, middle_length,
  last_length, is_middle_initial FROM ({PART_FEATURES_SQL})"""

NAME_PART_PREVIEW_SQL = f"""
SELECT record_id, first_name, middle_name, last_name, first_length, has_space, is_middle_initial
FROM ({PART_FEATURES_SQL}) ORDER BY record_id LIMIT 10"""

NAMES_WITH_SPACES_SQL = f"""
SELECT record_id, first_name, middle_name, last_name FROM ({PART_FEATURES_SQL}) WHERE has_space"""

PART_LENGTH_STATS_SQL = f"""
SELECT avg(first_length) AS avg_first_length, stddev_samp(first_length) AS stddev_first_length,
  avg(last_length) AS avg_last_length, stddev_samp(last_length) AS stddev_last_length
FROM ({PART_FEATURES_SQL})"""

PART_OUTLIER_BOUNDS_SQL = f"""
SELECT avg_first_length + 2 * stddev_first_length AS first_bound,
  avg_last_length + 2 * stddev_last_length AS last_bound FROM ({PART_LENGTH_STATS_SQL})"""

LENGTH_OUTLIERS_SQL = f"""
SELECT DISTINCT f.first_name, f.last_name, f.first_length, f.last_length
FROM ({PART_FEATURES_SQL}) AS f, ({PART_OUTLIER_BOUNDS_SQL}) AS b
WHERE coalesce(f.first_length > b.first_bound, false) OR coalesce(f.last_length > b.last_bound, false)"""

MIDDLE_NAME_PATTERNS_SQL = f"""
SELECT p.pattern, CASE p.pattern WHEN 'Middle Initial' THEN c.i WHEN 'Full Middle Name' THEN c.f ELSE c.m END AS count
FROM (SELECT count(*) FILTER (WHERE is_middle_initial) AS i,
        count(*) FILTER (WHERE middle_name IS NOT NULL AND NOT is_middle_initial) AS f,
        count(*) FILTER (WHERE middle_name IS NULL) AS m FROM ({PART_FEATURES_SQL})) AS c,
  (VALUES ('Middle Initial'), ('Full Middle Name'), ('Missing Middle Name')) AS p(pattern)"""

FIRST_LENGTH_HISTOGRAM_SQL = f"""
WITH c AS (SELECT first_length AS length, count(*) AS n FROM ({PART_FEATURES_SQL})
           WHERE first_length IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(unnest(range(min(length), max(length) + 1)) AS INTEGER) AS length FROM c)
SELECT b.length, coalesce(c.n, 0) AS count FROM b LEFT JOIN c USING (length) ORDER BY b.length"""

FIRST_LENGTH_DENSITY_SQL = f"""
WITH f AS (SELECT first_length AS l FROM ({PART_FEATURES_SQL}) WHERE first_length IS NOT NULL),
c AS (SELECT l, count(*) AS c FROM f GROUP BY l),
s AS (SELECT count(*) AS n, stddev_samp(l) AS s, min(l) AS lo, max(l) AS hi FROM f),
g AS (SELECT CAST(i AS INTEGER) AS grid_index, s.lo + i * (s.hi - s.lo) / 199.0 AS x,
        s.s * pow(s.n, -0.2) AS h
      FROM s, range(0, 200) AS t(i) WHERE s.s > 0)
SELECT g.grid_index, g.x,
  sum(c.c * exp(-0.5 * ((g.x - c.l) / g.h) * ((g.x - c.l) / g.h)) / sqrt(2 * pi()) / g.h) AS expected_count
FROM g, c GROUP BY g.grid_index, g.x ORDER BY g.grid_index"""

CONFIGURABLE_LENGTH_OUTLIERS_SQL = f"""
WITH f AS ({PART_FEATURES_SQL}),
b AS (SELECT avg(first_length) + 2 * stddev_samp(first_length) AS fb,
        avg(middle_length) + 2 * stddev_samp(middle_length) AS mb,
        avg(last_length) + 2 * stddev_samp(last_length) AS lb FROM f)
SELECT record_id, first_name, middle_name, last_name, first_length, middle_length, last_length
FROM f, b
WHERE coalesce(first_length > fb, false) OR coalesce(middle_length > mb, false)
   OR coalesce(last_length > lb, false)"""

PARTS_PROFILE_BY_SOURCE_SQL = f"""
SELECT source_id, count(*) AS records,
  avg(first_length) AS avg_first_length, stddev_samp(first_length) AS stddev_first_length,
  avg(last_length) AS avg_last_length, stddev_samp(last_length) AS stddev_last_length,
  count(*) FILTER (WHERE is_middle_initial) AS middle_initial,
  count(*) FILTER (WHERE middle_name IS NOT NULL AND NOT is_middle_initial) AS full_middle,
  count(*) FILTER (WHERE middle_name IS NULL) AS missing_middle
FROM ({PART_FEATURES_SQL}) GROUP BY source_id"""


def parts_profile_metrics_sql(source: str = "person_names") -> str:
    """DuckDB SQL of the name-parts run's metric rows over ``source``."""
    features = part_features_sql(source)
    return f"""
WITH f AS ({features}),
s AS (SELECT avg(first_length) AS a1, stddev_samp(first_length) AS s1,
        avg(last_length) AS a2, stddev_samp(last_length) AS s2,
        count(*) FILTER (WHERE has_space) AS sp,
        count(*) FILTER (WHERE is_middle_initial) AS mi,
        count(*) FILTER (WHERE middle_name IS NOT NULL AND NOT is_middle_initial) AS fm,
        count(*) FILTER (WHERE middle_name IS NULL) AS mm, count(*) AS n FROM f),
o AS (SELECT count(*) AS pairs FROM (
        SELECT DISTINCT f.first_name, f.last_name, f.first_length, f.last_length FROM f, s
        WHERE coalesce(f.first_length > s.a1 + 2 * s.s1, false)
           OR coalesce(f.last_length > s.a2 + 2 * s.s2, false)))
SELECT metric, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'avg_first_length' AS metric, a1 AS value FROM s
  UNION ALL SELECT 'stddev_first_length', s1 FROM s
  UNION ALL SELECT 'avg_last_length', a2 FROM s
  UNION ALL SELECT 'stddev_last_length', s2 FROM s
  UNION ALL SELECT 'first_bound', a1 + 2 * s1 FROM s
  UNION ALL SELECT 'last_bound', a2 + 2 * s2 FROM s
  UNION ALL SELECT 'outlier_pairs', pairs FROM o
  UNION ALL SELECT 'space_records', sp FROM s
  UNION ALL SELECT 'middle_initial', mi FROM s
  UNION ALL SELECT 'full_middle_name', fm FROM s
  UNION ALL SELECT 'missing_middle_name', mm FROM s
  UNION ALL SELECT 'records', n FROM s)"""


NAME_PARTS_PROFILE_JOB_SQL = parts_profile_metrics_sql()

SURNAME_CONCENTRATION_SQL = """
WITH c AS (
  SELECT source_id, last_name, count(*) AS n FROM person_names WHERE last_name IS NOT NULL
  GROUP BY source_id, last_name
), t AS (
  SELECT source_id, last_name, n,
    row_number() OVER (PARTITION BY source_id ORDER BY n DESC, last_name) AS r FROM c
)
SELECT g.source_id, g.records, g.distinct_last_names, t.last_name AS top_last_name, t.n AS top_records,
  t.n / g.records AS top_share
FROM (SELECT source_id, sum(n) AS records, count(*) AS distinct_last_names FROM c GROUP BY source_id) AS g
JOIN t ON t.source_id = g.source_id AND t.r = 1"""


def _unpivoted_parts_sql() -> str:
    return """(
  SELECT record_id, 'first' AS part, first_name AS value FROM person_names
  UNION ALL SELECT record_id, 'middle', middle_name FROM person_names
  UNION ALL SELECT record_id, 'last', last_name FROM person_names)"""


PERSON_PART_SCORES_SQL = f"""
SELECT record_id, part, value, anomaly_score, anomaly_category
FROM ({scored_features_sql(_unpivoted_parts_sql(), "value")})"""


def _person_part_prevalence_sql() -> str:
    selects = []
    for part in PART_COLUMNS:
        source = f"(SELECT value FROM {_unpivoted_parts_sql()} WHERE part = '{part}')"
        wide = wide_counts_sql(name_features_sql(source, "value"))
        selects.append(f"SELECT '{part}' AS part, * FROM ({prevalence_long_sql(wide, 'total_records')})")
    return "\nUNION ALL ".join(selects)


PERSON_PART_PREVALENCE_SQL = _person_part_prevalence_sql()
