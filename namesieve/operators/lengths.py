"""Name lengths: statistics, histograms, outliers, padding and frequent values.

Statistics that feed a filter (an outlier bound) are scalar subqueries: Spark
runs the small aggregate once and passes the value into the main plan, with
no join and nothing collected by the caller. Histograms need one scan only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.characters import TRIM_CHARACTERS
from namesieve.operators.features import NAME_FEATURES_SQL, name_features


def non_empty_features(df: DataFrame, name: str = "name") -> DataFrame:
    return name_features(df, name).where(~F.col("is_empty"))


def name_length_stats(df: DataFrame, name: str = "name") -> DataFrame:
    """Shortest, longest and mean trimmed length over non-empty names."""
    return non_empty_features(df, name).agg(
        F.min("name_length").alias("min_length"),
        F.max("name_length").alias("max_length"),
        F.avg("name_length").alias("avg_length"),
    )


def short_names(
    df: DataFrame, max_length: int = 2, keep: Sequence[str] = ("entry_id",), name: str = "name"
) -> DataFrame:
    """Non-empty names of at most ``max_length`` code points, copies kept."""
    rows = non_empty_features(df, name).where(F.col("name_length") <= max_length)
    return rows.select(*keep, name, "name_length")


def long_names(
    df: DataFrame, min_length: int = 50, keep: Sequence[str] = ("entry_id",), name: str = "name"
) -> DataFrame:
    """Names longer than ``min_length`` code points after trimming, copies kept."""
    rows = name_features(df, name).where(F.col("name_length") > min_length)
    return rows.select(*keep, name, "name_length")


def value_counts(values: DataFrame, column: str, label: str) -> DataFrame:
    """Rows per non-NULL value of ``column``, as (label, count); a partial aggregate."""
    return (
        values.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(label))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def integer_histogram(values: DataFrame, column: str, label: str) -> DataFrame:
    """Rows per integer value of ``column`` from its minimum to its maximum.

    NULLs are skipped and values in the range that no row has get 0. The
    table is scanned once: the counts are a partial aggregate (one row per
    distinct value and task is shuffled), and each count row then fills the
    gap up to the next present value. That window runs over the counts
    alone, whose size is the number of distinct values, not of rows.
    """
    counts = value_counts(values, column, label)
    upto = F.coalesce(F.lead(label).over(Window.orderBy(label)) - 1, F.col(label))
    spans = counts.select(F.col(label).alias("present"), "count", upto.alias("upto"))
    filled = spans.select(
        "present", "count", F.explode(F.sequence(F.col("present"), F.col("upto"))).alias(label)
    )
    return filled.select(
        F.col(label).cast("int").alias(label),
        F.when(F.col(label) == F.col("present"), F.col("count")).otherwise(F.lit(0)).alias("count"),
    ).orderBy(label)


def name_length_histogram(df: DataFrame, name: str = "name") -> DataFrame:
    """Non-empty rows per trimmed length, zeros included, shortest to longest."""
    return integer_histogram(non_empty_features(df, name), "name_length", "length")


def upper_bound(values: DataFrame, column: str, k: float) -> Column:
    """Mean + k sample deviations of ``column`` as a scalar subquery (NULL below two values)."""
    stats = values.agg(F.avg(column) + F.lit(float(k)) * F.stddev_samp(column))
    return stats.scalar()


def name_length_outliers(
    df: DataFrame, k: float = 2.0, keep: Sequence[str] = ("entry_id",), name: str = "name"
) -> DataFrame:
    """Non-empty rows whose trimmed length is above mean + k deviations."""
    rows = non_empty_features(df, name)
    bound = upper_bound(rows, "name_length", k)
    return rows.where(F.col("name_length") > bound).select(
        *keep, name, "name_length", bound.alias("bound")
    )


def whitespace_padded_names(df: DataFrame, keep: Sequence[str] = ("entry_id",), name: str = "name") -> DataFrame:
    """Non-blank names with leading or trailing ASCII white space, and how much."""
    raw = F.col(name)
    chars = F.lit(TRIM_CHARACTERS)
    rows = non_empty_features(df, name).where(raw != F.col("name_trimmed"))
    return rows.select(
        *keep,
        name,
        "name_trimmed",
        (F.length(raw) - F.length(F.ltrim(raw, chars))).alias("lead"),
        (F.length(raw) - F.length(F.rtrim(raw, chars))).alias("trail"),
    )


def frequent_name_values(df: DataFrame, k: int = 20, name: str = "name") -> DataFrame:
    """The ``k`` most frequent non-empty trimmed names, ranked by count then value.

    Counting is a partial aggregate, so a value on a large share of rows is
    summed inside each task first; the top-k keeps k rows per task.
    """
    counts = non_empty_features(df, name).groupBy("name_trimmed").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    order = [F.col("row_count").desc(), F.col("name_trimmed").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name_trimmed",
        "row_count",
    )


def approx_distinct_names(
    df: DataFrame, group: str = "source_id", rsd: float = 0.01, name: str = "name"
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty trimmed names per group.

    The sketch has a fixed size per group, so memory does not grow with the
    number of rows or values; ``rsd`` is the relative standard deviation.
    """
    return non_empty_features(df, name).groupBy(group).agg(
        F.approx_count_distinct("name_trimmed", rsd).alias("distinct_names")
    )


QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_name_length_quantiles(
    df: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000, name: str = "name"
) -> DataFrame:
    """Approximate quantiles of trimmed length over non-empty names.

    Each value is a length that occurs; its rank error is at most 1 / accuracy
    of the row count. The sketch is merged across tasks, never sorted globally.
    """
    qs = [float(q) for q in quantiles]
    values = non_empty_features(df, name).agg(
        F.percentile_approx("name_length", qs, accuracy).alias("v")
    )
    zipped = values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v"))).alias("z")
    )
    return zipped.where(F.col("z.v").isNotNull()).select(
        F.col("z.q").alias("q"), F.col("z.v").cast("int").alias("length_value")
    )


NON_EMPTY_SQL = f"SELECT * FROM ({NAME_FEATURES_SQL}) WHERE NOT is_empty"

NAME_LENGTH_STATS_SQL = f"""
SELECT min(name_length) AS min_length, max(name_length) AS max_length,
  avg(name_length) AS avg_length FROM ({NON_EMPTY_SQL})"""

SHORT_NAMES_SQL = f"SELECT entry_id, name, name_length FROM ({NON_EMPTY_SQL}) WHERE name_length <= 2"

LONG_NAMES_SQL = f"SELECT entry_id, name, name_length FROM ({NAME_FEATURES_SQL}) WHERE name_length > 50"

NAME_LENGTH_HISTOGRAM_SQL = f"""
WITH c AS (SELECT name_length AS length, count(*) AS n FROM ({NON_EMPTY_SQL}) GROUP BY 1),
b AS (SELECT CAST(unnest(range(min(length), max(length) + 1)) AS INTEGER) AS length FROM c)
SELECT b.length, coalesce(c.n, 0) AS count FROM b LEFT JOIN c USING (length) ORDER BY b.length"""

NAME_LENGTH_OUTLIERS_SQL = f"""
WITH n AS ({NON_EMPTY_SQL}),
s AS (SELECT avg(name_length) + 2 * stddev_samp(name_length) AS bound FROM n)
SELECT n.entry_id, n.name, n.name_length, s.bound FROM n, s WHERE n.name_length > s.bound"""

WHITESPACE_PADDED_NAMES_SQL = f"""
SELECT entry_id, name, name_trimmed,
  CAST(length(name) - length(ltrim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS INTEGER) AS lead,
  CAST(length(name) - length(rtrim(name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS INTEGER) AS trail
FROM ({NON_EMPTY_SQL}) WHERE name <> name_trimmed"""

FREQUENT_NAME_VALUES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name_trimmed) AS INTEGER) AS rank,
  name_trimmed, count(*) AS row_count
FROM ({NON_EMPTY_SQL}) GROUP BY name_trimmed ORDER BY rank LIMIT 20"""
