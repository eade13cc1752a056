"""Example rows for each problem flag, from one pass over the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.operators.features import NAME_FEATURES_SQL, name_features

# (flag, SQL predicate, column shown as count_value or None) of the listed flags.
EXAMPLE_FLAGS: tuple[tuple[str, str, str | None], ...] = (
    ("chinese", "has_chinese", None),
    ("arabic", "has_arabic", None),
    ("periods", "period_count > 0", "period_count"),
    ("hyphens", "hyphen_count > 0", "hyphen_count"),
    ("apostrophes", "apostrophe_count > 0", "apostrophe_count"),
    ("digits", "has_digits", None),
    ("special", "has_special_chars", None),
    ("accents", "has_accents", None),
)


def flag_examples(df: DataFrame, n: int = 5, key: str = "entry_id", name: str = "name") -> DataFrame:
    """Up to ``n`` example rows per flag, ordered by raw name then ``key``."""
    return flag_examples_of_features(name_features(df, name), n, key, name)


def flag_examples_of_features(
    featured: DataFrame, n: int = 5, key: str = "entry_id", name: str = "name"
) -> DataFrame:
    """:func:`flag_examples` over a table that already carries the features.

    Each row is expanded into one row per flag it carries (at most eight) and
    ranked within its flag. ``row_number() <= n`` is planned as a per-task
    limit before the shuffle, so however many rows carry a flag, each task
    sends at most n of them per flag.
    """
    tagged = F.array(
        *[
            F.when(
                F.expr(predicate),
                F.struct(
                    F.lit(flag).alias("flag"),
                    (F.col(count) if count else F.lit(None).cast("int")).alias("count_value"),
                ),
            )
            for flag, predicate, count in EXAMPLE_FLAGS
        ]
    )
    exploded = featured.select(
        key, name, F.explode(F.filter(tagged, lambda t: t.isNotNull())).alias("t")
    ).select(key, name, F.col("t.flag").alias("flag"), F.col("t.count_value").alias("count_value"))
    window = Window.partitionBy("flag").orderBy(F.col(name).asc(), F.col(key).asc())
    ranked = exploded.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= n).select(
        "flag", F.col("rank").cast("int").alias("rank"), key, name, "count_value"
    )


def _flag_examples_sql() -> str:
    parts = []
    for flag, predicate, count in EXAMPLE_FLAGS:
        value = count if count else "CAST(NULL AS INTEGER)"
        parts.append(
            f"SELECT '{flag}' AS flag, entry_id, name, {value} AS count_value FROM f WHERE {predicate}"
        )
    union = "\n  UNION ALL ".join(parts)
    return f"""
WITH f AS ({NAME_FEATURES_SQL}), t AS (
  {union}
)
SELECT flag, CAST(rank AS INTEGER) AS rank, entry_id, name, count_value FROM (
  SELECT *, row_number() OVER (PARTITION BY flag ORDER BY name, entry_id) AS rank FROM t
) WHERE rank <= 5"""


FLAG_EXAMPLES_SQL = _flag_examples_sql()
