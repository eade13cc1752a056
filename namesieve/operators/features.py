"""Feature projections over a table with one name column.

Every operator is a plain ``DataFrame -> DataFrame`` function built from native
expressions: the table is read once, the name is trimmed once, and all flags
are computed in one projection. Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions import single
from namesieve.functions.single import FEATURE_COLUMNS


def name_features(df: DataFrame, name: str = "name") -> DataFrame:
    """Add the fifteen single-name features after all input columns."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    with_trim = df.withColumn("name_trimmed", single.trimmed(F.col(name)))
    return with_trim.withColumns(
        single.features_of_trimmed(F.col(name), F.col("name_trimmed"))
    )


def select_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = ("entry_id", "name"),
    name: str = "name",
) -> DataFrame:
    """The ``keep`` columns followed by the chosen features."""
    unknown = [f for f in features if f not in FEATURE_COLUMNS]
    if unknown:
        raise ValueError(f"unknown features {unknown}")
    return name_features(df, name).select(*keep, *features)


def name_cleaning(df: DataFrame, keep: Sequence[str] = ("entry_id", "name"), name: str = "name") -> DataFrame:
    """Trimmed name, NULL and empty flags and trimmed length."""
    return select_features(df, ("name_trimmed", "is_null", "is_empty", "name_length"), keep, name)


def script_flags(df: DataFrame, keep: Sequence[str] = ("entry_id", "name"), name: str = "name") -> DataFrame:
    """Chinese, Arabic and Cyrillic flags."""
    return select_features(df, ("has_chinese", "has_arabic", "has_cyrillic"), keep, name)


def character_flags(df: DataFrame, keep: Sequence[str] = ("entry_id", "name"), name: str = "name") -> DataFrame:
    """Digit, symbol and accent flags, and the purely alphabetic flag."""
    return select_features(
        df, ("has_digits", "has_special_chars", "has_accents", "is_purely_alphabetic"), keep, name
    )


def punctuation_features(df: DataFrame, keep: Sequence[str] = ("entry_id", "name"), name: str = "name") -> DataFrame:
    """Period, hyphen and apostrophe counts and the leading-title flag."""
    return select_features(
        df, ("period_count", "hyphen_count", "apostrophe_count", "has_title"), keep, name
    )


def name_features_sql(source: str = "name_entries", name: str = "name") -> str:
    """DuckDB SQL computing the same features, used to cross-check the Spark plan."""
    return f"""
SELECT *,
  {name} IS NULL AS is_null,
  coalesce(length(name_trimmed) = 0, true) AS is_empty,
  CAST(length(name_trimmed) AS INTEGER) AS name_length,
  coalesce(regexp_matches(name_trimmed, '[\\x{{4E00}}-\\x{{9FFF}}]'), false) AS has_chinese,
  coalesce(regexp_matches(name_trimmed, '[\\x{{0600}}-\\x{{06FF}}]'), false) AS has_arabic,
  coalesce(regexp_matches(name_trimmed, '[\\x{{0400}}-\\x{{04FF}}]'), false) AS has_cyrillic,
  coalesce(regexp_matches(name_trimmed, '\\p{{Nd}}'), false) AS has_digits,
  coalesce(regexp_matches(name_trimmed,
    '[\\x21-\\x26\\x28-\\x2B\\x2F\\x3A-\\x40\\x5B-\\x5F\\x7B-\\x7D]'), false) AS has_special_chars,
  coalesce(CAST(length(name_trimmed) - length(replace(name_trimmed, '.', '')) AS INTEGER), 0) AS period_count,
  coalesce(CAST(length(name_trimmed) - length(replace(name_trimmed, '-', '')) AS INTEGER), 0) AS hyphen_count,
  coalesce(CAST(length(name_trimmed) - length(replace(name_trimmed, chr(39), '')) AS INTEGER), 0) AS apostrophe_count,
  coalesce(starts_with(lower(name_trimmed), 'mr.') OR starts_with(lower(name_trimmed), 'mrs.')
    OR starts_with(lower(name_trimmed), 'ms.') OR starts_with(lower(name_trimmed), 'dr.')
    OR starts_with(lower(name_trimmed), 'prof.') OR starts_with(lower(name_trimmed), 'sr.')
    OR starts_with(lower(name_trimmed), 'jr.'), false) AS has_title,
  coalesce(regexp_matches(name_trimmed,
    '[\\xC0-\\xC5\\xC7-\\xCF\\xD1-\\xD6\\xD9-\\xDD\\xE0-\\xE5\\xE7-\\xEF\\xF1-\\xF6\\xF9-\\xFD\\xFF\\x{{0178}}]'),
    false) AS has_accents,
  coalesce(regexp_matches(name_trimmed, '\\A[A-Za-z ]+\\z'), false) AS is_purely_alphabetic
FROM (
  SELECT *, trim({name}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS name_trimmed
  FROM {source}
)"""


NAME_FEATURES_SQL = name_features_sql()

NAME_CLEANING_SQL = f"""
SELECT entry_id, name, name_trimmed, is_null, is_empty, name_length FROM ({NAME_FEATURES_SQL})"""

SCRIPT_FLAGS_SQL = f"""
SELECT entry_id, name, has_chinese, has_arabic, has_cyrillic FROM ({NAME_FEATURES_SQL})"""

CHARACTER_FLAGS_SQL = f"""
SELECT entry_id, name, has_digits, has_special_chars, has_accents, is_purely_alphabetic
FROM ({NAME_FEATURES_SQL})"""

PUNCTUATION_FEATURES_SQL = f"""
SELECT entry_id, name, period_count, hyphen_count, apostrophe_count, has_title FROM ({NAME_FEATURES_SQL})"""
