"""Values that stand in for a name or don't fit what the row says about itself."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.single import trimmed
from namesieve.operators.features import name_features

#: Values typed where no name was known, in lower case.
PLACEHOLDERS = ("n/a", "unknown", "none", "null", "tbd", "test", "test test", "asdf", "no name", "-", ".", "?")

#: Languages written in each script beside Latin.
SCRIPT_LANGUAGES = {
    "chinese": ("zh", "ja", "ko"),
    "arabic": ("ar", "fa", "ur", "ps"),
    "cyrillic": ("ru", "uk", "be", "bg", "mk", "sr", "kk", "ky", "mn", "tg"),
}


def _lowered(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def is_placeholder(trimmed_name: Column, placeholders: Sequence[str] = PLACEHOLDERS) -> Column:
    """A listed value, or one character three or more times; the case of A to Z doesn't matter."""
    value = _lowered(trimmed_name)
    return value.isin(*placeholders) | ((F.length(value) >= 3) & (F.replace(value, F.left(value, F.lit(1)), F.lit("")) == ""))


def placeholder_values(
    df: DataFrame, group: str = "source_id", name: str = "name", placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """Rows per group and placeholder: a listed value, or one character three or more times.

    Outer white space and the case of A to Z don't matter. NULL groups count
    together; NULL and blank names are no placeholders.
    """
    values = df.select(group, _lowered(trimmed(F.col(name))).alias("placeholder"))
    found = values.where(is_placeholder(F.col("placeholder"), placeholders))
    return found.groupBy(group, "placeholder").agg(F.count("*").alias("row_count"))


def locale_script_mismatch(
    df: DataFrame,
    keep: Sequence[str] = ("entry_id", "source_id", "locale", "name"),
    name: str = "name",
    locale: str = "locale",
    languages: Mapping[str, Sequence[str]] = SCRIPT_LANGUAGES,
) -> DataFrame:
    """Rows whose name has a script that the language of their locale isn't written in.

    The language is what precedes the first - or _ of the locale. Rows without a
    locale and names in Latin script alone are never listed.
    """
    language = F.lower(F.regexp_extract(F.col(locale), "^[^-_]*", 0))
    unexpected = [F.when(F.col(f"has_{s}") & ~language.isin(*spoken), s) for s, spoken in languages.items()]
    found = name_features(df, name).where(trimmed(F.col(locale)) != "").select(
        *keep, F.concat_ws(",", *unexpected).alias("unexpected_scripts")
    )
    return found.where(F.col("unexpected_scripts") != "")


PLACEHOLDER_VALUES_SQL = f"""
SELECT source_id, placeholder, count(*) AS row_count
FROM (SELECT source_id, translate(trim(name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS placeholder FROM name_entries)
WHERE placeholder IN ({", ".join(f"'{p}'" for p in PLACEHOLDERS)})
  OR (length(placeholder) >= 3 AND placeholder = repeat(left(placeholder, 1), length(placeholder)))
GROUP BY ALL"""

LOCALE_SCRIPT_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT entry_id, source_id, locale, name, concat_ws(',', {", ".join(
    f"CASE WHEN regexp_matches(name, '[{{}}]') AND language NOT IN ({', '.join(repr(x) for x in spoken)}) THEN '{s}' END".format(block)
    for (s, spoken), block in zip(SCRIPT_LANGUAGES.items(), (r"\x{4E00}-\x{9FFF}", r"\x{0600}-\x{06FF}", r"\x{0400}-\x{04FF}"))
  )}) AS unexpected_scripts
  FROM (SELECT *, lower(regexp_extract(locale, '^[^-_]*')) AS language FROM name_entries WHERE trim(locale) <> ''))
WHERE unexpected_scripts <> ''"""
