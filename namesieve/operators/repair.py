"""Repairing raw names: composed letters, single spaces, titles split off, placeholders emptied."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namesieve.functions import characters as C
from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.entries import distinct_entries
from namesieve.operators.misfits import PLACEHOLDERS, is_placeholder
from namesieve.operators.scoring import scored_features, scored_features_sql

ZERO_WIDTH_SPACE = "\u200b"


@F.arrow_udf(T.StringType())
def _composed(values: pa.Array) -> pa.Array:
    return pa.array([v and unicodedata.normalize("NFC", v) for v in values.to_pylist()], pa.string())


def composed(value: Column) -> Column:
    """The text in Unicode form NFC. ASCII texts are composed already and don't leave the JVM."""
    return F.when(value.rlike(r"^\p{ASCII}*$"), value).otherwise(_composed(F.when(value.rlike(r"\P{ASCII}"), value)))


def single_spaced(value: Column) -> Column:
    """Each run of Unicode white space as one space, and none at either end."""
    return F.btrim(F.regexp_replace(value, r"\p{IsWhite_Space}+", " "), F.lit(" "))


def _titles_pattern(titles: Sequence[str]) -> str:
    return "(?i:{})".format("|".join(t.replace(".", r"\.") for t in titles))


def repaired_names(
    df: DataFrame, name: str = "name", titles: Sequence[str] = C.TITLES, placeholders: Sequence[str] = PLACEHOLDERS
) -> DataFrame:
    """All input columns with ``clean_name`` and ``titles``.

    Zero-width spaces go, letters and their accents are composed, white space becomes
    single spaces, and titles at the start are moved to ``titles`` (in lower case, NULL if there are none) until none is left.
    ``clean_name`` is NULL if nothing or only a placeholder remains. Repairing a clean name leaves it as it is.
    """
    title = _titles_pattern(titles)
    text = single_spaced(F.col("_composed"))
    removed = F.regexp_extract_all(F.regexp_extract("_text", f"^(?:{title} ?)+", 0), F.lit(title), F.lit(0))
    rest = F.regexp_replace("_text", f"^(?:{title} ?)+", "")
    return (
        df.withColumn("_composed", composed(F.replace(F.col(name), F.lit(ZERO_WIDTH_SPACE), F.lit(""))))
        .withColumn("_text", text)
        .withColumn("_rest", rest)
        .withColumn("clean_name", F.when((F.col("_rest") != "") & ~is_placeholder(F.col("_rest"), placeholders), F.col("_rest")))
        .withColumn("titles", F.nullif(F.lower(F.array_join(removed, " ")), F.lit("")))
        .drop("_composed", "_text", "_rest")
    )


def repaired_entries(entries: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """One row per entry: its name as given and repaired, the titles taken off, and the severity band of both names."""
    before = scored_features(distinct_entries(entries.select("entry_id", "name")), rules=rules)
    before = before.select("entry_id", "name", F.col("anomaly_category").alias("category_before"))
    after = scored_features(repaired_names(before), "clean_name", rules)
    return after.select(
        "entry_id", "name", "clean_name", "titles", "category_before", F.col("anomaly_category").alias("category_after")
    )


_SPACES = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_TITLES = _titles_pattern(C.TITLES)
_REPAIRED_SQL = f"""
SELECT entry_id, name, titles, CASE WHEN lower(rest) NOT IN ('', {", ".join(f"'{p}'" for p in PLACEHOLDERS)})
    AND NOT (length(rest) >= 3 AND lower(rest) = repeat(left(lower(rest), 1), length(rest))) THEN rest END AS clean_name
FROM (
  SELECT entry_id, name, regexp_replace(t, '^({_TITLES} ?)+', '') AS rest,
    nullif(lower(array_to_string(regexp_extract_all(regexp_extract(t, '^({_TITLES} ?)+'), '{_TITLES}'), ' ')), '') AS titles
  FROM (SELECT DISTINCT entry_id, name, trim(regexp_replace(nfc_normalize(replace(name, chr(8203), '')), '{_SPACES}', ' ', 'g'), ' ') AS t
        FROM name_entries))"""

NAME_REPAIR_JOB_SQL = f"""
SELECT a.entry_id, a.name, a.clean_name, a.titles, b.anomaly_category AS category_before, a.anomaly_category AS category_after
FROM ({scored_features_sql(f"({_REPAIRED_SQL})", "clean_name")}) AS a
JOIN ({scored_features_sql("(SELECT DISTINCT entry_id, name FROM name_entries)")}) AS b ON a.entry_id = b.entry_id"""
