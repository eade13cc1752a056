"""Person records that probably describe the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def letters_and_digits(value: str | None) -> str:
    """The letters and digits of a name, without accents, in lower case; NULL has none.

    A letter that has no decomposition, such as ø, stays as it is.
    """
    decomposed = unicodedata.normalize("NFD", value or "").lower()
    return "".join(c for c in decomposed if unicodedata.category(c)[0] in "LN")


@F.pandas_udf(T.StringType())
def comparable(values: pd.Series) -> pd.Series:
    return values.map(letters_and_digits)


def duplicate_person_records(persons: DataFrame) -> DataFrame:
    """Records that match another one: (record_id, group_id, group_size).

    Records match if first name, last name and age are equal and the middle names start
    alike or are both missing, whatever their source. Case, accents, white space and
    punctuation don't matter. Records without an age, a first or a last name match none.
    ``group_id`` is the smallest record id of the group. Groups are counted by an
    aggregate before they meet their records, so a common name fills no single task.
    """
    keys = persons.where("age IS NOT NULL").select(
        "record_id",
        "age",
        comparable("first_name").alias("first"),
        comparable("last_name").alias("last"),
        F.left(comparable("middle_name"), F.lit(1)).alias("initial"),
    )
    keys = keys.where("first != '' AND last != ''")
    same = ["first", "last", "initial", "age"]
    groups = keys.groupBy(*same).agg(F.min("record_id").alias("group_id"), F.count("*").alias("group_size"))
    return keys.join(groups.where("group_size > 1"), same).select("record_id", "group_id", "group_size")
