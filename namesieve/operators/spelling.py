"""Rare surnames that are one typing slip away from a much commoner one.

Spellings aren't compared in pairs. Each one is listed under keys that it
shares exactly with its neighbours: itself without one letter, and itself with
two adjacent letters in order. The commonest spelling of each key is found by
an aggregate, so a key that many spellings share costs one row per spelling.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.single import trimmed


def surname_spelling_suggestions(
    persons: DataFrame, column: str = "last_name", factor: int = 10, shortest: int = 4
) -> DataFrame:
    """Spellings with a neighbour that has ``factor`` times their records or more, and the commonest such neighbour.

    Neighbours differ by one code point inserted, removed or replaced, or by two
    adjacent ones swapped. Outer white space and the case of A to Z don't matter;
    NULL and empty values are left out, and so are suggestions for spellings under ``shortest``
    code points. Of equally common neighbours the first in code point order is suggested.
    """
    spelling = F.translate(trimmed(F.col(column)), string.ascii_uppercase, string.ascii_lowercase)
    counts = persons.select(spelling.alias("spelling")).where("spelling != ''").groupBy("spelling").agg(
        F.count("*").alias("records")
    )
    common = counts.where(F.col("records") >= factor).select(
        F.struct((-F.col("records")).alias("order"), "spelling").alias("offer"),
        F.explode(_keys("spelling", whole="shorter", cut="longer")).alias("key"),
    )
    best = common.groupBy("key").agg(F.min("offer").alias("offer"))
    asking = counts.where(F.length("spelling") >= shortest).select(
        "spelling", "records", F.explode(_keys("spelling", whole="longer", cut="shorter")).alias("key")
    )
    found = asking.join(best, "key").where(-F.col("offer.order") >= factor * F.col("records"))
    return found.groupBy("spelling", "records").agg(F.min("offer").alias("offer")).select(
        "spelling", "records", F.col("offer.spelling").alias("suggestion"), (-F.col("offer.order")).alias("suggestion_records")
    )


def _keys(column: str, whole: str, cut: str) -> Column:
    """Keys of a spelling; ``whole`` and ``cut`` name the ones for itself and for itself less a letter."""
    text, length = F.col(column), F.length(column)

    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length))

    def in_order(i: Column) -> Column:
        one, other = F.substring(text, i, F.lit(1)), F.substring(text, i + 1, F.lit(1))
        ends = F.substring(text, F.lit(1), i - 1), F.substring(text, i + 2, length)
        return F.concat(ends[0], F.least(one, other), F.greatest(one, other), ends[1])

    places = F.sequence(F.lit(1), length)
    pairs = F.slice(places, F.lit(1), length - 1)
    return F.concat(
        F.array(F.concat_ws(":", F.lit(whole), text)),
        F.transform(places, lambda i: F.concat_ws(":", F.lit(cut), without(i))),
        F.transform(places, lambda i: F.concat_ws(":", F.lit("replaced"), i.cast("string"), without(i))),
        F.transform(pairs, lambda i: F.concat_ws(":", F.lit("swapped"), i.cast("string"), in_order(i))),
    )
