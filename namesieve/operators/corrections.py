"""Applying an out-of-order change feed to the person table.

For each record the candidate versions are its current row and its changes.
The winner is the maximum of (time, is_change, change_id): the latest time
wins, a change beats the row at equal time, and the larger change id breaks
ties between changes. Spark computes this maximum as a partial aggregate per
record id, so no per-record list is ever built and a record with many
changes costs no more than one with a single change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAYLOAD = ("first_name", "middle_name", "last_name", "age")
KNOWN_OPS = ("U", "I", "D")


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Changes whose op is NULL or not one of U, I, D; they are never applied."""
    return changes.where(~F.coalesce(F.col("op").isin(*KNOWN_OPS), F.lit(False)))


def _versions(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """(record_id, version, source_id) of every row and known change; a later version is a greater struct."""
    current = persons.select(
        "record_id",
        F.struct(
            F.col("updated_at").alias("at"),
            F.lit(0).alias("is_change"),
            F.lit(None).cast("long").alias("change_id"),
            F.lit(None).cast("string").alias("op"),
            *[F.col(c) for c in PAYLOAD],
        ).alias("version"),
        F.col("source_id"),
    )
    applied = changes.where(F.coalesce(F.col("op").isin(*KNOWN_OPS), F.lit(False))).select(
        "record_id",
        F.struct(
            F.col("changed_at").alias("at"),
            F.lit(1).alias("is_change"),
            F.col("change_id"),
            F.col("op"),
            *[F.col(c) for c in PAYLOAD],
        ).alias("version"),
        F.lit(None).cast("int").alias("source_id"),
    )
    return current.unionByName(applied)


def apply_corrections(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """The person table after the change feed: one row per surviving record.

    A winning D removes the record; a winning U or I sets the four name and
    age columns and ``updated_at`` = ``changed_at``. ``source_id`` comes from
    the person row, NULL for records new to the table. Applying the same feed
    to the result again changes nothing.
    """
    winners = _versions(persons, changes).groupBy("record_id").agg(
        F.max("version").alias("w"), F.max("source_id").alias("source_id")
    )
    surviving = winners.where(F.coalesce(F.col("w.op"), F.lit("")) != F.lit("D"))
    return surviving.select(
        "record_id",
        "source_id",
        *[F.col(f"w.{c}").alias(c) for c in PAYLOAD],
        F.col("w.at").alias("updated_at"),
    )


def person_name_history(persons: DataFrame, changes: DataFrame) -> DataFrame:
    """Which name and age each record had from when to when, over its row and all changes.

    Of versions at the same time only the last counts, a change after the row. A
    period ends where the record's next version begins, and is open (NULL) for the
    last one. Deletions end a period and have none themselves. The open periods are
    the rows of :func:`apply_corrections`.
    """
    moments = _versions(persons, changes).groupBy("record_id", F.col("version.at").alias("valid_from")).agg(
        F.max("version").alias("v"), F.max("source_id").alias("own_source")
    )
    record = Window.partitionBy("record_id")
    periods = moments.withColumns(
        {
            "source_id": F.max("own_source").over(record),
            "valid_to": F.lead("valid_from").over(record.orderBy("valid_from")),
        }
    )
    return periods.where(F.coalesce("v.op", F.lit("")) != "D").select(
        "record_id", "source_id", *[F.col(f"v.{c}").alias(c) for c in PAYLOAD], "valid_from", "valid_to"
    )


_VERSIONS_SQL = """
  SELECT record_id, updated_at AS ts, 0 AS is_change, CAST(NULL AS BIGINT) AS change_id,
    CAST(NULL AS VARCHAR) AS op, first_name, middle_name, last_name, age, source_id
  FROM person_names
  UNION ALL
  SELECT record_id, changed_at, 1, change_id, op, first_name, middle_name, last_name, age,
    CAST(NULL AS INTEGER)
  FROM name_corrections WHERE op IN ('U', 'I', 'D')"""

PERSON_NAME_HISTORY_SQL = f"""
WITH v AS ({_VERSIONS_SQL}
), l AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY record_id, ts
    ORDER BY is_change DESC, change_id DESC NULLS LAST) = 1
), h AS (SELECT *, lead(ts) OVER (PARTITION BY record_id ORDER BY ts) AS valid_to FROM l)
SELECT h.record_id, p.source_id, h.first_name, h.middle_name, h.last_name, h.age, h.ts AS valid_from, h.valid_to
FROM h LEFT JOIN person_names AS p ON p.record_id = h.record_id WHERE coalesce(h.op, '') <> 'D'"""

CORRECTED_PERSONS_SQL = f"""
WITH v AS ({_VERSIONS_SQL}
), w AS (
  SELECT *, row_number() OVER (PARTITION BY record_id
    ORDER BY ts DESC, is_change DESC, change_id DESC NULLS LAST) AS rn FROM v
)
SELECT w.record_id, p.source_id, w.first_name, w.middle_name, w.last_name, w.age, w.ts AS updated_at
FROM w LEFT JOIN person_names AS p ON p.record_id = w.record_id
WHERE w.rn = 1 AND coalesce(w.op, '') <> 'D'"""
