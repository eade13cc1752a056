"""Deciding which entries need a human, with past verdicts applied to equal names.

Writes every entry with its status, and the reviewers' worklist with one row
per name value, so that a name typed a thousand times is reviewed once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.entries import DISTINCT_SCORED_ENTRIES_SQL, scored_entries
from namesieve.sources.sinks import read_back, write_parquet


@dataclass(frozen=True)
class TriagePaths:
    """Where the job writes. Each path is replaced on every run."""

    entries: str
    worklist: str

    @classmethod
    def under(cls, folder: str) -> "TriagePaths":
        return cls(**{f: os.path.join(folder, f) for f in cls.__dataclass_fields__})


def triaged_entries(entries: DataFrame, reviews: DataFrame, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """One row per entry with the verdicts on its trimmed name and its status.

    The majority of all verdicts on a name accepts or rejects every entry that has it;
    a tie needs review. Without verdicts HIGH and MEDIUM names need review and the
    others are accepted. NULL is a name of its own. Verdicts are summed per
    entry and then per name before they meet the entries.
    """
    unique = scored_entries(entries, ("name_trimmed",), rules=rules)
    verdicts = reviews.groupBy("entry_id").agg(
        F.count_if(~F.col("is_invalid")).alias("valid"), F.count_if("is_invalid").alias("invalid")
    )
    by_name = (
        unique.join(verdicts, "entry_id")
        .groupBy(F.col("name_trimmed").alias("reviewed_name"))
        .agg(F.sum("valid").alias("valid"), F.sum("invalid").alias("invalid"))
    )
    joined = unique.join(by_name, F.col("name_trimmed").eqNullSafe(F.col("reviewed_name")), "left")
    valid, invalid = (F.coalesce(c, F.lit(0)) for c in ("valid", "invalid"))
    status = (
        F.when(invalid > valid, "rejected")
        .when(valid > invalid, "accepted")
        .when((valid > 0) | F.col("anomaly_category").isin("HIGH", "MEDIUM"), "review")
        .otherwise("accepted")
    )
    return joined.select(
        "entry_id", "name_trimmed", "anomaly_category",
        valid.alias("valid_reviews"), invalid.alias("invalid_reviews"), status.alias("status"),
    )


def worklist(triaged: DataFrame) -> DataFrame:
    """One row per name to review, with its number of entries and its verdicts so far."""
    to_review = triaged.where("status = 'review'")
    return to_review.groupBy("name_trimmed", "valid_reviews", "invalid_reviews").agg(F.count("*").alias("entries")).select(
        "name_trimmed", "entries", "valid_reviews", "invalid_reviews"
    )


def run_triage(entries: DataFrame, reviews: DataFrame, paths: TriagePaths) -> DataFrame:
    """Write the triaged entries and the worklist; returns the entries as read back."""
    triaged = triaged_entries(entries, reviews)
    write_parquet(triaged, paths.entries)
    stored = read_back(entries.sparkSession, paths.entries, triaged.schema)
    write_parquet(worklist(stored), paths.worklist)
    return stored


ENTRY_TRIAGE_SQL = f"""
WITH e AS (SELECT entry_id, name_trimmed, anomaly_category FROM ({DISTINCT_SCORED_ENTRIES_SQL})),
v AS (
  SELECT e.name_trimmed, count(*) FILTER (WHERE NOT r.is_invalid) AS valid, count(*) FILTER (WHERE r.is_invalid) AS invalid
  FROM name_reviews AS r JOIN e ON e.entry_id = r.entry_id GROUP BY e.name_trimmed
), c AS (
  SELECT e.*, coalesce(v.valid, 0) AS valid_reviews, coalesce(v.invalid, 0) AS invalid_reviews
  FROM e LEFT JOIN v ON v.name_trimmed IS NOT DISTINCT FROM e.name_trimmed
)
SELECT *, CASE sign(valid_reviews - invalid_reviews) WHEN 1 THEN 'accepted' WHEN -1 THEN 'rejected'
  ELSE CASE WHEN valid_reviews = 0 AND anomaly_category IN ('LOW', 'NORMAL') THEN 'accepted' ELSE 'review' END
  END AS status FROM c"""
