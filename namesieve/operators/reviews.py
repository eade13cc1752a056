"""Review quality: how often reviewers of the same entry agree.

Verdicts are counted per entry first, so the join back to the reviews
carries one small row per multi-reviewed entry, and per-reviewer totals are
partial aggregates however many reviews one reviewer has made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entry_majorities(reviews: DataFrame) -> DataFrame:
    """Per entry reviewed at least twice: verdict count and the majority verdict.

    ``majority`` is NULL when invalid and valid verdicts are tied.
    """
    votes = reviews.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("is_invalid")).alias("invalid_verdicts"),
    )
    twice = F.col("invalid_verdicts") * 2
    majority = F.when(twice > F.col("verdicts"), F.lit(True)).when(twice < F.col("verdicts"), F.lit(False))
    return votes.where(F.col("verdicts") >= 2).select("entry_id", "verdicts", majority.alias("majority"))


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, reviews of shared entries, and agreement with the majority.

    shared_reviews counts reviews of entries reviewed at least twice;
    majority_reviews those of entries whose verdicts are not tied; and
    agreeing_reviews those matching the majority. agreement_share is
    agreeing / majority reviews, NULL when a reviewer has none.
    """
    joined = reviews.select("entry_id", "reviewer", "is_invalid").join(
        entry_majorities(reviews), "entry_id", "left"
    )
    per_reviewer = joined.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("verdicts").isNotNull()).alias("shared_reviews"),
        F.count_if(F.col("majority").isNotNull()).alias("majority_reviews"),
        F.count_if(F.col("majority") == F.col("is_invalid")).alias("agreeing_reviews"),
    )
    return per_reviewer.withColumn(
        "agreement_share", F.try_divide(F.col("agreeing_reviews"), F.col("majority_reviews"))
    )


REVIEWER_AGREEMENT_SQL = """
WITH v AS (
  SELECT entry_id, count(*) AS verdicts, count(*) FILTER (WHERE is_invalid) AS invalid_verdicts
  FROM name_reviews GROUP BY entry_id HAVING count(*) >= 2
), m AS (
  SELECT entry_id, verdicts,
    CASE WHEN invalid_verdicts * 2 > verdicts THEN true WHEN invalid_verdicts * 2 < verdicts THEN false END AS majority
  FROM v
)
SELECT r.reviewer, count(*) AS reviews,
  count(*) FILTER (WHERE m.verdicts IS NOT NULL) AS shared_reviews,
  count(*) FILTER (WHERE m.majority IS NOT NULL) AS majority_reviews,
  count(*) FILTER (WHERE m.majority = r.is_invalid) AS agreeing_reviews,
  CASE WHEN count(*) FILTER (WHERE m.majority IS NOT NULL) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE m.majority = r.is_invalid) / count(*) FILTER (WHERE m.majority IS NOT NULL)
  END AS agreement_share
FROM name_reviews AS r LEFT JOIN m ON m.entry_id = r.entry_id
GROUP BY r.reviewer"""
