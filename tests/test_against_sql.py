"""Each report compared with DuckDB SQL stating its result, over the sf0.01 tables.

The SQL is written independently of the Spark plans (its own
regular-expression spellings, joins instead of scalar subqueries, window
functions instead of partial limits), so agreement checks both.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from namesieve.operators import (
    corrections,
    entries,
    examples,
    features,
    lengths,
    parts,
    prevalence,
    reviews,
    scoring,
)
from namesieve.plans import anomaly_job, parts_job, runs
from namesieve.sources import sinks
from namesieve.streaming import jobs as streams

CASES = {
    "name_cleaning": (runs.name_cleaning, features.NAME_CLEANING_SQL),
    "script_flags": (runs.script_flags, features.SCRIPT_FLAGS_SQL),
    "character_flags": (runs.character_flags, features.CHARACTER_FLAGS_SQL),
    "punctuation_features": (runs.punctuation_features, features.PUNCTUATION_FEATURES_SQL),
    "name_features": (runs.name_features, features.NAME_FEATURES_SQL),
    "anomaly_scores": (runs.anomaly_scores, scoring.ANOMALY_SCORES_SQL),
    "custom_weight_scores": (runs.custom_weight_scores, scoring.CUSTOM_WEIGHT_SCORES_SQL),
    "catalog_table_scores": (runs.catalog_table_scores, scoring.ANOMALY_SCORES_SQL),
    "anomaly_distribution": (runs.anomaly_distribution, scoring.ANOMALY_DISTRIBUTION_SQL),
    "score_histogram": (runs.score_histogram, scoring.SCORE_HISTOGRAM_SQL),
    "top_anomalies": (runs.top_anomalies, scoring.TOP_ANOMALIES_SQL),
    "top_anomalies_per_source": (runs.top_anomalies_per_source, scoring.TOP_ANOMALIES_PER_SOURCE_SQL),
    "high_priority_names": (runs.high_priority_names, scoring.HIGH_PRIORITY_NAMES_SQL),
    "total_records": (runs.total_records, prevalence.TOTAL_RECORDS_SQL),
    "missing_counts": (runs.missing_counts, prevalence.MISSING_COUNTS_SQL),
    "script_counts": (runs.script_counts, prevalence.SCRIPT_COUNTS_SQL),
    "punctuation_prevalence": (runs.punctuation_prevalence, prevalence.PUNCTUATION_PREVALENCE_SQL),
    "character_prevalence": (runs.character_prevalence, prevalence.CHARACTER_PREVALENCE_SQL),
    "prevalence_report": (runs.prevalence_report, prevalence.PREVALENCE_REPORT_SQL),
    "distinct_name_prevalence": (runs.distinct_name_prevalence, prevalence.DISTINCT_NAME_PREVALENCE_SQL),
    "prevalence_by_source": (runs.prevalence_by_source, prevalence.PREVALENCE_BY_SOURCE_SQL),
    "flag_cooccurrence": (runs.flag_cooccurrence, prevalence.FLAG_COOCCURRENCE_SQL),
    "prevalence_by_locale": (runs.prevalence_by_locale, prevalence.PREVALENCE_BY_LOCALE_SQL),
    "late_arrival_profile": (runs.late_arrival_profile, entries.LATE_ARRIVAL_PROFILE_SQL),
    "reviewer_agreement": (runs.reviewer_agreement, reviews.REVIEWER_AGREEMENT_SQL),
    "title_prefix_counts": (runs.title_prefix_counts, prevalence.TITLE_PREFIX_COUNTS_SQL),
    "name_length_stats": (runs.name_length_stats, lengths.NAME_LENGTH_STATS_SQL),
    "short_names": (runs.short_names, lengths.SHORT_NAMES_SQL),
    "long_names": (runs.long_names, lengths.LONG_NAMES_SQL),
    "name_length_histogram": (runs.name_length_histogram, lengths.NAME_LENGTH_HISTOGRAM_SQL),
    "name_length_outliers": (runs.name_length_outliers, lengths.NAME_LENGTH_OUTLIERS_SQL),
    "whitespace_padded_names": (runs.whitespace_padded_names, lengths.WHITESPACE_PADDED_NAMES_SQL),
    "frequent_name_values": (runs.frequent_name_values, lengths.FREQUENT_NAME_VALUES_SQL),
    "flag_examples": (runs.flag_examples, examples.FLAG_EXAMPLES_SQL),
    "redelivered_entries": (runs.redelivered_entries, entries.REDELIVERED_ENTRIES_SQL),
    "anomaly_share_by_source": (runs.anomaly_share_by_source, entries.ANOMALY_SHARE_BY_SOURCE_SQL),
    "source_quality_ranking": (runs.source_quality_ranking, entries.SOURCE_QUALITY_RANKING_SQL),
    "daily_anomaly_trend": (runs.daily_anomaly_trend, entries.DAILY_ANOMALY_TREND_SQL),
    "review_outcome_by_category": (runs.review_outcome_by_category, entries.REVIEW_OUTCOME_BY_CATEGORY_SQL),
    "name_part_features": (runs.name_part_features, parts.NAME_PART_FEATURES_SQL),
    "name_part_preview": (runs.name_part_preview, parts.NAME_PART_PREVIEW_SQL),
    "names_with_spaces": (runs.names_with_spaces, parts.NAMES_WITH_SPACES_SQL),
    "part_length_stats": (runs.part_length_stats, parts.PART_LENGTH_STATS_SQL),
    "part_outlier_bounds": (runs.part_outlier_bounds, parts.PART_OUTLIER_BOUNDS_SQL),
    "length_outliers": (runs.length_outliers, parts.LENGTH_OUTLIERS_SQL),
    "middle_name_patterns": (runs.middle_name_patterns, parts.MIDDLE_NAME_PATTERNS_SQL),
    "first_length_histogram": (runs.first_length_histogram, parts.FIRST_LENGTH_HISTOGRAM_SQL),
    "first_length_density": (runs.first_length_density, parts.FIRST_LENGTH_DENSITY_SQL),
    "configurable_length_outliers": (runs.configurable_length_outliers, parts.CONFIGURABLE_LENGTH_OUTLIERS_SQL),
    "parts_profile_by_source": (runs.parts_profile_by_source, parts.PARTS_PROFILE_BY_SOURCE_SQL),
    "surname_concentration": (runs.surname_concentration, parts.SURNAME_CONCENTRATION_SQL),
    "person_part_scores": (runs.person_part_scores, parts.PERSON_PART_SCORES_SQL),
    "person_part_prevalence": (runs.person_part_prevalence, parts.PERSON_PART_PREVALENCE_SQL),
    "export_name_features": (runs.export_name_features, features.NAME_FEATURES_SQL),
    "export_high_priority": (runs.export_high_priority, scoring.HIGH_PRIORITY_NAMES_SQL),
    "high_priority_partitioned_export": (runs.high_priority_partitioned_export, scoring.HIGH_PRIORITY_NAMES_SQL),
    "name_anomaly_job": (runs.name_anomaly_job, anomaly_job.NAME_ANOMALY_JOB_SQL),
    "name_parts_profile_job": (runs.name_parts_profile_job, parts.NAME_PARTS_PROFILE_JOB_SQL),
    "validated_entry_load": (runs.validated_entry_load, entries.VALIDATED_ENTRY_LOAD_SQL),
    "entry_quarantine": (runs.entry_quarantine, entries.ENTRY_QUARANTINE_SQL),
    "person_corrections_merge": (runs.person_corrections_merge, corrections.CORRECTED_PERSONS_SQL),
    "corrected_parts_profile": (runs.corrected_parts_profile, parts_job.CORRECTED_PARTS_PROFILE_SQL),
    "daily_partition_scoring": (runs.daily_partition_scoring, sinks.DAILY_PARTITION_SCORING_SQL),
    "incremental_name_scoring": (runs.incremental_name_scoring, streams.INCREMENTAL_NAME_SCORING_SQL),
    "streaming_high_priority_alerts": (runs.streaming_high_priority_alerts, streams.STREAMING_HIGH_PRIORITY_ALERTS_SQL),
    "streaming_category_counts": (runs.streaming_category_counts, streams.STREAMING_CATEGORY_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sf001, con, name):
    run, sql = CASES[name]
    got = run(spark, sf001).toPandas()
    want = con.execute(sql).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", ["anomaly_scores", "prevalence_report", "flag_examples", "person_corrections_merge",
                                  "validated_entry_load", "entry_quarantine", "length_outliers", "top_anomalies"])
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    run, sql = CASES[name]
    got = run(spark, odd).toPandas()
    want = duck(odd).execute(sql).df()
    assert_same_rows(got, want)
