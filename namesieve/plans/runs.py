"""Every report and job as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the name tables as Parquet data sets named
``<table>.parquet``. Each function reads the tables it needs with their
declared schemas and returns a lazy DataFrame; jobs that write output do so
under a fresh folder in the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namesieve.functions.scoring import ScoreRules
from namesieve.operators import (
    activity,
    corrections,
    drift,
    duplicates,
    entries as E,
    examples,
    features,
    learning,
    lengths,
    lookalikes,
    matching,
    misfits,
    parts,
    prevalence,
    reliability,
    reviews as R,
    scoring,
    spelling,
)
from namesieve.operators.entries import utc_date
from namesieve.plans.anomaly_job import AnomalyJobPaths, run_anomaly_job
from namesieve.plans.load_job import LoadPaths, run_validated_load
from namesieve.plans.parts_job import PartsJobPaths, run_parts_job
from namesieve.plans.repair_job import RepairPaths, run_repair
from namesieve.plans.triage_job import TriagePaths, run_triage
from namesieve.sources import sinks
from namesieve.sources.tables import read_catalog_table, read_table, table_path
from namesieve.sources.workspace import new_run_dir
from namesieve.streaming import jobs as streams


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "name_entries")


def _persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_names")


# Single-name features -------------------------------------------------------


def name_cleaning(spark, tables_dir):
    """Each entry's trimmed name, NULL and empty flags and trimmed length."""
    return features.name_cleaning(_entries(spark, tables_dir))


def script_flags(spark, tables_dir):
    """Each entry flagged for Chinese, Arabic and Cyrillic characters."""
    return features.script_flags(_entries(spark, tables_dir))


def character_flags(spark, tables_dir):
    """Each entry flagged for digits, ASCII symbols, listed accents and purely alphabetic names."""
    return features.character_flags(_entries(spark, tables_dir))


def punctuation_features(spark, tables_dir):
    """Each entry's period, hyphen and apostrophe counts and leading-title flag."""
    return features.punctuation_features(_entries(spark, tables_dir))


def name_features(spark, tables_dir):
    """Every entry with all fifteen single-name features."""
    return features.name_features(_entries(spark, tables_dir))


# Scores and bands -----------------------------------------------------------


def anomaly_scores(spark, tables_dir):
    """Every entry's anomaly score and severity band."""
    return scoring.anomaly_scores(_entries(spark, tables_dir))


# An alternative scoring profile: weights, length and period limits, band bounds.
ALTERNATIVE_RULES = ScoreRules(
    missing=5, script=1, digits=3, special=6, periods=1, short=2, long=4,
    short_limit=3, long_limit=40, period_limit=0,
    high_from=8, medium_from=5, low_from=2,
)


def custom_weight_scores(spark, tables_dir):
    """Scores and bands under the alternative weights, limits and band bounds."""
    return scoring.custom_weight_scores(_entries(spark, tables_dir), ALTERNATIVE_RULES)


def catalog_table_scores(spark, tables_dir, view: str = "registered_name_entries", column: str = "name"):
    """Scores of a name table looked up by catalog name instead of by path."""
    _entries(spark, tables_dir).createOrReplaceTempView(view)
    table = read_catalog_table(spark, view, ("entry_id", column))
    return scoring.anomaly_scores(table, keep=("entry_id", column), name=column)


def anomaly_distribution(spark, tables_dir):
    """Rows per severity band, in alphabetical band order."""
    return scoring.anomaly_distribution(_entries(spark, tables_dir))


def score_histogram(spark, tables_dir):
    """Rows at every score from 0 to 13."""
    return scoring.score_histogram(_entries(spark, tables_dir))


def top_anomalies(spark, tables_dir, k: int = 10):
    """The k highest-scoring entries above zero, ranked."""
    return scoring.top_anomalies(_entries(spark, tables_dir), k)


def top_anomalies_per_source(spark, tables_dir):
    """The three highest-scoring entries of each source."""
    return scoring.top_anomalies_per_group(_entries(spark, tables_dir), "source_id", 3)


def high_priority_names(spark, tables_dir):
    """Every HIGH entry with its features, score and band."""
    return scoring.high_priority_names(_entries(spark, tables_dir))


# Prevalence -----------------------------------------------------------------


def total_records(spark, tables_dir):
    """The entry count."""
    return prevalence.total_records(_entries(spark, tables_dir))


def missing_counts(spark, tables_dir):
    """Entries with NULL names and with NULL-or-blank names."""
    return prevalence.missing_counts(_entries(spark, tables_dir))


def script_counts(spark, tables_dir):
    """Entries with Chinese, Arabic and Cyrillic characters."""
    return prevalence.script_counts(_entries(spark, tables_dir))


def punctuation_prevalence(spark, tables_dir):
    """Entries with periods, hyphens, apostrophes and leading titles."""
    return prevalence.punctuation_prevalence(_entries(spark, tables_dir))


def character_prevalence(spark, tables_dir):
    """Entries with digits, symbols, accents, and purely alphabetic entries."""
    return prevalence.character_prevalence(_entries(spark, tables_dir))


def prevalence_report(spark, tables_dir):
    """The thirteen problem counts and percentages, from one scan."""
    return prevalence.prevalence_report(_entries(spark, tables_dir))


def distinct_name_prevalence(spark, tables_dir):
    """The thirteen problem counts over distinct name values."""
    return prevalence.distinct_name_prevalence(_entries(spark, tables_dir))


def prevalence_by_source(spark, tables_dir):
    """The thirteen problem counts per source, with its code."""
    sources = read_table(spark, tables_dir, "name_sources")
    return prevalence.prevalence_by_group(
        _entries(spark, tables_dir), "source_id", sources, ("source_code",)
    )


def prevalence_by_locale(spark, tables_dir):
    """The thirteen problem counts per declared locale."""
    return prevalence.prevalence_by_group(_entries(spark, tables_dir), "locale")


def flag_cooccurrence(spark, tables_dir):
    """Entries on which each pair of the thirteen flags both hold."""
    return prevalence.flag_cooccurrence(_entries(spark, tables_dir))


def title_prefix_counts(spark, tables_dir):
    """Entries starting with each recognised title."""
    return prevalence.title_prefix_counts(_entries(spark, tables_dir))


def sampled_prevalence_estimate(spark, tables_dir, fraction: float = 0.05):
    """The thirteen percentages estimated from a Bernoulli sample."""
    return prevalence.sampled_prevalence_estimate(_entries(spark, tables_dir), fraction)


# Lengths and values ---------------------------------------------------------


def name_length_stats(spark, tables_dir):
    """Shortest, longest and mean trimmed length of non-empty names."""
    return lengths.name_length_stats(_entries(spark, tables_dir))


def short_names(spark, tables_dir):
    """Non-empty names of at most two characters."""
    return lengths.short_names(_entries(spark, tables_dir))


def long_names(spark, tables_dir):
    """Names longer than fifty characters."""
    return lengths.long_names(_entries(spark, tables_dir))


def name_length_histogram(spark, tables_dir):
    """Non-empty entries per trimmed length, empty lengths included."""
    return lengths.name_length_histogram(_entries(spark, tables_dir))


def name_length_outliers(spark, tables_dir):
    """Non-empty names longer than mean plus two deviations."""
    return lengths.name_length_outliers(_entries(spark, tables_dir))


def whitespace_padded_names(spark, tables_dir):
    """Non-blank names padded with ASCII white space, and by how much."""
    return lengths.whitespace_padded_names(_entries(spark, tables_dir))


def frequent_name_values(spark, tables_dir):
    """The twenty most frequent non-empty trimmed names."""
    return lengths.frequent_name_values(_entries(spark, tables_dir))


def approx_distinct_names_by_source(spark, tables_dir):
    """Estimated distinct non-empty names per source."""
    return lengths.approx_distinct_names(_entries(spark, tables_dir), "source_id")


def approx_name_length_quantiles(spark, tables_dir):
    """Approximate quantiles of trimmed name length."""
    return lengths.approx_name_length_quantiles(_entries(spark, tables_dir))


def flag_examples(spark, tables_dir):
    """Up to five example names for each of eight problem flags."""
    return examples.flag_examples(_entries(spark, tables_dir))


# Entries, sources and reviews -----------------------------------------------


def redelivered_entries(spark, tables_dir):
    """Entry ids delivered more than once, with their copy counts."""
    return E.redelivered_entries(_entries(spark, tables_dir))


def late_arrival_profile(spark, tables_dir):
    """Per source, entries loaded more than two hours after entry, and delays."""
    return E.late_arrival_profile(_entries(spark, tables_dir), "source_id")


def reviewer_agreement(spark, tables_dir):
    """Per reviewer, how often verdicts match the entry's majority."""
    return R.reviewer_agreement(read_table(spark, tables_dir, "name_reviews"))


def anomaly_share_by_source(spark, tables_dir):
    """Rows per source and band, and their share of the source."""
    return E.anomaly_share_by_group(_entries(spark, tables_dir), "source_id")


def source_quality_ranking(spark, tables_dir):
    """Registered sources ranked by their share of HIGH entries."""
    sources = read_table(spark, tables_dir, "name_sources")
    return E.source_quality_ranking(_entries(spark, tables_dir), sources)


def daily_anomaly_trend(spark, tables_dir):
    """Distinct entries per day of entry and per band."""
    return E.daily_anomaly_trend(_entries(spark, tables_dir))


def review_outcome_by_category(spark, tables_dir):
    """Share of reviews judging the name invalid, per band."""
    reviews = read_table(spark, tables_dir, "name_reviews")
    return E.review_outcome_by_category(_entries(spark, tables_dir), reviews)


def learned_rule_weights(spark, tables_dir):
    """The seven rule weights fitted to review verdicts."""
    reviews = read_table(spark, tables_dir, "name_reviews")
    return learning.learned_rule_weights(_entries(spark, tables_dir), reviews)


def learned_invalid_name_scores(spark, tables_dir):
    """Learned probability that each distinct entry's name is invalid."""
    reviews = read_table(spark, tables_dir, "name_reviews")
    return learning.learned_invalid_name_scores(_entries(spark, tables_dir), reviews)


# Name parts -----------------------------------------------------------------


def name_part_features(spark, tables_dir):
    """Each person record's part lengths, space flag and middle-initial flag."""
    return parts.name_part_features(_persons(spark, tables_dir))


def name_part_preview(spark, tables_dir):
    """The first ten person records with their part features."""
    return parts.name_part_preview(_persons(spark, tables_dir))


def names_with_spaces(spark, tables_dir):
    """Person records with a space inside a name part."""
    return parts.names_with_spaces(_persons(spark, tables_dir))


def part_length_stats(spark, tables_dir):
    """Mean and sample deviation of first- and last-name lengths."""
    return parts.part_length_stats(_persons(spark, tables_dir))


def part_outlier_bounds(spark, tables_dir):
    """Upper length bounds for first and last names."""
    return parts.part_outlier_bounds(_persons(spark, tables_dir))


def length_outliers(spark, tables_dir):
    """Distinct first/last name pairs above a length bound."""
    return parts.length_outliers(_persons(spark, tables_dir))


def middle_name_patterns(spark, tables_dir):
    """Records with a middle initial, a full middle name, and none."""
    return parts.middle_name_patterns(_persons(spark, tables_dir))


def first_length_histogram(spark, tables_dir):
    """Records per first-name length, empty lengths included."""
    return parts.first_length_histogram(_persons(spark, tables_dir))


def first_length_density(spark, tables_dir):
    """Smoothed first-length density on 200 points, scaled to records."""
    return parts.first_length_density(_persons(spark, tables_dir))


def configurable_length_outliers(spark, tables_dir):
    """Records with any part longer than its mean plus two deviations."""
    return parts.configurable_length_outliers(_persons(spark, tables_dir), ("first", "middle", "last"), 2.0)


def parts_profile_by_source(spark, tables_dir):
    """Per source, part length statistics and middle-name patterns."""
    return parts.parts_profile_by_group(_persons(spark, tables_dir), "source_id")


def surname_concentration(spark, tables_dir):
    """Per source, the share taken by its most common last name."""
    return parts.surname_concentration(_persons(spark, tables_dir), "source_id")


def person_part_scores(spark, tables_dir):
    """The anomaly score of each name part of each person record."""
    return parts.person_part_scores(_persons(spark, tables_dir))


def person_part_prevalence(spark, tables_dir):
    """The thirteen problem counts for first, middle and last names."""
    return parts.person_part_prevalence(_persons(spark, tables_dir))


# Jobs that write ------------------------------------------------------------


def export_name_features(spark, tables_dir):
    """Write the feature export and return it as read back."""
    path = os.path.join(new_run_dir(spark, "export_name_features"), "features")
    return sinks.export_name_features(_entries(spark, tables_dir), path)


def export_high_priority(spark, tables_dir):
    """Write the HIGH export and return it as read back."""
    path = os.path.join(new_run_dir(spark, "export_high_priority"), "high_priority")
    return sinks.export_high_priority(_entries(spark, tables_dir), path)


def high_priority_partitioned_export(spark, tables_dir):
    """Write the HIGH rows partitioned by source and return them as read back."""
    path = os.path.join(new_run_dir(spark, "high_priority_by_source"), "high_priority")
    high = scoring.high_priority_names(_entries(spark, tables_dir))
    return sinks.export_partitioned(high, path, "source_id")


def name_anomaly_job(spark, tables_dir):
    """Run the whole anomaly report with its listings and exports."""
    paths = AnomalyJobPaths.under(new_run_dir(spark, "name_anomaly_job"))
    return run_anomaly_job(_entries(spark, tables_dir), paths)


def name_parts_profile_job(spark, tables_dir):
    """Run the whole name-parts profile with its outputs."""
    paths = PartsJobPaths.under(new_run_dir(spark, "name_parts_profile_job"))
    return run_parts_job(_persons(spark, tables_dir), paths)


def _validated_load(spark, tables_dir):
    paths = LoadPaths.under(new_run_dir(spark, "validated_entry_load"))
    return run_validated_load(
        spark,
        table_path(tables_dir, "name_entries"),
        table_path(tables_dir, "name_sources"),
        paths,
    )


def validated_entry_load(spark, tables_dir):
    """Load entries with their declared schema and return the clean table."""
    return _validated_load(spark, tables_dir)[0]


def entry_quarantine(spark, tables_dir):
    """Load entries with their declared schema and return the set-aside rows."""
    return _validated_load(spark, tables_dir)[1]


def placeholder_values(spark, tables_dir):
    """Per source, the placeholders typed instead of a name and their rows."""
    return misfits.placeholder_values(_entries(spark, tables_dir))


def locale_script_mismatch(spark, tables_dir):
    """Names in a script that their declared locale doesn't use."""
    return misfits.locale_script_mismatch(_entries(spark, tables_dir))


def source_quality_drift(spark, tables_dir):
    """Per source and load week, name problems that became more or less common."""
    return drift.source_quality_drift(_entries(spark, tables_dir))


def entry_triage(spark, tables_dir):
    """Write every entry's status and the reviewers' worklist; returns the entries."""
    paths = TriagePaths.under(new_run_dir(spark, "entry_triage"))
    return run_triage(_entries(spark, tables_dir), read_table(spark, tables_dir, "name_reviews"), paths)


def name_repair_job(spark, tables_dir):
    """Write every entry's repaired name and the entries without a usable one; returns the former."""
    return run_repair(_entries(spark, tables_dir), RepairPaths.under(new_run_dir(spark, "name_repair")))


def lookalike_names(spark, tables_dir):
    """Names that hide Cyrillic or Greek letters among Latin ones, with their plain spelling."""
    return lookalikes.lookalike_names(_entries(spark, tables_dir))


def reviewer_reliability(spark, tables_dir):
    """How often each reviewer recognises invalid and valid names, estimated from names with several reviewers."""
    reviews = read_table(spark, tables_dir, "name_reviews")
    verdicts, path = reliability.shared_verdicts(reviews, _entries(spark, tables_dir)), new_run_dir(spark, "shared_verdicts")
    sinks.write_parquet(verdicts, path)
    return reliability.reviewer_rates(reviews, sinks.read_back(spark, path, verdicts.schema))


def probable_person_matches(spark, tables_dir):
    """For each person record, the other one that most probably describes the same person."""
    return matching.probable_person_matches(_persons(spark, tables_dir))


def source_change_points(spark, tables_dir):
    """The day on which each source's share of HIGH names changed most, and whether that is more than chance."""
    return activity.source_change_points(_entries(spark, tables_dir))


def entry_sessions(spark, tables_dir):
    """Each source's entries in sessions of continuous typing."""
    return activity.entry_sessions(_entries(spark, tables_dir))


def holdout_invalid_name_scores(spark, tables_dir, cutoff=dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)):
    """Learned invalid-name probabilities beside the verdicts of reviews from ``cutoff`` on."""
    reviews = read_table(spark, tables_dir, "name_reviews")
    return learning.holdout_invalid_name_scores(_entries(spark, tables_dir), reviews, cutoff)


def person_name_history(spark, tables_dir):
    """Which name each person record had from when to when."""
    changes = read_table(spark, tables_dir, "name_corrections")
    return corrections.person_name_history(_persons(spark, tables_dir), changes)


def surname_spelling_suggestions(spark, tables_dir):
    """Rare surnames that are probably misspellings of a much commoner one."""
    return spelling.surname_spelling_suggestions(_persons(spark, tables_dir))


def duplicate_person_records(spark, tables_dir):
    """Person records that probably describe the same person, in groups."""
    return duplicates.duplicate_person_records(_persons(spark, tables_dir))


def _merged_persons(spark, tables_dir):
    folder = new_run_dir(spark, "person_corrections_merge")
    changes = read_table(spark, tables_dir, "name_corrections")
    merged = corrections.apply_corrections(_persons(spark, tables_dir), changes)
    sinks.write_parquet(corrections.rejected_changes(changes), os.path.join(folder, "rejected_changes"))
    sinks.write_parquet(merged, os.path.join(folder, "persons"))
    return sinks.read_back(spark, os.path.join(folder, "persons"), merged.schema)


def person_corrections_merge(spark, tables_dir):
    """Apply the change feed to the person table and return the result."""
    return _merged_persons(spark, tables_dir)


def corrected_parts_profile(spark, tables_dir):
    """The name-parts profile of the person table after the change feed."""
    merged = _merged_persons(spark, tables_dir)
    paths = PartsJobPaths.under(new_run_dir(spark, "corrected_parts_profile"))
    return run_parts_job(merged, paths)


def daily_partition_scoring(spark, tables_dir):
    """Score every load day into a day-partitioned table, then rerun the first and last day."""
    entries = _entries(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "daily_partition_scoring"), "scored")
    sinks.score_load_days(entries, path)
    span = entries.agg(
        F.min(utc_date(F.col("loaded_at"))).cast("string").alias("first"),
        F.max(utc_date(F.col("loaded_at"))).cast("string").alias("last"),
    ).first()
    if span is not None and span["first"] is not None:
        sinks.score_load_days(entries, path, [span["first"]])
        sinks.score_load_days(entries, path, [span["last"]])
    return sinks.read_back(spark, path, sinks.SCORED_DAY_SCHEMA)


def scored_entries_upsert(spark, tables_dir, at_once=8):
    """Merge every load day into an initially empty scored table, ``at_once`` days at a time, and the last day twice."""
    folder = new_run_dir(spark, "scored_entries_upsert")
    target, by_day = os.path.join(folder, "scored"), os.path.join(folder, "entries")
    # Entries are put into a folder per load day first, so that no merge has to search the whole table.
    entries = _entries(spark, tables_dir).withColumn("load_date", utc_date(F.col("loaded_at")))
    sinks.write_parquet(sinks.clustered_for_partitions(entries, "load_date"), by_day, partition_by=["load_date"])
    stored = sinks.read_back(spark, by_day, entries.schema)
    days = [r["load_date"] for r in stored.select("load_date").distinct().orderBy("load_date").collect()]
    schema = entries.drop("load_date").schema

    def merge(day: dt.date) -> None:
        batch = spark.read.schema(schema).parquet(f"{by_day}/load_date={day}")
        sinks.upsert_scored_entries(spark, batch, target, merge=day.toordinal())

    with ThreadPoolExecutor(at_once) as pool:  # merges are numbered by day, so they may finish in any order
        list(pool.map(merge, days))
    for day in days[-1:]:
        merge(day)
    return sinks.read_scored_entries(spark, target)


def _stream_folders(spark, label):
    folder = new_run_dir(spark, label)
    return os.path.join(folder, "sink"), os.path.join(folder, "checkpoint")


def incremental_name_scoring(spark, tables_dir):
    """Score entries as a stream into an append-only table."""
    sink, checkpoint = _stream_folders(spark, "incremental_name_scoring")
    stream = streams.entries_stream(spark, table_path(tables_dir, "name_entries"))
    streams.run_until_done(streams.incremental_scoring(stream, sink, checkpoint))
    return sinks.read_back(spark, sink, sinks.SCORED_ENTRY_SCHEMA)


def streaming_high_priority_alerts(spark, tables_dir):
    """Emit one alert per HIGH entry from the stream."""
    sink, checkpoint = _stream_folders(spark, "streaming_high_priority_alerts")
    stream = streams.entries_stream(spark, table_path(tables_dir, "name_entries"))
    query = streams.high_priority_alerts(stream, sink, checkpoint)
    streams.run_until_done(query)
    schema = sinks.SCORED_ENTRY_SCHEMA
    fields = [schema[c] for c in streams.ALERT_COLUMNS]
    return sinks.read_back(spark, sink, T.StructType(fields))


def streaming_category_counts(spark, tables_dir):
    """Running distinct-entry counts per band from the stream."""
    sink, checkpoint = _stream_folders(spark, "streaming_category_counts")
    stream = streams.entries_stream(spark, table_path(tables_dir, "name_entries"))
    streams.run_until_done(streams.category_counts(stream, sink, checkpoint))
    return streams.read_category_counts(spark, sink)


def streaming_prevalence_windows(spark, tables_dir):
    """Hourly windows of entry time with problem counts, from the stream."""
    sink, checkpoint = _stream_folders(spark, "streaming_prevalence_windows")
    stream = streams.entries_stream(spark, table_path(tables_dir, "name_entries"))
    streams.run_until_done(streams.prevalence_windows(stream, sink, checkpoint))
    streams.close_windows(spark, sink)
    return streams.read_windows(spark, sink)
