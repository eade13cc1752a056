"""Physical plans: native expressions only, single scans, pruned columns, partial limits."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from namesieve.plans import runs

LAZY_RUNS = [
    "name_cleaning", "script_flags", "character_flags", "punctuation_features", "name_features",
    "anomaly_scores", "custom_weight_scores", "anomaly_distribution", "score_histogram", "top_anomalies",
    "top_anomalies_per_source", "high_priority_names", "prevalence_report", "distinct_name_prevalence",
    "prevalence_by_source", "flag_cooccurrence", "title_prefix_counts", "sampled_prevalence_estimate",
    "name_length_stats", "short_names", "long_names", "name_length_histogram", "name_length_outliers",
    "whitespace_padded_names", "frequent_name_values", "approx_distinct_names_by_source",
    "approx_name_length_quantiles", "flag_examples", "redelivered_entries", "anomaly_share_by_source",
    "source_quality_ranking", "daily_anomaly_trend", "review_outcome_by_category", "name_part_features",
    "name_part_preview", "names_with_spaces", "part_length_stats", "part_outlier_bounds", "length_outliers",
    "middle_name_patterns", "first_length_histogram", "first_length_density", "configurable_length_outliers",
    "parts_profile_by_source", "person_part_scores", "person_part_prevalence",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_RUNS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(getattr(runs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, name


def test_prevalence_report_is_one_scan_of_one_column(spark, sf0001):
    plan = plan_of(runs.prevalence_report(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<name:string>"]


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    for run in (runs.top_anomalies_per_source, runs.flag_examples):
        plan = plan_of(run(spark, sf0001))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_is_a_take_ordered(spark, sf0001):
    plan = plan_of(runs.top_anomalies(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "Filter" not in plan.split("TakeOrderedAndProject")[1]


def test_outlier_bounds_are_subqueries_not_joins(spark, sf0001):
    for run in (runs.length_outliers, runs.name_length_outliers, runs.configurable_length_outliers):
        plan = plan_of(run(spark, sf0001))
        assert "Subquery" in plan
        assert "Join" not in plan and "CartesianProduct" not in plan


def test_dimension_joins_come_after_the_aggregate(spark, sf0001):
    plan = plan_of(runs.prevalence_by_source(spark, sf0001))
    physical = plan.split("\n\n")[0]
    join_line = next(i for i, l in enumerate(physical.splitlines()) if "Join" in l)
    agg_line = next(i for i, l in enumerate(physical.splitlines()) if "HashAggregate" in l)
    assert join_line < agg_line


def test_counting_aggregates_are_partial(spark, sf0001):
    for run in (runs.frequent_name_values, runs.redelivered_entries, runs.distinct_name_prevalence):
        plan = plan_of(run(spark, sf0001))
        assert "partial_" in plan or re.search(r"HashAggregate.*\n.*Keys", plan)


def test_scans_prune_columns(spark, sf0001):
    plan = plan_of(runs.middle_name_patterns(spark, sf0001))
    schema = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schema and "record_id" not in schema[0] and "middle_name" in schema[0]


def test_histograms_and_density_scan_once(spark, sf0001):
    for run in (runs.name_length_histogram, runs.first_length_histogram, runs.first_length_density):
        plan = plan_of(run(spark, sf0001))
        assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1, run.__name__


def test_partitioned_writes_rebalance_on_the_partition_column(spark, sf0001):
    from namesieve.sources.sinks import clustered_for_partitions

    high = runs.high_priority_names(spark, sf0001)
    plan = plan_of(clustered_for_partitions(high, "source_id"))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert "rangepartitioning" not in plan.lower()
