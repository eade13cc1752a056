"""The whole name-parts run over a person table.

Writes the outlier pairs, the records with spaces, the middle-name pattern
counts, the first-length histogram and its density curve, then returns one
row per metric. The person table is read four times: once for all statistics and
counts, then for the outliers, the records with spaces and the histogram. The
density follows from the written histogram.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.operators.corrections import CORRECTED_PERSONS_SQL
from namesieve.operators.parts import (
    PART_COLUMNS,
    density_of_counts,
    first_length_histogram,
    length_outliers,
    middle_pattern_aggregates,
    middle_pattern_rows,
    names_with_spaces,
    part_features,
    parts_profile_metrics_sql,
)
from namesieve.sources.sinks import write_parquet

METRICS = (
    "avg_first_length",
    "stddev_first_length",
    "avg_last_length",
    "stddev_last_length",
    "first_bound",
    "last_bound",
    "outlier_pairs",
    "space_records",
    "middle_initial",
    "full_middle_name",
    "missing_middle_name",
    "records",
)


@dataclass(frozen=True)
class PartsJobPaths:
    """Where the run writes. Each path is replaced on every run."""

    length_outliers: str
    names_with_spaces: str
    middle_name_patterns: str
    first_length_histogram: str
    first_length_density: str

    @classmethod
    def under(cls, folder: str) -> "PartsJobPaths":
        return cls(**{f: os.path.join(folder, f) for f in cls.__dataclass_fields__})


def run_parts_job(
    persons: DataFrame,
    paths: PartsJobPaths,
    k: float = 2.0,
    key: str = "record_id",
    columns: Mapping[str, str] = PART_COLUMNS,
) -> DataFrame:
    """Run the name-parts profile end to end and return (metric, value) rows."""
    spark = persons.sparkSession
    averages = {f"avg_{part}_length": F.avg(f"{part}_length") for part in ("first", "last")}
    deviations = {f"stddev_{part}_length": F.stddev_samp(f"{part}_length") for part in ("first", "last")}
    bounds = {
        f"{part}_bound": averages[f"avg_{part}_length"] + F.lit(float(k)) * deviations[f"stddev_{part}_length"]
        for part in ("first", "last")
    }
    summed = part_features(persons, columns).agg(
        *[value.alias(name) for name, value in (averages | deviations | bounds).items()],
        F.count_if(F.col("has_space")).alias("space_records"),
        *middle_pattern_aggregates(columns),
        F.count(F.lit(1)).alias("records"),
    )
    (row,) = summed.collect()
    totals = spark.createDataFrame([row], summed.schema)
    found = {f"{part}_length": F.lit(row[f"{part}_bound"]).cast("double") for part in ("first", "last")}

    write_parquet(length_outliers(persons, k, columns, found), paths.length_outliers)
    write_parquet(names_with_spaces(persons, key, columns), paths.names_with_spaces)
    write_parquet(middle_pattern_rows(totals), paths.middle_name_patterns)
    write_parquet(first_length_histogram(persons, columns), paths.first_length_histogram)
    lengths = spark.read.parquet(paths.first_length_histogram).where("count > 0")
    density = density_of_counts(lengths.select(F.col("length").alias("l"), F.col("count").alias("c")))
    write_parquet(density, paths.first_length_density)

    pairs = spark.read.parquet(paths.length_outliers).agg(F.count(F.lit(1))).scalar()
    wide = totals.withColumnsRenamed({"full_middle": "full_middle_name", "missing_middle": "missing_middle_name"})
    wide = wide.withColumn("outlier_pairs", pairs)
    entries = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in METRICS)
    return wide.selectExpr(f"stack({len(METRICS)}, {entries}) AS (metric, value)")


CORRECTED_PARTS_PROFILE_SQL = parts_profile_metrics_sql(f"({CORRECTED_PERSONS_SQL})")
