"""Validated load of raw name entries into a clean table and a quarantine.

The raw table is read with its declared schema (a stored schema that differs
fails the load), copies are removed, and each distinct entry is either valid
or set aside with the first reason it fails. Valid and quarantined rows are
written from one validated table that is itself written once, so the
validation runs a single time however many outputs read it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from namesieve.operators.entries import quarantined_entries, valid_entries, validate_entries
from namesieve.sources.sinks import read_back, write_parquet
from namesieve.sources.tables import NAME_ENTRIES_SCHEMA, NAME_SOURCES_SCHEMA, check_every_file, read_parquet

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class LoadPaths:
    validated: str
    clean: str
    quarantine: str

    @classmethod
    def under(cls, folder: str) -> "LoadPaths":
        return cls(**{f: os.path.join(folder, f) for f in cls.__dataclass_fields__})


def run_validated_load(
    spark: SparkSession, entries_path: str, sources_path: str, paths: LoadPaths
) -> tuple[DataFrame, DataFrame]:
    """Load, validate and write; returns the clean and quarantine tables as read back."""
    check_every_file(spark, entries_path, NAME_ENTRIES_SCHEMA)
    entries = read_parquet(spark, entries_path, NAME_ENTRIES_SCHEMA)
    sources = read_parquet(spark, sources_path, NAME_SOURCES_SCHEMA)
    validated = validate_entries(entries, sources)
    write_parquet(validated, paths.validated)
    stored = read_back(spark, paths.validated, validated.schema)
    write_parquet(valid_entries(stored), paths.clean)
    write_parquet(quarantined_entries(stored), paths.quarantine)
    return (
        read_back(spark, paths.clean, NAME_ENTRIES_SCHEMA),
        read_back(spark, paths.quarantine, QUARANTINE_SCHEMA),
    )
