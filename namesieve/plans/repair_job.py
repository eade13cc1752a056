"""Writing repaired names, and apart from them the entries without a usable one."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.repair import repaired_entries
from namesieve.sources.sinks import read_back, write_parquet


@dataclass(frozen=True)
class RepairPaths:
    """Where the job writes. Each path is replaced on every run."""

    repaired: str
    unusable: str

    @classmethod
    def under(cls, folder: str) -> "RepairPaths":
        return cls(**{f: os.path.join(folder, f) for f in cls.__dataclass_fields__})


def run_repair(entries: DataFrame, paths: RepairPaths, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Write every entry with its repaired name, and those without one to a table of their own.

    Returns the first table as read back. Names are repaired once: the second table is made from the first.
    """
    repaired = repaired_entries(entries, rules)
    write_parquet(repaired, paths.repaired)
    stored = read_back(entries.sparkSession, paths.repaired, repaired.schema)
    write_parquet(stored.where("clean_name IS NULL").select("entry_id", "name", "titles"), paths.unusable)
    return stored
