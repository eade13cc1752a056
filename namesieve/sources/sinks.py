"""Writing results: feature and HIGH exports, partitioned tables and upserts.

All writers are plain Parquet through the DataFrame writer, so they run as
one distributed job. A day or a batch has a folder of its own, and writing it
again replaces that folder alone, so a rerun repeats nothing and a failed
write leaves all other folders as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.entries import DISTINCT_SCORED_ENTRIES_SQL, distinct_entries, utc_date
from namesieve.operators.features import name_features
from namesieve.operators.scoring import high_priority, scored_features


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``; ``dynamic`` replaces only the written partitions."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written data set with the columns and types it was written with.

    Partition columns come back with their declared type and NULL partitions
    as NULL, instead of types inferred from folder names. A stream sink that
    has not committed a batch yet reads as an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def export_name_features(entries: DataFrame, path: str, name: str = "name") -> DataFrame:
    """Write every row with its fifteen features (no score), replacing ``path``.

    Returns the rows read back from the written folder.
    """
    features = name_features(entries, name)
    write_parquet(features, path)
    return read_back(entries.sparkSession, path, features.schema)


def export_high_priority(
    entries: DataFrame, path: str, name: str = "name", rules: ScoreRules = DEFAULT_RULES
) -> DataFrame:
    """Write the HIGH rows with features, score and band, replacing ``path``."""
    high = high_priority(scored_features(entries, name, rules), rules)
    write_parquet(high, path)
    return read_back(entries.sparkSession, path, high.schema)


def clustered_for_partitions(df: DataFrame, partition: str) -> DataFrame:
    """Rebalance on ``partition`` before a partitioned write.

    Rows of one partition value go to one task, so a write makes about one
    file per value instead of one per value for every task. Adaptive
    execution splits a value with a large share of the rows over several
    tasks and merges small ones, so no task receives a whole hot value, and
    unlike range partitioning no sampling pass recomputes the input.
    """
    return df.hint("rebalance", partition)


def export_partitioned(df: DataFrame, path: str, partition: str) -> DataFrame:
    """Write ``df`` partitioned by ``partition`` (NULL its own folder), replacing ``path``."""
    write_parquet(clustered_for_partitions(df, partition), path, partition_by=(partition,))
    return read_back(df.sparkSession, path, df.schema)


SCORED_DAY_COLUMNS = ("load_date", "entry_id", "name", "anomaly_score", "anomaly_category")


def score_load_days(
    entries: DataFrame,
    path: str,
    days: Sequence[str] | None = None,
    rules: ScoreRules = DEFAULT_RULES,
) -> None:
    """Score the entries loaded on ``days`` (UTC dates, all when None) into ``path``.

    The table is partitioned by ``load_date``. Each of the ``days`` is read by its
    range of load times and replaces its own partition, also when it no longer has
    rows; other days stay as they are. Copies of an entry share their load date, so
    they are removed within each day.
    """
    if days is None:
        scored = scored_features(entries, "name", rules).withColumn("load_date", utc_date(F.col("loaded_at")))
        rows = clustered_for_partitions(distinct_entries(scored.select(*SCORED_DAY_COLUMNS)), "load_date")
        write_parquet(rows, path, partition_by=("load_date",), dynamic=True)
        return
    for day in days:
        scored = scored_features(loaded_on(entries, day), "name", rules)
        write_parquet(distinct_entries(scored.select(*SCORED_DAY_COLUMNS[1:])), f"{path}/load_date={day}")


def loaded_on(entries: DataFrame, day: str) -> DataFrame:
    """The entries loaded on a UTC date, by a range of ``loaded_at`` that the scan can use."""
    start = dt.datetime.fromisoformat(str(day)).replace(tzinfo=dt.timezone.utc)
    loaded = F.col("loaded_at")
    return entries.where((loaded >= F.lit(start)) & (loaded < F.lit(start + dt.timedelta(days=1))))


SCORED_DAY_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("entry_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("anomaly_score", T.IntegerType()),
        T.StructField("anomaly_category", T.StringType()),
    ]
)


SCORED_ENTRY_COLUMNS = (
    "entry_id",
    "source_id",
    "name",
    "entered_at",
    "loaded_at",
    "anomaly_score",
    "anomaly_category",
)

SCORED_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("source_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("anomaly_score", T.IntegerType()),
        T.StructField("anomaly_category", T.StringType()),
    ]
)


def upsert_scored_entries(
    spark: SparkSession, batch: DataFrame, target: str, merge: int, rules: ScoreRules = DEFAULT_RULES
) -> None:
    """Merge a batch of entries into the scored table at ``target``, keyed by entry id.

    The batch is scored and written as merge number ``merge``; no stored row is
    read or rewritten, so the cost follows the batch and a crash loses nothing.
    Reading the table keeps each id's row from its highest merge. Number
    merges in the order they apply, such as by load day: merging a batch again under
    its number replaces it and changes nothing.
    """
    scored = scored_features(batch, "name", rules).select(*SCORED_ENTRY_COLUMNS)
    write_parquet(distinct_entries(scored), f"{target}/merge={merge}")


def read_scored_entries(spark: SparkSession, target: str) -> DataFrame:
    """The merged table: one row per entry id, from the latest merge that has it."""
    merged = read_back(spark, target, T.StructType([*SCORED_ENTRY_SCHEMA.fields, T.StructField("merge", T.IntegerType())]))
    latest = F.max(F.struct("merge", *SCORED_ENTRY_COLUMNS[1:])).alias("row")
    return merged.groupBy("entry_id").agg(latest).select("entry_id", *[f"row.{c}" for c in SCORED_ENTRY_COLUMNS[1:]])


DAILY_PARTITION_SCORING_SQL = f"""
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, entry_id, name, anomaly_score, anomaly_category
FROM ({DISTINCT_SCORED_ENTRIES_SQL})"""

SCORED_ENTRIES_UPSERT_SQL = f"""
SELECT entry_id, source_id, name, entered_at, loaded_at, anomaly_score, anomaly_category
FROM ({DISTINCT_SCORED_ENTRIES_SQL})"""
