"""Structured Streaming jobs over name entries.

Entries arrive as Parquet files. Every micro-batch adds the entries that no
earlier batch had, in a folder named after the batch: a batch that is
replayed after a failure replaces its own folder. Copies of an entry share their
load time, so a batch is compared only with stored entries from its own range
of load times. No entry is dropped for being late, and no state grows in
memory, however the input is split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.entries import DISTINCT_SCORED_ENTRIES_SQL
from namesieve.operators.scoring import high_priority, scored_features
from namesieve.sources.sinks import SCORED_ENTRY_COLUMNS, read_back, write_parquet
from namesieve.sources.tables import NAME_ENTRIES_SCHEMA, stream_source_path

STORED_KEY = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch", T.LongType()),
    ]
)


def entries_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Name entries read as a stream from a folder (or a single file) of Parquet, some files per batch."""
    reader = spark.readStream.schema(NAME_ENTRIES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def store_new_entries(batch: DataFrame, batch_id: int, store: str) -> str:
    """Write the entries of ``batch`` that no other batch stored, and return their folder.

    ``batch`` needs ``entry_id`` and ``loaded_at``; an id is stored once.
    """
    span = batch.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).first()
    known = read_back(batch.sparkSession, store, STORED_KEY).where(F.col("batch") != batch_id)
    known = known.where(F.col("loaded_at").between(F.lit(span["first"]), F.lit(span["last"])))
    new = batch.dropDuplicates(["entry_id"]).join(known.select("entry_id"), "entry_id", "left_anti")
    folder = f"{store}/batch={batch_id}"
    write_parquet(new.select(*batch.columns), folder)
    return folder


def _start(
    rows: DataFrame, write: Callable[[DataFrame, int], object], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def incremental_scoring(
    stream: DataFrame, sink: str, checkpoint: str, rules: ScoreRules = DEFAULT_RULES, available_now: bool = True
) -> StreamingQuery:
    """Score each distinct entry once and append it to the Parquet table at ``sink``."""
    scored = scored_features(stream, "name", rules).select(*SCORED_ENTRY_COLUMNS)
    return _start(scored, lambda batch, n: store_new_entries(batch, n, sink) and None, checkpoint, available_now)


ALERT_COLUMNS = ("entry_id", "source_id", "name", "loaded_at", "anomaly_score")


def high_priority_alerts(
    stream: DataFrame, sink: str, checkpoint: str, rules: ScoreRules = DEFAULT_RULES, available_now: bool = True
) -> StreamingQuery:
    """Append one alert row per distinct HIGH entry to the Parquet table at ``sink``."""
    alerts = high_priority(scored_features(stream, "name", rules), rules).select(*ALERT_COLUMNS)
    return _start(alerts, lambda batch, n: store_new_entries(batch, n, sink) and None, checkpoint, available_now)


def _counted(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    count: Callable[[DataFrame], DataFrame],
    available_now: bool,
    then: Callable[[SparkSession, int], None] = lambda spark, batch_id: None,
) -> StreamingQuery:
    """Store each batch's new entries under ``sink``/entries and their counts under ``sink``/counts, ``then`` go on."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = store_new_entries(batch, batch_id, f"{sink}/entries")
        new = batch.sparkSession.read.schema(batch.schema).parquet(folder)
        write_parquet(count(new), f"{sink}/counts/batch={batch_id}")
        then(batch.sparkSession, batch_id)

    return _start(stream.select("entry_id", "name", "entered_at", "loaded_at"), write, checkpoint, available_now)


CATEGORY_COUNTS = T.StructType([T.StructField("anomaly_category", T.StringType()), T.StructField("entries", T.LongType())])


def category_counts(
    stream: DataFrame, sink: str, checkpoint: str, rules: ScoreRules = DEFAULT_RULES, available_now: bool = True
) -> StreamingQuery:
    """Keep a running count of distinct entries per band; read it with ``read_category_counts``."""

    def count(new: DataFrame) -> DataFrame:
        return scored_features(new, "name", rules).groupBy("anomaly_category").agg(F.count("*").alias("entries"))

    return _counted(stream, sink, checkpoint, count, available_now)


def read_category_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct entries per band so far: the sum over all batches."""
    counts = read_back(spark, f"{sink}/counts", CATEGORY_COUNTS)
    return counts.groupBy("anomaly_category").agg(F.sum("entries").alias("entries"))


WINDOW_COLUMNS = ("window_start", "window_end", "entries", "empty", "non_latin", "digits", "special", "high")
WINDOW_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType()) for c in WINDOW_COLUMNS[:2]]
    + [T.StructField(c, T.LongType()) for c in WINDOW_COLUMNS[2:]]
)


def prevalence_windows(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = "2 hours",
    window: str = "1 hour",
    rules: ScoreRules = DEFAULT_RULES,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly windows of entry time with problem counts, each written once; read them with ``read_windows``.

    Entries arrive in load order, so a window is final when an entry was loaded ``lateness`` after the window's
    end. The batch with that entry writes the window, to a folder that only a replay of the batch replaces.

    Rows loaded more than ``lateness`` after they were entered are never
    counted. That rule uses the row's own two times, and windows are summed over
    batches, so neither batch sizes nor restarts change a window.
    """
    on_time = stream.where(F.col("loaded_at") <= F.col("entered_at") + F.expr(f"INTERVAL {lateness}"))

    def count(new: DataFrame) -> DataFrame:
        counts = scored_features(new, "name", rules).groupBy(F.window("entered_at", window).alias("w")).agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("is_empty")).alias("empty"),
            F.count_if(F.col("has_chinese") | F.col("has_arabic") | F.col("has_cyrillic")).alias("non_latin"),
            F.count_if(F.col("has_digits")).alias("digits"),
            F.count_if(F.col("has_special_chars")).alias("special"),
            F.count_if(F.col("anomaly_score") >= rules.high_from).alias("high"),
        )
        return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *WINDOW_COLUMNS[2:])

    def emit(spark: SparkSession, batch_id: int) -> None:
        loads = read_back(spark, f"{sink}/entries", STORED_KEY)
        earlier = F.when(F.col("batch") < batch_id, F.col("loaded_at"))
        before, newest = loads.agg(F.max(earlier), F.max("loaded_at")).first()
        closed = F.col("window_end") + F.expr(f"INTERVAL {lateness}")
        final = (closed < F.lit(newest).cast("timestamp")) & F.coalesce(closed >= F.lit(before).cast("timestamp"), F.lit(True))
        write_parquet(_summed_windows(spark, sink, final), f"{sink}/windows/batch={batch_id}")

    return _counted(on_time, sink, checkpoint, count, available_now, emit)


def _summed_windows(spark: SparkSession, sink: str, wanted: Column) -> DataFrame:
    """The wanted windows with their counts over all batches."""
    windows = read_back(spark, f"{sink}/counts", WINDOW_SCHEMA).where(wanted).groupBy("window_start", "window_end")
    return windows.agg(*[F.sum(c).alias(c) for c in WINDOW_COLUMNS[2:]])


def read_windows(spark: SparkSession, sink: str) -> DataFrame:
    """The windows written so far."""
    return read_back(spark, f"{sink}/windows", WINDOW_SCHEMA)


def close_windows(spark: SparkSession, sink: str) -> None:
    """Write the windows that are still open, once the input has ended. Doing so again changes nothing."""
    written = read_back(spark, f"{sink}/windows", T.StructType([*WINDOW_SCHEMA.fields, T.StructField("batch", T.LongType())])).where("batch >= 0")
    still_open = _summed_windows(spark, sink, F.lit(True)).join(written.select("window_start"), "window_start", "left_anti")
    write_parquet(still_open.select(*WINDOW_COLUMNS), f"{sink}/windows/batch=-1")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish and surface any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


INCREMENTAL_NAME_SCORING_SQL = f"""
SELECT entry_id, source_id, name, entered_at, loaded_at, anomaly_score, anomaly_category
FROM ({DISTINCT_SCORED_ENTRIES_SQL})"""

STREAMING_HIGH_PRIORITY_ALERTS_SQL = f"""
SELECT entry_id, source_id, name, loaded_at, anomaly_score
FROM ({DISTINCT_SCORED_ENTRIES_SQL}) WHERE anomaly_category = 'HIGH'"""

STREAMING_CATEGORY_COUNTS_SQL = f"""
SELECT anomaly_category, count(*) AS entries FROM ({DISTINCT_SCORED_ENTRIES_SQL}) GROUP BY anomaly_category"""

STREAMING_PREVALENCE_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, entered_at) AS window_start,
  time_bucket(INTERVAL 1 HOUR, entered_at) + INTERVAL 1 HOUR AS window_end,
  count(*) AS entries,
  count(*) FILTER (WHERE is_empty) AS empty,
  count(*) FILTER (WHERE has_chinese OR has_arabic OR has_cyrillic) AS non_latin,
  count(*) FILTER (WHERE has_digits) AS digits,
  count(*) FILTER (WHERE has_special_chars) AS special,
  count(*) FILTER (WHERE anomaly_category = 'HIGH') AS high
FROM ({DISTINCT_SCORED_ENTRIES_SQL})
WHERE loaded_at <= entered_at + INTERVAL 2 HOUR
GROUP BY 1, 2"""
