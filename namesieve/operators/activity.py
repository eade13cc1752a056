"""When sources changed, and when people typed: change points and sessions of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators.entries import DISTINCT_SCORED_ENTRIES_SQL, scored_entries, utc_date


def source_change_points(entries: DataFrame, critical: float = 1.63, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Per source, the day from which its share of HIGH names differs most from the share before.

    Entries and HIGH names are summed up day by day. The day on which the running sum of HIGH names is furthest from its
    expected course (the earliest in a tie) is the last one before the change. ``strength`` scales that distance by what
    chance would give; above ``critical`` (about 1% false alarms) the source counts as ``changed``. Without any
    distance there is no change day. Only one row per source and day is ordered.
    """
    scored = scored_entries(entries, ("source_id", "entered_at"), rules=rules)
    days = scored.groupBy("source_id", utc_date(F.col("entered_at")).alias("day")).agg(
        F.count("*").alias("n"), F.count_if(F.col("anomaly_category") == "HIGH").alias("h")
    )
    source = Window.partitionBy("source_id")
    until = source.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("entries", "high", "n_until", "h_until")}
    days = (
        days.withColumn("entries", F.sum("n").over(source))
        .withColumn("high", F.sum("h").over(source))
        .withColumn("n_until", F.sum("n").over(until))
        .withColumn("h_until", F.sum("h").over(until))
        .withColumn("next_day", F.lead("day").over(source.orderBy("day")))
        .withColumn("distance", F.abs(whole["entries"] * whole["h_until"] - whole["high"] * whole["n_until"]))
    )
    # The largest distance, and of equal ones the earliest day.
    turn = F.max_by(F.struct("distance", "next_day", "n_until", "h_until"), F.struct("distance", -F.unix_date("day")))
    found = days.groupBy("source_id", "entries", "high").agg(turn.alias("turn")).select("source_id", "entries", "high", "turn.*")
    moved = F.col("distance") > 0
    chance = F.col("entries") * F.sqrt(F.col("high") * (1 - F.col("high") / F.col("entries")))
    strength = F.when(moved, F.col("distance").cast("double") / chance).otherwise(0.0)
    return found.select(
        "source_id", "entries", "high",
        F.when(moved, F.col("next_day")).alias("change_day"),
        F.when(moved, F.col("h_until") / F.col("n_until")).alias("before_share"),
        F.when(moved, (F.col("high") - F.col("h_until")) / (F.col("entries") - F.col("n_until"))).alias("after_share"),
        strength.alias("strength"),
        (strength > critical).alias("changed"),
    )


def entry_sessions(entries: DataFrame, gap_minutes: int = 30, rules: ScoreRules = DEFAULT_RULES) -> DataFrame:
    """Each source's entries in sessions: a new one starts more than ``gap_minutes`` after the entry before.

    Returns the times of the first and last entry, and how many entries, HIGH names and different non-empty names a session has.
    Times are first reduced to slots as long as the gap. Entries of one slot are always in one session, so only
    slots have to be put in order, however many entries a source has.
    """
    slot = F.floor(F.unix_micros("entered_at") / F.lit(gap_minutes * 60_000_000)).alias("slot")
    slots = entries.groupBy("source_id", slot).agg(F.min("entered_at").alias("first"), F.max("entered_at").alias("last"))
    order = Window.partitionBy("source_id").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = F.when(F.coalesce(waited > gap_minutes * 60_000_000, F.lit(True)), F.col("first"))
    slots = slots.withColumn("start", starts).withColumn("session_start", F.last("start", ignorenulls=True).over(order))
    slots = slots.select(F.col("source_id").alias("source"), F.col("slot").alias("at"), "session_start")

    scored = scored_entries(entries, ("source_id", "entered_at", "name_trimmed"), rules=rules).withColumn("slot", slot)
    counted = scored.groupBy("source_id", "slot", "name_trimmed").agg(
        F.count("*").alias("n"), F.count_if(F.col("anomaly_category") == "HIGH").alias("h"), F.max("entered_at").alias("last")
    )
    placed = counted.join(slots, F.col("source_id").eqNullSafe(F.col("source")) & (F.col("slot") == F.col("at")))
    names = placed.groupBy("source_id", "session_start", "name_trimmed").agg(
        F.sum("n").alias("n"), F.sum("h").alias("h"), F.max("last").alias("last")
    )
    return names.groupBy("source_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("n").alias("entries"),
        F.sum("h").alias("high"),
        F.count_if(F.col("name_trimmed") != "").alias("distinct_names"),
    )


SOURCE_CHANGE_POINTS_SQL = f"""
WITH d AS (
  SELECT source_id, entered_at::DATE AS day, count(*) AS n, count(*) FILTER (WHERE anomaly_category = 'HIGH') AS h
  FROM ({DISTINCT_SCORED_ENTRIES_SQL}) GROUP BY ALL
), t AS (SELECT source_id, sum(n) AS entries, sum(h) AS high FROM d GROUP BY source_id),
s AS (
  SELECT t.*, a.day, sum(b.n) AS nu, sum(b.h) AS hu
  FROM t JOIN d AS a ON a.source_id IS NOT DISTINCT FROM t.source_id
  JOIN d AS b ON b.source_id IS NOT DISTINCT FROM t.source_id AND b.day <= a.day GROUP BY ALL
), r AS (SELECT *, abs(entries * hu - high * nu) AS distance, row_number() OVER (PARTITION BY source_id ORDER BY distance DESC, day) AS nth FROM s)
SELECT source_id, entries::BIGINT AS entries, high::BIGINT AS high,
  CASE WHEN distance > 0 THEN (SELECT min(day) FROM d WHERE d.source_id IS NOT DISTINCT FROM r.source_id AND d.day > r.day) END AS change_day,
  CASE WHEN distance > 0 THEN hu / nu END AS before_share,
  CASE WHEN distance > 0 THEN (high - hu) / (entries - nu) END AS after_share,
  CASE WHEN distance > 0 THEN distance / (entries * sqrt(high * (1 - high / entries))) ELSE 0 END AS strength,
  strength > 1.63 AS changed
FROM r WHERE nth = 1"""

ENTRY_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({DISTINCT_SCORED_ENTRIES_SQL})),
b AS (SELECT *, coalesce(entered_at - lag(entered_at) OVER w > INTERVAL 30 MINUTE, true) AS opens
      FROM e WINDOW w AS (PARTITION BY source_id ORDER BY entered_at)),
s AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY source_id ORDER BY entered_at, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT source_id, min(entered_at) AS session_start, max(entered_at) AS session_end, count(*) AS entries,
  count(*) FILTER (WHERE anomaly_category = 'HIGH') AS high, count(DISTINCT name_trimmed) FILTER (WHERE name_trimmed <> '') AS distinct_names
FROM s GROUP BY source_id, session"""
