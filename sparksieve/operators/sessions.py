"""Sessionize logins by IP address, starting a new session after more than ``gap`` of inactivity.

A session row contains ``ip``, ``session_start``, ``session_end``, ``login_count`` and the minimum and
maximum account IDs, ``low_id`` and ``high_id``. An IP's logins within a time slot of length ``gap`` always
belong to the same session, so logins are pre-aggregated by slot. This leaves at most one row per IP
and slot, even for hot keys, and only those rows are sorted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparksieve.functions.times import to_micros, micros_between, time_bucket_index

SESSION_GAP = timedelta(minutes=30)
SESSION_KEY = ["ip", "session_start"]


def _aggregate_by_slot(logins: DataFrame, gap: timedelta) -> DataFrame:
    return (
        logins.groupBy("ip", time_bucket_index("login_time", gap).alias("slot"))
        .agg(
            F.min("login_time").alias("session_start"),
            F.max("login_time").alias("session_end"),
            F.count("*").alias("login_count"),
            F.min("person_id").alias("low_id"),
            F.max("person_id").alias("high_id"),
        )
        .drop("slot")
    )


def _span_window(frame_end: int) -> WindowSpec:
    """Return a per-IP window up to row offset ``frame_end``, ordered by start time, then descending login count."""
    window = Window.partitionBy("ip").orderBy("session_start", F.desc("login_count"))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _with_previous_max_end(spans: DataFrame) -> DataFrame:
    return spans.withColumn("earlier_end", F.max("session_end").over(_span_window(-1)))


def extend_sessions(
    existing_sessions: DataFrame, logins: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge new ``logins`` with ``existing_sessions`` and return only the new, extended or merged sessions."""
    spans = _aggregate_by_slot(logins, gap).withColumn("is_new", F.lit(True))
    spans = _with_previous_max_end(
        spans.unionByName(existing_sessions.withColumn("is_new", F.lit(False)))
    )
    is_continuation = micros_between("earlier_end", "session_start") <= to_micros(gap)
    new_session_start = F.when(is_continuation, None).otherwise(F.col("session_start"))
    return (
        spans.withColumn(
            "session_start",
            F.max(new_session_start).over(_span_window(Window.currentRow)),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("login_count").alias("login_count"),
            F.min("low_id").alias("low_id"),
            F.max("high_id").alias("high_id"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def drop_superseded(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each session. Sessions only grow, so the latest version spans all earlier ones."""
    return (
        _with_previous_max_end(versions)
        .filter("earlier_end IS NULL OR earlier_end < session_start")
        .drop("earlier_end")
    )


def assign_sessions(
    sessions: DataFrame, df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Add ``session_start`` by matching rows to ``sessions`` on ``ip`` and ``login_time``. Drop unmatched rows."""
    slots = F.sequence(
        time_bucket_index("session_start", gap), time_bucket_index("session_end", gap)
    )
    return (
        df.withColumn("slot", time_bucket_index("login_time", gap))
        .join(
            sessions.select(*SESSION_KEY, F.explode(slots).alias("slot")),
            ["ip", "slot"],
        )
        .drop("slot")
    )


def session_members(
    sessions: DataFrame, logins: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return the distinct ``person_id`` values of the ``logins`` in each session."""
    return (
        assign_sessions(sessions, logins, gap)
        .select(*SESSION_KEY, "person_id")
        .distinct()
    )
