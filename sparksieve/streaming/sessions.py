"""Incremental sessionization of out-of-order logins, tracking sessions in which multiple accounts share an IP.

Late logins are never dropped, so sessions are never final and there is no watermark. Instead of raw
logins, the state holds one row per session and one per account in a shared session. Each batch
processes and writes only the sessions containing its logins. Membership lookups are limited to the batch's
accounts, so the cost of a long-running gateway session does not grow with its size. Members are
recounted only when a late login merges shared sessions, which may have accounts in common.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparksieve.functions.times import to_micros
from sparksieve.operators.relational import count_by
from sparksieve.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    drop_superseded,
    extend_sessions,
    assign_sessions,
    session_members,
)
from sparksieve.operators.timeline import filter_complete_logins
from sparksieve.schemas import LOGIN, LONG, STRING, TIMESTAMP, nullable_struct
from sparksieve.storage.scratch import save, save_with_metric
from sparksieve.storage.store import Commit, Store, Table
from sparksieve.streaming.batches import Schedule, maintain_store

_SESSION_BASE_SCHEMA = nullable_struct(
    ip=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, login_count=LONG
)

ALL_SESSIONS = Table(
    "all_sessions",
    StructType([*_SESSION_BASE_SCHEMA, *nullable_struct(low_id=LONG, high_id=LONG)]),
    ("ip",),
    drop_superseded,
).bucketed()
SESSIONS = Table(
    "shared_sessions",
    StructType([*_SESSION_BASE_SCHEMA, *nullable_struct(account_count=LONG)]),
    ("ip",),
    drop_superseded,
).bucketed()
# A member references its session by a timestamp within it, which remains valid when the session is extended.
MEMBERS = Table(
    "session_members", LOGIN, ("ip", "person_id"), DataFrame.distinct
).bucketed()


def _read_candidate_sessions(
    store: Store, table: Table, logins: DataFrame, gap: timedelta
) -> DataFrame:
    """Read sessions for the logins' IPs, excluding those that ended more than ``gap`` before the earliest login."""
    if not store.has_table(table):
        return store.read(table)
    (earliest_micros,) = logins.agg(F.min(F.unix_micros("login_time"))).first()
    is_recent = F.col("session_end") >= F.timestamp_micros(
        F.lit(earliest_micros).cast("long") - to_micros(gap)
    )
    return save(
        store.read(table, matching=logins.select("ip").distinct(), where=is_recent)
    )


def _find_new_members(
    store: Store, shared: DataFrame, candidates: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the ``candidates`` that are not yet stored as members of their ``shared`` sessions."""
    stored_members = store.read(MEMBERS, matching=candidates.select(*MEMBERS.key))
    return candidates.join(
        session_members(shared, stored_members, gap), candidates.columns, "left_anti"
    )


def _get_previous_account_counts(
    store: Store, shared: DataFrame, logins: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the ``account_count`` each ``shared`` session inherits from the stored sessions that ``logins`` extend."""
    previous_sessions = _read_candidate_sessions(
        store, SESSIONS, logins, gap
    ).selectExpr("ip", "session_start AS login_time", "account_count")
    previous_counts = assign_sessions(shared, previous_sessions, gap).groupBy(
        *SESSION_KEY
    )
    previous_counts = previous_counts.agg(
        (F.count("*") > 1).alias("is_joined"),
        F.max("account_count").alias("account_count"),
    )
    previous_counts, min_merged_start = save_with_metric(
        previous_counts, F.expr("min(if(is_joined, unix_micros(session_start), NULL))")
    )
    inherited_counts = previous_counts.filter("NOT is_joined").drop("is_joined")
    if min_merged_start is None:
        return inherited_counts
    merged_keys = previous_counts.filter("is_joined").select(*SESSION_KEY)
    stored_members = store.read(
        MEMBERS,
        merged_keys.select("ip"),
        where=F.col("login_time") >= F.timestamp_micros(F.lit(min_merged_start)),
    )
    members = session_members(
        shared.join(merged_keys, SESSION_KEY), stored_members, gap
    )
    return inherited_counts.unionByName(
        count_by(members, *SESSION_KEY, name="account_count")
    )


def track_shared_sessions(
    logins: DataFrame, store: Store, schedule: Schedule, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain multi-account sessions in ``SESSIONS``. A late login may merge two sessions.

    ``gap`` must not change for a given store.
    """

    def update(batch: DataFrame, commit: Commit) -> None:
        stored_sessions = _read_candidate_sessions(store, ALL_SESSIONS, batch, gap)
        updated_sessions = commit.upsert(
            ALL_SESSIONS, extend_sessions(stored_sessions, batch, gap), is_merged=True
        )
        shared = updated_sessions.filter("low_id != high_id")

        # Single-account sessions have no stored members, so add the account when its session becomes shared.
        single_account_logins = (
            stored_sessions.filter("low_id = high_id")
            .select("low_id", "ip", "session_start")
            .toDF(*LOGIN.names)
        )
        new_members = session_members(
            shared, batch.unionByName(single_account_logins), gap
        )
        partial_counts = []
        if store.has_table(SESSIONS):
            new_members = _find_new_members(store, shared, save(new_members), gap)
            partial_counts.append(
                _get_previous_account_counts(store, shared, batch, gap)
            )
        new_members = commit.upsert(
            MEMBERS,
            new_members.withColumnRenamed("session_start", "login_time"),
            is_merged=True,
        )
        partial_counts.append(
            new_members.selectExpr(
                "ip", "login_time AS session_start", "1L AS account_count"
            )
        )

        account_counts = reduce(DataFrame.unionByName, partial_counts).groupBy(
            *SESSION_KEY
        )
        account_counts = account_counts.agg(
            F.sum("account_count").alias("account_count")
        )
        commit.upsert(
            SESSIONS, shared.join(account_counts, SESSION_KEY), is_merged=True
        )

    return maintain_store(filter_complete_logins(logins), store, schedule, update)
