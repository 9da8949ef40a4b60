"""IP address tables maintained incrementally from a stream of logins.

Logins may arrive out of order and late logins are never dropped, so there is no watermark. Each batch
writes rows only for the affected IPs or accounts, and looks up each table by its bucket key to
avoid shuffling stored data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparksieve.operators import timeline
from sparksieve.operators.relational import first_per_key, filter_not_null
from sparksieve.schemas import LOGIN, LONG, STRING, TIMESTAMP, nullable_struct
from sparksieve.storage.scratch import save
from sparksieve.storage.store import Commit, Store, Table
from sparksieve.streaming.batches import Schedule, maintain_store


def _aggregate_visits(visits: DataFrame) -> DataFrame:
    return visits.groupBy("person_id", "ip", "user_name").agg(
        F.sum("login_count").alias("login_count"),
        F.min("first_seen").alias("first_seen"),
    )


def _get_earliest_uses(uses: DataFrame) -> DataFrame:
    return first_per_key(uses, ["ip"], "login_time", "person_id")


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert revision per IP: the highest account count, then the earliest first two accounts."""
    return first_per_key(
        alerts,
        ["ip"],
        F.desc("account_count"),
        "used_since",
        "first_id",
        "shared_since",
        "second_id",
    )


FIRST_USES = Table(
    "first_uses", LOGIN, ("ip", "person_id"), timeline.first_uses
).bucketed()
EARLIEST_USES = Table("earliest_uses", LOGIN, ("ip",), _get_earliest_uses).bucketed()
ALERTS = Table(
    "alerts",
    nullable_struct(
        ip=STRING,
        first_id=LONG,
        second_id=LONG,
        used_since=TIMESTAMP,
        shared_since=TIMESTAMP,
        account_count=LONG,
    ),
    ("ip",),
    _get_latest_alerts,
).bucketed()
OTHER_ADDRESSES = Table(
    "other_addresses",
    nullable_struct(
        person_id=LONG,
        ip=STRING,
        user_name=STRING,
        login_count=LONG,
        first_seen=TIMESTAMP,
    ),
    ("person_id", "ip"),
    _aggregate_visits,
)


def _compute_alert_updates(store: Store, uses: DataFrame) -> DataFrame:
    """Compute alerts for the IPs in a batch's first ``uses``, taking stored state into account.

    Only accounts in the batch can replace an alert's first two accounts, and only new accounts increase
    its count. The remaining accounts of a high-traffic gateway therefore never need reprocessing.
    """
    batch_ips = uses.select("ip").distinct()
    alerts = save(store.read(ALERTS, matching=batch_ips))
    single_account_uses = save(
        store.read(EARLIEST_USES, matching=batch_ips.join(alerts, "ip", "left_anti"))
    )

    first_two_uses = alerts.selectExpr(
        "ip",
        "stack(2, first_id, used_since, second_id, shared_since) AS (person_id, login_time)",
    )
    candidate_uses = timeline.first_uses(
        uses.unionByName(single_account_uses).unionByName(first_two_uses)
    )
    uncounted_uses = store.unknown(FIRST_USES, uses).unionByName(single_account_uses)
    partial_counts = uncounted_uses.selectExpr("ip", "1L AS account_count").union(
        alerts.select("ip", "account_count")
    )
    return timeline.build_shared_ip_alerts(candidate_uses, partial_counts)


def alert_on_shared_addresses(
    logins: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain a row in ``ALERTS`` for each IP used by two or more accounts. Late logins update the alert."""

    def update(batch: DataFrame, commit: Commit) -> None:
        uses = commit.upsert(FIRST_USES, batch)
        commit.upsert(EARLIEST_USES, uses)
        if store.has_table(FIRST_USES):
            alerts = _compute_alert_updates(store, uses)
        else:
            alerts = timeline.build_shared_ip_alerts(
                uses, uses.selectExpr("ip", "1L AS account_count")
            )
        commit.upsert(ALERTS, alerts, is_merged=True)

    return maintain_store(
        timeline.filter_complete_logins(logins), store, schedule, update
    )


def track_other_addresses(
    logins: DataFrame, persons: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Aggregate known accounts' logins from IPs other than their signup IP into ``OTHER_ADDRESSES``."""
    accounts = persons.selectExpr("id AS person_id", "user_name", "first_ip").distinct()

    def update(batch: DataFrame, commit: Commit) -> None:
        visits = batch.groupBy("person_id", "ip").agg(
            F.count("*").alias("login_count"), F.min("login_time").alias("first_seen")
        )
        commit.upsert(
            OTHER_ADDRESSES,
            visits.join(accounts, "person_id").filter("NOT ip <=> first_ip"),
            is_merged=True,
        )

    return maintain_store(
        filter_not_null(logins, "person_id", "ip"), store, schedule, update
    )
