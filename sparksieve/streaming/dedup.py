"""Streaming deduplication of a topic's messages by payload. Batches must arrive in topic order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparksieve.functions.times import DAY, to_micros
from sparksieve.jobs.ledger import LEDGER, merge_into_ledger, record_digests
from sparksieve.operators.payloads import (
    first_occurrences,
    filter_messages_by_seq,
    deduplicate_within_batches,
    with_digest,
)
from sparksieve.operators.throttling import throttle_arrivals
from sparksieve.schemas import BINARY, TIMESTAMP, nullable_struct
from sparksieve.sources.topics import Topic
from sparksieve.storage.scratch import save, save_with_metric
from sparksieve.storage.store import Commit, Store, Table
from sparksieve.streaming.batches import (
    Schedule,
    commit_once,
    for_each_batch,
    maintain_store,
)
from sparksieve.streaming.relay import publish_as_avro

SUPPRESSED_DIGESTS = Table(
    "held_back", nullable_struct(digest=BINARY, arrived_at=TIMESTAMP)
)


def _register_new_payloads(store: Store, batch: DataFrame, commit: Commit) -> DataFrame:
    """Record a batch's unseen payloads in the ledger and return the first message for each."""
    new_digests = save(store.unknown(LEDGER, first_occurrences(batch)))
    record_digests(commit, new_digests)
    return filter_messages_by_seq(batch, new_digests)


def _recover_ledger(output: Topic, store: Store) -> None:
    """Record payloads that an interrupted run published but did not commit to the ledger."""
    last_publication = output.last_publication()
    if last_publication and not store.has_commit(last_publication.name):
        merge_into_ledger(store, last_publication.messages, last_publication.name)


def deduplicate(
    messages: DataFrame, output: Topic, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Publish the first message for each payload not yet in the store's ``LEDGER``, and record it there.

    The ledger is independent of the checkpoint, so replaying the whole topic publishes no duplicates. This also
    holds if the checkpoint is lost after a failure between the output write and the ledger commit, provided
    no other job publishes to ``output``.
    """

    def update(batch: DataFrame, commit: Commit) -> None:
        output.publish(_register_new_payloads(store, batch, commit), commit.name)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        _recover_ledger(output, store)
        commit_once(store, update, batch, batch_name)

    return for_each_batch(messages, schedule, process_batch)


def deduplicate_to_avro(
    messages: DataFrame,
    schema: StructType,
    output: Topic,
    store: Store,
    schedule: Schedule,
) -> StreamingQuery:
    """Publish the first JSON message for each payload as Avro; each invalid payload is quarantined once."""

    def update(batch: DataFrame, commit: Commit) -> None:
        publish_as_avro(
            _register_new_payloads(store, batch, commit), schema, output, commit
        )

    return maintain_store(messages, store, schedule, update)


def deduplicate_in_state(
    messages: DataFrame, output: Topic, schedule: Schedule
) -> StreamingQuery:
    """Publish each payload once, tracking digests in Spark's state store instead of a ledger.

    This avoids scanning all digests for each batch. However, the digests are lost with the checkpoint, and
    there is no guarantee which duplicate within a batch is published.
    """

    def publish_batch(new_messages: DataFrame, batch_name: str) -> None:
        if not output.publish(new_messages, batch_name):
            # State is updated only when the batch is evaluated, so force evaluation even if it was already published.
            new_messages.write.format("noop").mode("append").save()

    return for_each_batch(
        deduplicate_within_batches(with_digest(messages)).dropDuplicates(["digest"]),
        schedule,
        publish_batch,
    )


def deduplicate_with_ttl(
    messages: DataFrame,
    output: Topic,
    store: Store,
    schedule: Schedule,
    ttl: timedelta = DAY,
) -> StreamingQuery:
    """Suppress duplicates for ``ttl`` after each published message's ``arrived_at``. Batches must be in arrival order.

    Each batch appends only the digests it published to ``SUPPRESSED_DIGESTS``. Once that table reaches the store's
    ``max_parts``, it is compacted to its unexpired entries, and the job deletes the superseded parts it wrote.
    """

    def update(batch: DataFrame, commit: Commit) -> None:
        arrivals = with_digest(batch).select("digest", "arrived_at", "msg_seq")
        arrival_micros = F.unix_micros("arrived_at")
        arrivals, (min_micros, max_micros) = save_with_metric(
            arrivals, F.struct(F.min(arrival_micros), F.max(arrival_micros))
        )
        if max_micros is None:
            return
        suppressed_df = store.read(
            SUPPRESSED_DIGESTS, where=arrival_micros > min_micros - to_micros(ttl)
        )
        accepted_df = throttle_arrivals(arrivals, suppressed_df, ttl)
        output.publish(filter_messages_by_seq(batch, accepted_df), commit.name)
        if len(list(store.parts(SUPPRESSED_DIGESTS))) < store.max_parts:
            commit.append(
                SUPPRESSED_DIGESTS,
                accepted_df.filter(arrival_micros > max_micros - to_micros(ttl)),
            )
        else:
            commit.replace(
                SUPPRESSED_DIGESTS,
                suppressed_df.unionByName(accepted_df.drop("msg_seq")).filter(
                    arrival_micros > max_micros - to_micros(ttl)
                ),
            )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        commit_once(store, update, batch, batch_name)
        store.remove_superseded(SUPPRESSED_DIGESTS)

    return for_each_batch(messages, schedule, process_batch)
