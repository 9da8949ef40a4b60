"""Queries that relay, hash and deduplicate the ``raw_messages`` topic, with ``seen_digests`` as the initial ledger.

The topic has at-least-once delivery. Messages are compared by value only, byte for byte. An empty string is
a valid payload but null is not. Keys are passed through unchanged. Results show keys and digests in hex.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparksieve.functions.text import lower_hex
from sparksieve.jobs.ledger import (
    LEDGER,
    merge_into_ledger,
    init_ledger,
    filter_unseen_messages,
)
from sparksieve.jobs.summaries import PAYLOADS_PER_DAY, summarise_payloads
from sparksieve.operators import payloads
from sparksieve.operators.sketches import (
    BloomFilter,
    distinct_estimate,
    running_distinct_estimate,
)
from sparksieve.plans.workspace import Workspace
from sparksieve.schemas import INT, TEXT_MESSAGE
from sparksieve.sources.tables import load_table, stream_table
from sparksieve.streaming import dedup, relay
from sparksieve.streaming.batches import publish_stream

# The time at which ``stream_dedup_resume`` stops its first run.
RESTART_TIME = datetime(2025, 3, 17, tzinfo=timezone.utc)


def _load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "raw_messages")


def _read_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "raw_messages")


def _load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "seen_digests")


def _format_messages(messages: DataFrame) -> DataFrame:
    return messages.select(
        "msg_seq", lower_hex("msg_key").alias("key_hex"), "msg_value"
    )


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic and return all messages, including those with null values."""
    workspace = Workspace(spark)
    output_topic = workspace.topic("received")
    publish_stream(
        _read_message_stream(spark, tables_dir), output_topic, workspace.schedule()
    ).awaitTermination()
    return _format_messages(output_topic.read())


def messages_with_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stored messages with non-null values."""
    return _format_messages(
        payloads.drop_null_values(_load_messages(spark, tables_dir))
    )


def topic_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay messages to another topic, dropping those with null values."""
    workspace = Workspace(spark)
    output_topic = workspace.topic("relayed")
    relay.relay(
        _read_message_stream(spark, tables_dir), output_topic, workspace.schedule()
    ).awaitTermination()
    return _format_messages(output_topic.read())


def stream_hash_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each payload with its SHA-256 digest and publish it under the same key.

    This lets consumers detect duplicates without receiving the payloads. No deduplication is applied.
    """
    workspace = Workspace(spark)
    output_topic = workspace.topic("hashed")
    relay.hash_payloads(
        _read_message_stream(spark, tables_dir), output_topic, workspace.schedule()
    ).awaitTermination()
    return _format_messages(output_topic.read()).withColumnRenamed(
        "msg_value", "digest_hex"
    )


def payload_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the UTF-8 byte length and SHA-256 digest of each stored value; both are null for a null value."""
    fingerprinted = payloads.with_fingerprint(
        _load_messages(spark, tables_dir), "msg_value"
    )
    return fingerprinted.select("msg_seq", "value_bytes", "digest_hex")


def unseen_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return messages whose payload is not in the ledger. The ledger is not updated, so duplicates are kept."""
    return _format_messages(
        payloads.filter_unseen(
            payloads.with_digest(_load_messages(spark, tables_dir)),
            _load_ledger(spark, tables_dir),
        )
    )


def seen_ledger_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the message digests into a copy of the ledger, and return it with new entries flagged.

    Existing digests keep their processing time. New ones get the current time, which is stored but not returned.
    """
    store = Workspace(spark).store
    init_ledger(store, _load_ledger(spark, tables_dir))
    existing_digests = store.read(LEDGER).withColumn("is_new", F.lit(False))
    new_digests = merge_into_ledger(
        store, _load_messages(spark, tables_dir)
    ).withColumn("is_new", F.lit(True))
    return existing_digests.union(new_digests).select(
        lower_hex("digest").alias("digest_hex"),
        "is_new",
        "processed",
        F.when(~F.col("is_new"), F.col("processed_at")).alias("kept_processed_at"),
    )


def payload_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each duplicated payload with its distinct key count and the bytes used by its duplicates."""
    return payloads.repeat_report(_load_messages(spark, tables_dir))


def payload_repeat_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the delays between a payload's first arrival and its duplicates, to help choose a deduplication TTL."""
    return payloads.repeat_delays(_load_messages(spark, tables_dir))


def daily_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count messages per UTC day by outcome: dropped as null, already in the ledger, duplicate, or emitted."""
    return payloads.daily_report(
        _load_messages(spark, tables_dir), _load_ledger(spark, tables_dir)
    )


def stream_dedup_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the first message for each payload not yet in the ledger, and add its digest to the ledger.

    The first message is the one with the lowest ``msg_seq``. Entries never expire, so no value is published twice.
    """
    workspace = Workspace(spark)
    output_topic = workspace.topic("unique")
    messages = workspace.replay(_load_messages(spark, tables_dir), "msg_seq")
    init_ledger(workspace.store, _load_ledger(spark, tables_dir))
    dedup.deduplicate(
        messages, output_topic, workspace.store, workspace.schedule()
    ).awaitTermination()
    return _format_messages(output_topic.read())


def stream_dedup_in_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each payload once, tracking digests in Spark's state store instead of a ledger."""
    workspace = Workspace(spark)
    output_topic = workspace.topic("unique")
    dedup.deduplicate_in_state(
        _read_message_stream(spark, tables_dir), output_topic, workspace.schedule()
    ).awaitTermination()
    return output_topic.read().select("msg_value")


def stream_dedup_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate a stop, restart and full replay of deduplication, and report which run emitted each message.

    Run 1 stops at ``RESTART_TIME`` and run 2 resumes from its checkpoint. Run 3 has lost the checkpoint and
    replays the whole topic, but emits nothing because the ledger is intact.
    """
    workspace = Workspace(spark)
    messages = _load_messages(spark, tables_dir)
    input_topic = workspace.topic("incoming")
    output_topic = workspace.topic(
        "unique", StructType([*TEXT_MESSAGE, StructField("run_no", INT)])
    )

    def run_dedup(run_no: int, checkpoint_name: str) -> None:
        stream = input_topic.stream().withColumn("run_no", F.lit(run_no))
        dedup.deduplicate(
            stream, output_topic, workspace.store, workspace.schedule(checkpoint_name)
        ).awaitTermination()

    is_before_restart = F.col("arrived_at") < RESTART_TIME
    input_topic.publish_in_order(messages.filter(is_before_restart), "msg_seq")
    run_dedup(1, "kept")
    input_topic.publish_in_order(messages.filter(~is_before_restart), "msg_seq")
    run_dedup(2, "kept")
    run_dedup(3, "lost")
    return output_topic.read().select("msg_seq", "run_no", "msg_value")


def stream_dedup_expiring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate with bounded state, suppressing duplicates for 24 hours each time a payload is emitted.

    The TTL is based on the broker's ``arrived_at`` timestamp. Suppressed duplicates do not extend it.
    """
    workspace = Workspace(spark)
    output_topic = workspace.topic("throttled")
    messages = workspace.replay(
        _load_messages(spark, tables_dir), "arrived_at", "msg_seq"
    )
    dedup.deduplicate_with_ttl(
        messages, output_topic, workspace.store, workspace.schedule()
    ).awaitTermination()
    return output_topic.read().select("msg_seq", "arrived_at", "msg_value")


def approx_distinct_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct payload counts per UTC day and cumulatively, to size the ledger.

    Both estimates use one stored sketch per day, so adding a day does not require rereading earlier messages.
    """
    store = Workspace(spark).store
    summarise_payloads(store, _load_messages(spark, tables_dir))
    return store.read(PAYLOADS_PER_DAY).select(
        "arrival_day",
        F.col("row_count").alias("messages"),
        distinct_estimate().alias("approx_day"),
        running_distinct_estimate("arrival_day").alias("approx_so_far"),
    )


def approx_seen_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check payloads against a stored Bloom filter of the ledger, so that most new payloads need no lookup.

    ``maybe_seen`` is true for every payload in the ledger, with a false positive rate of about 0.2%.
    """
    bloom_filter = BloomFilter.build(_load_ledger(spark, tables_dir), "digest").save(
        Workspace(spark).path("filter")
    )
    flagged_messages = bloom_filter.probe(
        payloads.with_digest(_load_messages(spark, tables_dir)), "digest", "maybe_seen"
    )
    return flagged_messages.select("msg_seq", "maybe_seen")


def screened_unseen_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return messages whose payload is not in a stored ledger, checking its Bloom filter before any lookup."""
    workspace = Workspace(spark)
    ledger = _load_ledger(spark, tables_dir)
    init_ledger(workspace.store, ledger)
    bloom_filter = BloomFilter.build(ledger, "digest").save(workspace.path("filter"))
    return _format_messages(
        filter_unseen_messages(
            workspace.store, bloom_filter, _load_messages(spark, tables_dir)
        )
    )
