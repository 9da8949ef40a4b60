"""Stateless topic-to-topic jobs. They preserve message keys and never shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparksieve.jobs.quarantine import quarantine_messages
from sparksieve.operators.messages import (
    read_avro_messages,
    read_json_messages,
    rewrite_as_avro,
    rewrite_as_avro_or_fail,
    rewrite_as_json,
)
from sparksieve.operators.payloads import drop_null_values, hash_values
from sparksieve.sources.topics import Topic
from sparksieve.storage.store import Commit, Store
from sparksieve.streaming.batches import Schedule, maintain_store, publish_stream


def relay(messages: DataFrame, output: Topic, schedule: Schedule) -> StreamingQuery:
    """Forward messages with a non-null value."""
    return publish_stream(drop_null_values(messages), output, schedule)


def hash_payloads(
    messages: DataFrame, output: Topic, schedule: Schedule
) -> StreamingQuery:
    """Publish messages with each payload replaced by its SHA-256 digest. Duplicates are retained."""
    return publish_stream(hash_values(messages), output, schedule)


def publish_as_avro(
    messages: DataFrame, schema: StructType, output: Topic, commit: Commit
) -> None:
    """Publish JSON messages that match ``schema`` as Avro, and quarantine the rest in ``REJECTED_TEXT``."""
    with read_json_messages(messages, schema) as parsed:
        output.publish(rewrite_as_avro(parsed, schema), commit.name)
        quarantine_messages(commit, parsed)


def json_to_avro(
    messages: DataFrame,
    schema: StructType,
    output: Topic,
    schedule: Schedule,
    quarantine: Store | None = None,
) -> StreamingQuery:
    """Convert JSON messages to Avro using ``schema``. An invalid message fails the job unless ``quarantine`` is set."""
    if quarantine is None:
        return publish_stream(
            rewrite_as_avro_or_fail(read_json_messages(messages, schema), schema),
            output,
            schedule,
        )

    def update(batch: DataFrame, commit: Commit) -> None:
        publish_as_avro(batch, schema, output, commit)

    return maintain_store(messages, quarantine, schedule, update)


def avro_to_json(
    messages: DataFrame,
    schema: StructType,
    output: Topic,
    schedule: Schedule,
    quarantine: Store,
) -> StreamingQuery:
    """Convert Avro messages to JSON using ``schema``, and quarantine undecodable messages in ``REJECTED_BYTES``."""

    def update(batch: DataFrame, commit: Commit) -> None:
        with read_avro_messages(batch, schema) as parsed:
            output.publish(rewrite_as_json(parsed, schema), commit.name)
            quarantine_messages(commit, parsed)

    return maintain_store(messages, quarantine, schedule, update)
