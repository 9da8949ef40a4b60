"""Topics of keyed messages, backed by a folder of Parquet files or by Kafka.

A message is a row with ``msg_seq`` (its sequence number in the topic), ``msg_key`` (bytes), ``msg_value``
(text or bytes) and ``arrived_at``.
"""

from typing import NamedTuple, Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.schemas import TEXT_MESSAGE
from sparksieve.storage.paths import set_sequential_mtimes, escape_glob
from sparksieve.storage.sizing import (
    UNKNOWN_BYTES,
    batch_bytes,
    core_count,
    estimated_bytes,
    get_shuffle_partitions,
)
from sparksieve.storage.store import Store, Table

_KAFKA_PARTITION_BITS = 16


class Publication(NamedTuple):
    """A named batch of messages that were published together."""

    name: str
    messages: DataFrame


class Topic(Protocol):
    """A message source and sink for streaming jobs."""

    def read(self) -> DataFrame:
        """Read the messages currently in the topic as a batch."""

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    def publish(self, messages: DataFrame, name: str | None = None) -> bool:
        """Append messages unless ``name`` identifies them as a retry. Return whether they were appended."""

    def last_publication(self) -> Publication | None:
        """Return the latest publication, if the topic can identify it."""


class FolderTopic:
    """A topic backed by a shared folder. Publishing is atomic, and idempotent for named publications.

    Streams read a backlog in size-limited micro-batches, ordered by publication and then by partition.
    File streams order files by modification time, so publishing sets those times in the same order.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = TEXT_MESSAGE
    ) -> None:
        self._store = Store(spark, path)
        self._table = Table("messages", schema)

    def read(self) -> DataFrame:
        return self._store.read(self._table)

    def stream(self) -> DataFrame:
        pattern = f"{escape_glob(self._store.path)}/[0-9]*/{self._table.name}"
        reader = self._store.spark.readStream.schema(self._table.schema)
        return reader.options(
            maxBytesPerTrigger=batch_bytes(self._store.spark), maxFileAge="36500d"
        ).parquet(pattern)

    def publish(self, messages: DataFrame, name: str | None = None) -> bool:
        """Append messages, adding ``msg_seq`` and ``arrived_at`` if missing. Forwarded messages keep their own."""
        if name and self._store.has_commit(name):
            return False
        missing_columns = set(self._table.schema.names) - set(messages.columns)
        if "msg_seq" in missing_columns:
            messages = messages.withColumn(
                "msg_seq", F.monotonically_increasing_id() + self._next_place()
            )
        if "arrived_at" in missing_columns:
            messages = messages.withColumn("arrived_at", F.current_timestamp())
        with self._store.commit(name) as commit:
            commit.append(self._table, messages)
            set_sequential_mtimes(
                self._store.spark, f"{commit.folder}/{self._table.name}", "*.parquet"
            )
        return True

    def publish_in_order(self, messages: DataFrame, *order_by: str) -> None:
        """Append messages range-partitioned on ``order_by``, so that order holds across micro-batches."""
        size_bytes = estimated_bytes(messages)
        num_files = core_count(messages) * (
            size_bytes // batch_bytes(self._store.spark) + 1
        )
        num_files = (
            num_files
            if size_bytes < UNKNOWN_BYTES
            else get_shuffle_partitions(messages)
        )
        self.publish(messages.repartitionByRange(num_files, *order_by))

    def last_publication(self) -> Publication | None:
        name = next(reversed(self._store.commits().values()), None)
        return (
            Publication(name, self._store.read_commit(self._table, name))
            if name
            else None
        )

    def _next_place(self) -> int:
        for part in self._store.parts(self._table):
            (max_seq,) = (
                self._store.scan(self._table, part).agg(F.max("msg_seq")).first()
            )
            if max_seq is not None:
                return max_seq + 1
        return 0


def from_kafka_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Convert Kafka records to messages. ``msg_seq`` is unique and follows offset order within a partition."""
    return records.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "msg_seq"
        ),
        F.col("key").alias("msg_key"),
        F.col("value").cast(schema["msg_value"].dataType).alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the key and value columns that the Kafka sink expects."""
    return messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").cast("binary").alias("value")
    )


class KafkaTopic:
    """A Kafka topic with at-least-once delivery. ``options`` are passed to the ``spark-sql-kafka`` connector."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        schema: StructType = TEXT_MESSAGE,
        **options: str,
    ) -> None:
        self.name = name
        self.options = {
            "kafka.bootstrap.servers": servers,
            "startingOffsets": "earliest",
            **options,
        }
        self._spark = spark
        self._schema = schema

    def read(self) -> DataFrame:
        records = self._spark.read.load(
            format="kafka", subscribe=self.name, **self.options
        )
        return from_kafka_records(records, self._schema)

    def stream(self) -> DataFrame:
        records = self._spark.readStream.load(
            format="kafka", subscribe=self.name, **self.options
        )
        return from_kafka_records(records, self._schema)

    def publish(self, messages: DataFrame, name: str | None = None) -> bool:
        to_kafka_records(messages).write.save(
            format="kafka", topic=self.name, **self.options
        )
        return True

    def last_publication(self) -> None:
        """Return ``None``, since Kafka does not record which messages were published together."""


def open_topic(
    spark: SparkSession, address: str, schema: StructType = TEXT_MESSAGE
) -> Topic:
    """Open a ``KafkaTopic`` for ``kafka://<servers>/<topic>``, or a ``FolderTopic`` for any other address.

    A Kafka address may include connector options as a query string, such as ``?maxOffsetsPerTrigger=1000000``.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address, schema)
    location, _, query_string = address.removeprefix("kafka://").partition("?")
    servers, _, name = location.partition("/")
    if not servers or not name:
        raise ValueError(f"{address!r} is not kafka://<servers>/<topic>")
    return KafkaTopic(spark, servers, name, schema, **dict(parse_qsl(query_string)))
