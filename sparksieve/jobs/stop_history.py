"""Train stop history, with one row per event holding its latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.jobs.quarantine import quarantine_messages
from sparksieve.operators.messages import read_avro_messages, read_json_messages
from sparksieve.operators.ridership import rename_to_table_columns
from sparksieve.schemas import (
    INT,
    LONG,
    STOP,
    STOP_MESSAGE,
    STRING,
    TIMESTAMP,
    nullable_struct,
)
from sparksieve.sources.quarantine import ReadResult
from sparksieve.storage.store import Store, Table

# Sources of stop records, from lowest to highest precedence. Precedence breaks ties on arrival time.
STORED, JSON_TOPIC, AVRO_TOPIC = ORIGINS = ("train_stops", "stop_json", "stop_avro")
_VERSION_SCHEMA = nullable_struct(
    arrived_at=TIMESTAMP, precedence=INT, msg_seq=LONG, origin=STRING
)


def _merge_versions(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_VERSION_SCHEMA.names, *STOP.names[1:])).alias("latest")
    events = versions.groupBy("event_uuid").agg(
        latest, F.sum("updates").alias("updates")
    )
    return events.select("event_uuid", "latest.*", "updates")


HISTORY = Table(
    "history",
    StructType([*STOP, *_VERSION_SCHEMA, *nullable_struct(updates=LONG)]),
    ("event_uuid",),
    _merge_versions,
)
MERGED_MESSAGES = Table.insert_only(
    "merged_messages", nullable_struct(origin=STRING, msg_seq=LONG), "origin", "msg_seq"
)


def _with_version_columns(stops: DataFrame, origin: str) -> DataFrame:
    return stops.withColumns(
        {
            "origin": F.lit(origin),
            "precedence": F.lit(ORIGINS.index(origin)),
            "updates": F.lit(origin != STORED).cast("long"),
        }
    )


def _extract_updates(parsed: ReadResult, origin: str) -> DataFrame:
    return _with_version_columns(
        rename_to_table_columns(parsed.success_with("arrived_at", "msg_seq")), origin
    )


def init_history(store: Store, stops: DataFrame) -> None:
    """Overwrite ``HISTORY`` with the distinct rows of ``stops``. Any message takes precedence over these rows."""
    initial_stops = stops.distinct().selectExpr(
        "*", "timestamp(NULL) AS arrived_at", "bigint(NULL) AS msg_seq"
    )
    with store.commit() as commit:
        commit.replace(HISTORY, _with_version_columns(initial_stops, STORED))


def merge_stop_messages(
    store: Store, json_messages: DataFrame, avro_messages: DataFrame
) -> None:
    """Upsert valid messages from both topics into ``HISTORY`` and quarantine the rest.

    Merged messages are tracked by topic and ``msg_seq``, which makes the merge idempotent.
    """

    def filter_new_messages(messages: DataFrame, origin: str) -> DataFrame:
        return store.unknown(
            MERGED_MESSAGES, messages.withColumn("origin", F.lit(origin))
        )

    new_json = filter_new_messages(json_messages, JSON_TOPIC)
    new_avro = filter_new_messages(avro_messages, AVRO_TOPIC)
    with (
        read_json_messages(new_json, STOP_MESSAGE) as parsed_json,
        read_avro_messages(new_avro, STOP_MESSAGE) as parsed_avro,
        store.commit() as commit,
    ):
        commit.upsert(
            HISTORY,
            _extract_updates(parsed_json, JSON_TOPIC).union(
                _extract_updates(parsed_avro, AVRO_TOPIC)
            ),
        )
        quarantine_messages(commit, parsed_json)
        quarantine_messages(commit, parsed_avro)
        message_ids = [
            parsed.judged.select("origin", "msg_seq")
            for parsed in (parsed_json, parsed_avro)
        ]
        commit.upsert(MERGED_MESSAGES, message_ids[0].union(message_ids[1]))
