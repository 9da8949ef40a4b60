"""Tables maintained incrementally from train stop event topics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparksieve.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    time_bucket_start,
)
from sparksieve.jobs.quarantine import quarantine_messages
from sparksieve.operators.messages import read_avro_messages, read_json_messages
from sparksieve.operators.relational import first_per_key
from sparksieve.operators.ridership import rename_to_table_columns
from sparksieve.schemas import (
    LONG,
    STOP,
    STOP_MESSAGE,
    STRING,
    TIMESTAMP,
    nullable_struct,
)
from sparksieve.storage.scratch import save
from sparksieve.storage.store import Commit, Store, Table
from sparksieve.streaming.batches import Schedule, maintain_store

QUARTER_HOUR = timedelta(minutes=15)
_DELIVERED_STOP_SCHEMA = StructType(
    [*nullable_struct(msg_seq=LONG, arrived_at=TIMESTAMP), *STOP]
)
_COUNTS_SCHEMA = nullable_struct(
    stop_count=LONG, late_stops=LONG, boarded=LONG, alighted=LONG
)


def _aggregate_ridership(totals: DataFrame) -> DataFrame:
    return totals.groupBy("line_code", "window_start").agg(
        *[F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names]
    )


def _get_latest_per_train(stops: DataFrame) -> DataFrame:
    return first_per_key(stops, ["train_id"], F.desc("stop_time"), F.desc("msg_seq"))


RIDERSHIP = Table(
    "ridership",
    StructType(
        [*nullable_struct(line_code=STRING, window_start=TIMESTAMP), *_COUNTS_SCHEMA]
    ),
    ("line_code", "window_start"),
    _aggregate_ridership,
)
COUNTED_EVENTS = Table.insert_only(
    "counted_events", nullable_struct(event_uuid=STRING), "event_uuid"
).bucketed()
LATE_STOPS = Table("late_stops", _DELIVERED_STOP_SCHEMA)
LATEST_STOPS = Table(
    "latest_stops", _DELIVERED_STOP_SCHEMA, ("train_id",), _get_latest_per_train
)


def track_ridership(
    messages: DataFrame,
    store: Store,
    schedule: Schedule,
    window: timedelta = QUARTER_HOUR,
    allowed_lateness: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain ``RIDERSHIP`` per line and window from JSON messages, counting each event's first valid message.

    Lateness is based on each message's own arrival time; with a watermark, one fast clock could make all
    other events late. Late stops contribute only to the ``late_stops`` count and are stored in ``LATE_STOPS``.
    """
    is_late = micros_between("stop_time", "arrived_at") > to_micros(allowed_lateness)
    on_time = (~is_late).cast("long")
    ridership_columns = {
        "window_start": time_bucket_start("stop_time", window),
        "stop_count": on_time,
        "late_stops": 1 - on_time,
        "boarded": on_time * F.col("passenger_on"),
        "alighted": on_time * F.col("passengers_off"),
    }

    def update(batch: DataFrame, commit: Commit) -> None:
        with read_json_messages(batch, STOP_MESSAGE) as parsed:
            quarantine_messages(commit, parsed)
            stops = rename_to_table_columns(
                parsed.success_with("msg_seq", "arrived_at")
            )
            deduplicated_stops = first_per_key(stops, ["event_uuid"], "msg_seq")
            new_stops = save(store.unknown(COUNTED_EVENTS, deduplicated_stops))
        commit.upsert(RIDERSHIP, new_stops.withColumns(ridership_columns))
        commit.upsert(COUNTED_EVENTS, new_stops)
        commit.append(LATE_STOPS, new_stops.filter(is_late))

    return maintain_store(messages, store, schedule, update)


def track_latest_stops(
    messages: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain each train's latest stop in ``LATEST_STOPS`` from Avro messages in any order.

    When stop times tie, the later message is kept as a correction. Stops timestamped after their
    message's arrival indicate clock skew and are skipped.
    """

    def update(batch: DataFrame, commit: Commit) -> None:
        with read_avro_messages(batch, STOP_MESSAGE) as parsed:
            stops = rename_to_table_columns(
                parsed.success_with("msg_seq", "arrived_at")
            )
            commit.upsert(LATEST_STOPS, stops.filter("stop_time <= arrived_at"))
            quarantine_messages(commit, parsed)

    return maintain_store(messages, store, schedule, update)
