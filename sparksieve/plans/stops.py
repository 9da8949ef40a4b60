"""Queries over the ``train_stops`` table and the ``stop_json`` and ``stop_avro`` topics.

A message is valid if it has all six fields of ``schemas.STOP_MESSAGE`` with the correct types. Message
timestamps are in UTC, rounded down to milliseconds. Keys and Avro values are hex-encoded in the results.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.functions.avro import encode_avro
from sparksieve.functions.text import lower_hex
from sparksieve.jobs.loads import load_messages
from sparksieve.jobs.quarantine import REJECTED_TEXT
from sparksieve.jobs.stop_history import HISTORY, merge_stop_messages, init_history
from sparksieve.models.boardings import BoardingModel
from sparksieve.operators import ridership
from sparksieve.operators.messages import read_avro_messages, read_json_messages
from sparksieve.plans.workspace import Workspace
from sparksieve.schemas import BINARY_MESSAGE, STOP, STOP_MESSAGE
from sparksieve.sources.quarantine import ReadResult
from sparksieve.sources.tables import load_table, stream_table
from sparksieve.storage.scratch import save
from sparksieve.streaming import stops as stop_streams
from sparksieve.streaming.batches import publish_stream
from sparksieve.streaming.dedup import deduplicate_to_avro
from sparksieve.streaming.relay import avro_to_json, json_to_avro

# Training cutoff: earlier stops are used to fit the model, and the rest are forecast.
FORECAST_START = datetime(2025, 3, 24, tzinfo=timezone.utc)


def _load_stops(
    spark: SparkSession, tables_dir: str, spread: bool = False
) -> DataFrame:
    return load_table(spark, tables_dir, "train_stops", spread)


def _load_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "stop_json", spread=True)


def _load_avro_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "stop_avro", spread=True)


def _key_text() -> Column:
    return F.col("msg_key").cast("string").alias("key_text")


def _key_hex() -> Column:
    return lower_hex("msg_key").alias("key_hex")


def _avro_hex() -> Column:
    return lower_hex("msg_value").alias("avro_hex")


def _store_and_flag_validity(spark: SparkSession, parsed: ReadResult) -> DataFrame:
    """Store valid stops, quarantine invalid messages, and return both with an ``is_valid`` flag."""
    store = Workspace(spark).store
    decoded, rejected = map(store.read, load_messages(store, parsed))
    stops = ridership.rename_to_table_columns(decoded).selectExpr(
        "msg_seq", "true AS is_valid", *STOP.names
    )
    return stops.unionByName(
        rejected.selectExpr("msg_seq", "false AS is_valid"), allowMissingColumns=True
    )


def publish_stops_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every stop, including duplicates, as JSON keyed by line, and return the topic's messages."""
    topic = Workspace(spark).topic("json")
    topic.publish(ridership.stops_as_json(_load_stops(spark, tables_dir, spread=True)))
    return topic.read().select(_key_text(), "msg_value")


def stop_json_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the JSON messages into typed stops, quarantining those with a missing or mistyped field."""
    return _store_and_flag_validity(
        spark, read_json_messages(_load_json_messages(spark, tables_dir), STOP_MESSAGE)
    )


def stops_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every stop as a raw Avro datum, without a header or schema ID."""
    return _load_stops(spark, tables_dir, spread=True).select(
        "event_uuid", lower_hex(encode_avro(STOP)).alias("avro_hex")
    )


def avro_to_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the Avro messages into typed stops, quarantining the raw bytes of those that fail to decode."""
    return _store_and_flag_validity(
        spark, read_avro_messages(_load_avro_messages(spark, tables_dir), STOP_MESSAGE)
    )


def stream_json_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the JSON topic to an Avro topic, preserving message keys.

    Return one row per message, with its Avro value or, if it was quarantined, its error message.
    """
    workspace = Workspace(spark)
    messages = stream_table(spark, tables_dir, "stop_json", spread=True)
    output = workspace.topic("avro", BINARY_MESSAGE)
    json_to_avro(
        messages, STOP_MESSAGE, output, workspace.schedule(), workspace.store
    ).awaitTermination()
    rejected = workspace.store.read(REJECTED_TEXT).select(
        "msg_seq", _key_hex(), "error_message"
    )
    return (
        output.read()
        .select("msg_seq", _key_hex(), _avro_hex())
        .unionByName(rejected, allowMissingColumns=True)
    )


def stream_avro_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the Avro topic to a JSON topic for consumers without the schema, quarantining undecodable messages."""
    workspace = Workspace(spark)
    messages = stream_table(spark, tables_dir, "stop_avro", spread=True)
    output = workspace.topic("json")
    avro_to_json(
        messages, STOP_MESSAGE, output, workspace.schedule(), workspace.store
    ).awaitTermination()
    return output.read().select("msg_seq", _key_hex(), "msg_value")


def stream_stops_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the stops through JSON and Avro topics, raising if the decoded stops differ from the input."""
    workspace = Workspace(spark)
    json_topic = workspace.topic("json")
    avro_topic = workspace.topic("avro", BINARY_MESSAGE)
    messages = ridership.stops_as_json(
        stream_table(spark, tables_dir, "train_stops", spread=True)
    )
    publish_stream(
        messages, json_topic, workspace.schedule("publish")
    ).awaitTermination()
    json_to_avro(
        json_topic.stream(), STOP_MESSAGE, avro_topic, workspace.schedule("convert")
    ).awaitTermination()

    decoded = read_avro_messages(
        avro_topic.read().select(_key_text(), _avro_hex(), "msg_value"), STOP
    )
    received = save(decoded.success_with("key_text", "avro_hex"))
    ridership.check_same_stops(_load_stops(spark, tables_dir), received)
    return received


def stream_dedup_to_avro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the JSON topic by payload, validate the messages and publish them as Avro in a single job.

    Corrections have a different payload, so they are not dropped as duplicates.
    """
    workspace = Workspace(spark)
    messages = workspace.replay(load_table(spark, tables_dir, "stop_json"), "msg_seq")
    output = workspace.topic("avro", BINARY_MESSAGE)
    deduplicate_to_avro(
        messages, STOP_MESSAGE, output, workspace.store, workspace.schedule()
    ).awaitTermination()
    return output.read().select("msg_seq", _key_hex(), _avro_hex())


def stream_line_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate passenger totals per line in 15-minute windows, using each event's first JSON message.

    Messages that arrive more than an hour after the stop time are counted as late and excluded from the totals.
    """
    workspace = Workspace(spark)
    messages = workspace.replay(load_table(spark, tables_dir, "stop_json"), "msg_seq")
    stop_streams.track_ridership(
        messages, workspace.store, workspace.schedule()
    ).awaitTermination()
    return workspace.store.read(stop_streams.RIDERSHIP)


def stream_train_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each train's latest stop from the Avro topic. An out-of-order stop never overwrites a newer one."""
    workspace = Workspace(spark)
    messages = stream_table(spark, tables_dir, "stop_avro", spread=True)
    stop_streams.track_latest_stops(
        messages, workspace.store, workspace.schedule()
    ).awaitTermination()
    fields = [name for name in STOP.names if name != "train_id"]
    return workspace.store.read(stop_streams.LATEST_STOPS).select(
        "train_id", "msg_seq", *fields
    )


def stop_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert both topics into a copy of the stops table, keeping the latest version of each event.

    ``origin`` is the source table of that version, and ``updates`` counts the event's valid messages.
    """
    store = Workspace(spark).store
    init_history(store, _load_stops(spark, tables_dir))
    merge_stop_messages(
        store,
        _load_json_messages(spark, tables_dir),
        _load_avro_messages(spark, tables_dir),
    )
    return store.read(HISTORY).select(*STOP.names, "origin", "updates")


def stop_topic_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report invalid payloads, key/line mismatches and Avro-encoded size for each key in the JSON topic."""
    health = ridership.topic_health(_load_json_messages(spark, tables_dir))
    return health.select(_key_hex(), *health.columns[1:])


def line_hourly_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum boardings and alightings by line and UTC hour, excluding duplicates and invalid sensor counts."""
    return ridership.hourly_ridership(_load_stops(spark, tables_dir))


def train_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the running passenger total after each stop, per train and UTC day, ignoring invalid counts."""
    return ridership.occupancy(_load_stops(spark, tables_dir))


def approx_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 delivery lag per line, to help choose a late-data threshold."""
    return ridership.delivery_lag(_load_json_messages(spark, tables_dir))


def boarding_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a model of boardings by line and time on stops before ``FORECAST_START``, and predict the rest."""
    stops = ridership.valid_boardings(_load_stops(spark, tables_dir))
    is_training_row = F.col("stop_time") < FORECAST_START
    model = BoardingModel.fit(
        stops.filter(is_training_row), Workspace(spark).path("model")
    )
    return model.predict(stops.filter(~is_training_row)).select(
        "event_uuid", "passenger_on", "predicted_on"
    )
