"""Commands for train stop tables and topics."""

from argparse import Namespace

from pyspark.sql import SparkSession

from sparksieve.cli.command import (
    MODEL_ARG,
    OUTPUT_ARG,
    SCHEDULE_ARGS,
    SOURCE_ARG,
    STORE_ARG,
    TARGET_ARG,
    Argument,
    command,
    write_or_show,
    schedule_from_args,
)
from sparksieve.jobs.stop_history import HISTORY, merge_stop_messages, init_history
from sparksieve.models.boardings import BoardingModel
from sparksieve.operators.ridership import valid_boardings, stops_as_json
from sparksieve.schemas import BINARY_MESSAGE, STOP, STOP_MESSAGE
from sparksieve.sources.tables import read_parquet
from sparksieve.sources.topics import open_topic
from sparksieve.storage.store import Store
from sparksieve.streaming import relay
from sparksieve.streaming import stops as stop_streams
from sparksieve.streaming.dedup import deduplicate_to_avro

_STOPS_ARG = Argument("stops", "the Parquet table of train stops")


@command(_STOPS_ARG, TARGET_ARG)
def publish_stops(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of train stops as JSON messages keyed by line."""
    open_topic(spark, args.target).publish(
        stops_as_json(read_parquet(spark, args.stops, STOP))
    )


@command(
    SOURCE_ARG,
    TARGET_ARG,
    *SCHEDULE_ARGS,
    Argument("--quarantine", "the STORE for bad messages; else one stops the job")
)
def json_to_avro(spark: SparkSession, args: Namespace) -> None:
    """Convert a topic of JSON train stops to Avro."""
    messages = open_topic(spark, args.source).stream()
    target_topic = open_topic(spark, args.target, BINARY_MESSAGE)
    quarantine = Store(spark, args.quarantine) if args.quarantine else None
    relay.json_to_avro(
        messages, STOP_MESSAGE, target_topic, schedule_from_args(args), quarantine
    ).awaitTermination()


@command(
    SOURCE_ARG,
    TARGET_ARG,
    *SCHEDULE_ARGS,
    Argument("--quarantine", "the STORE for bad messages", required=True)
)
def avro_to_json(spark: SparkSession, args: Namespace) -> None:
    """Convert a topic of Avro train stops to JSON."""
    messages = open_topic(spark, args.source, BINARY_MESSAGE).stream()
    target_topic = open_topic(spark, args.target)
    quarantine = Store(spark, args.quarantine)
    relay.avro_to_json(
        messages, STOP_MESSAGE, target_topic, schedule_from_args(args), quarantine
    ).awaitTermination()


@command(SOURCE_ARG, TARGET_ARG, STORE_ARG, *SCHEDULE_ARGS)
def ingest_stops(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and validate a topic of JSON train stops, and publish it as Avro."""
    messages = open_topic(spark, args.source).stream()
    target_topic = open_topic(spark, args.target, BINARY_MESSAGE)
    deduplicate_to_avro(
        messages,
        STOP_MESSAGE,
        target_topic,
        Store(spark, args.store),
        schedule_from_args(args),
    ).awaitTermination()


@command(
    Argument("json_topic", "the TOPIC of JSON stops"),
    Argument("avro_topic", "the TOPIC of Avro stops"),
    STORE_ARG,
    Argument("--start", "a Parquet table of stops for a new store to start from"),
)
def merge_stops(spark: SparkSession, args: Namespace) -> None:
    """Upsert the JSON and Avro topics into the history table, keeping the latest version of each event."""
    store = Store(spark, args.store)
    if args.start and not store.has_table(HISTORY):
        init_history(store, read_parquet(spark, args.start, STOP))
    json_topic = open_topic(spark, args.json_topic)
    avro_topic = open_topic(spark, args.avro_topic, BINARY_MESSAGE)
    merge_stop_messages(store, json_topic.read(), avro_topic.read())


@command(SOURCE_ARG, STORE_ARG, *SCHEDULE_ARGS)
def track_ridership(spark: SparkSession, args: Namespace) -> None:
    """Aggregate a topic of JSON stops into the ridership table by line and 15-minute window."""
    messages = open_topic(spark, args.source).stream()
    stop_streams.track_ridership(
        messages, Store(spark, args.store), schedule_from_args(args)
    ).awaitTermination()


@command(SOURCE_ARG, STORE_ARG, *SCHEDULE_ARGS)
def track_trains(spark: SparkSession, args: Namespace) -> None:
    """Consume a topic of Avro stops and track each train's latest stop in the latest_stops table."""
    messages = open_topic(spark, args.source, BINARY_MESSAGE).stream()
    stop_streams.track_latest_stops(
        messages, Store(spark, args.store), schedule_from_args(args)
    ).awaitTermination()


@command(_STOPS_ARG, MODEL_ARG)
def train_forecast(spark: SparkSession, args: Namespace) -> None:
    """Train a model to forecast passenger boardings by line and time."""
    BoardingModel.fit(
        valid_boardings(read_parquet(spark, args.stops, STOP)), args.model
    )


@command(
    Argument("timetable", "a Parquet table with line_code and stop_time"),
    MODEL_ARG,
    OUTPUT_ARG,
)
def forecast(spark: SparkSession, args: Namespace) -> None:
    """Predict boardings for scheduled stops using a trained model."""
    write_or_show(
        BoardingModel.load(spark, args.model).predict(
            spark.read.parquet(args.timetable)
        ),
        args,
    )
