"""Ridership metrics for train stop events (``schemas.STOP``) and health metrics for their topics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.avro import encode_avro
from sparksieve.functions.times import (
    HOUR,
    floor_div,
    micros_between,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from sparksieve.operators.messages import read_json_messages, to_json_messages
from sparksieve.operators.ordering import with_running_total
from sparksieve.schemas import STOP, STOP_MESSAGE

# Passenger counts above this limit or below zero indicate a faulty sensor.
MAX_PASSENGERS = 9999


def rename_to_message_fields(stops: DataFrame) -> DataFrame:
    """Rename stop columns from the table schema to the message schema."""
    return stops.withColumnsRenamed(dict(zip(STOP.names, STOP_MESSAGE.names)))


def rename_to_table_columns(stops: DataFrame) -> DataFrame:
    """Rename stop columns from the message schema to the table schema."""
    return stops.withColumnsRenamed(dict(zip(STOP_MESSAGE.names, STOP.names)))


def stops_as_json(stops: DataFrame) -> DataFrame:
    """Serialize each stop as a JSON message keyed by line."""
    return to_json_messages(
        rename_to_message_fields(stops.select(*STOP.names)), key="line"
    )


def check_same_stops(sent: DataFrame, received: DataFrame) -> None:
    """Raise ``ValueError`` if row counts or checksums differ. Timestamps are compared at millisecond precision."""
    fields = [
        F.unix_millis(name) if name == "stop_time" else name for name in STOP.names
    ]
    checksum_aggs = F.count("*").alias("stops"), F.sum(
        F.xxhash64(*fields).cast("decimal(38, 0)")
    )
    expected = sent.agg(*checksum_aggs).first()
    actual = received.agg(*checksum_aggs).first()
    if expected != actual:
        raise ValueError(
            f"the {actual['stops']} stops received are not the {expected['stops']} stops sent"
        )


def _is_valid_count(column: str) -> Column:
    """Return whether a passenger count is within the valid range."""
    return F.col(column).between(0, MAX_PASSENGERS)


def valid_boardings(stops: DataFrame) -> DataFrame:
    """Return the event ID, line, time and boardings of each distinct stop with a valid boarding count."""
    valid_stops = stops.filter(_is_valid_count("passenger_on"))
    return valid_stops.select(
        "event_uuid", "line_code", "stop_time", "passenger_on"
    ).distinct()


def _has_valid_counts() -> Column:
    return _is_valid_count("passenger_on") & _is_valid_count("passengers_off")


def _zero_if_invalid(count: Column) -> Column:
    return F.when(_has_valid_counts(), count).otherwise(0)


def hourly_ridership(stops: DataFrame) -> DataFrame:
    """Count distinct stops, trains and faulty stops per line and UTC hour, and sum passengers over valid stops."""
    bucketed_stops = stops.distinct().withColumn(
        "hour_start", time_bucket_start("stop_time", HOUR)
    )
    return bucketed_stops.groupBy("line_code", "hour_start").agg(
        F.count("*").alias("stop_count"),
        F.count_distinct("train_id").alias("train_count"),
        F.count_if(~_has_valid_counts()).alias("faulty_stops"),
        F.sum(_zero_if_invalid(F.col("passenger_on"))).alias("boarded"),
        F.sum(_zero_if_invalid(F.col("passengers_off"))).alias("alighted"),
    )


def occupancy(stops: DataFrame) -> DataFrame:
    """Compute each distinct stop's passenger ``net_change`` and the running total ``aboard`` per train and UTC day."""
    changes = stops.select(
        "event_uuid",
        "train_id",
        "stop_time",
        _zero_if_invalid(
            F.col("passenger_on").cast("long") - F.col("passengers_off")
        ).alias("net_change"),
    )
    changes = changes.distinct().withColumn("day", utc_date("stop_time"))
    sort_keys = ["stop_time", "event_uuid"]
    hour = time_bucket_index("stop_time", HOUR)
    return with_running_total(
        changes, ["train_id", "day"], sort_keys, hour, F.col("net_change"), "aboard"
    ).drop("day")


def topic_health(messages: DataFrame) -> DataFrame:
    """Compute health metrics for each key of a JSON stop topic.

    Reports invalid messages, key mismatches, and the total JSON and Avro sizes of valid messages.
    """
    with_sizes = messages.withColumn("json_bytes", F.octet_length("msg_value"))
    stops = read_json_messages(with_sizes, STOP_MESSAGE).base.withColumn(
        "avro", encode_avro(STOP_MESSAGE)
    )
    is_valid = F.col("_error_message").isNull()
    return stops.groupBy("msg_key").agg(
        F.count("*").alias("messages"),
        F.count("_error_message").alias("invalid_messages"),
        F.count_if(
            is_valid & ~F.col("msg_key").eqNullSafe(F.col("line").cast("binary"))
        ).alias("wrong_key"),
        F.sum(F.when(is_valid, F.col("json_bytes")).otherwise(0)).alias("json_bytes"),
        F.sum(F.when(is_valid, F.length("avro")).otherwise(0)).alias("avro_bytes"),
    )


def delivery_lag(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 2000
) -> DataFrame:
    """Compute per-line percentiles of the lag from stop time to arrival in a JSON stop topic, in milliseconds.

    Each percentile is an observed lag for that line, with a relative rank error of at most ``1 / accuracy``.
    """
    stops = rename_to_table_columns(
        read_json_messages(messages, STOP_MESSAGE).success_with("arrived_at")
    )
    lag_ms = floor_div(micros_between("stop_time", "arrived_at"), 1000)
    lag_percentiles = F.percentile_approx(
        lag_ms, [percent / 100 for percent in percentiles], accuracy
    )
    return stops.groupBy("line_code").agg(
        F.count("*").alias("messages"),
        *[
            lag_percentiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percentiles)
        ],
    )
