"""Tests that compare the train stop encoding and decoding queries with pure-Python reference codecs."""

from collections import defaultdict

from sparksieve.plans import stops
from tests.support import plain
from tests.support.stops import (
    decode_messages,
    first_valid_as_avro,
    key_hex,
    latest_stops,
    merged_history,
    read_stored_stops,
)
from tests.support.tables import assert_same_rows


def test_publishes_json(spark, tables):
    expected = [
        (stop[2], plain.stop_to_json(stop)) for stop in read_stored_stops(tables)
    ]
    assert_same_rows(stops.publish_stops_json(spark, tables.path), expected)


def test_encodes_avro(spark, tables):
    expected = [
        (stop[0], plain.stop_to_avro(stop).hex()) for stop in read_stored_stops(tables)
    ]
    assert_same_rows(stops.stops_to_avro(spark, tables.path), expected)


def test_decodes_avro(spark, tables):
    expected = [
        (message["msg_seq"], bool(stop), *(stop or [None] * 6))
        for message, stop in decode_messages(tables, "stop_avro")
    ]
    assert_same_rows(stops.avro_to_stops(spark, tables.path), expected)


def test_converts_json_to_avro(spark, tables):
    expected = [
        (
            message["msg_seq"],
            key_hex(message),
            stop and plain.stop_to_avro(stop).hex(),
            None if stop else "Corrupt record",
        )
        for message, stop in decode_messages(tables, "stop_json")
    ]
    assert_same_rows(stops.stream_json_to_avro(spark, tables.path), expected)


def test_converts_avro_to_json(spark, tables):
    messages = [
        (message, stop)
        for message, stop in decode_messages(tables, "stop_avro")
        if stop
    ]
    expected = [
        (message["msg_seq"], key_hex(message), plain.stop_to_json(stop))
        for message, stop in messages
    ]
    assert_same_rows(stops.stream_avro_to_json(spark, tables.path), expected)


def test_round_trip_loses_only_microsecond_precision(spark, tables):
    expected = []
    for stop in read_stored_stops(tables):
        truncated_time = stop[3].replace(microsecond=stop[3].microsecond // 1000 * 1000)
        expected.append(
            (
                stop[2],
                plain.stop_to_avro(stop).hex(),
                *stop[:3],
                truncated_time,
                *stop[4:],
            )
        )
    assert_same_rows(stops.stream_stops_round_trip(spark, tables.path), expected)


def test_deduplicates_and_encodes_avro(spark, tables):
    assert_same_rows(
        stops.stream_dedup_to_avro(spark, tables.path), first_valid_as_avro(tables)
    )


def test_returns_latest_stop_per_train(spark, tables):
    assert_same_rows(
        stops.stream_train_latest(spark, tables.path), latest_stops(tables)
    )


def test_merges_stop_history(spark, tables):
    assert_same_rows(
        stops.stop_history_merge(spark, tables.path), merged_history(tables)
    )


def test_aggregates_topic_health_metrics_by_key(spark, tables):
    metrics_by_key = defaultdict(list)
    for message, stop in decode_messages(tables, "stop_json"):
        if stop:
            sizes = len(message["msg_value"].encode()), len(plain.stop_to_avro(stop))
            metrics_by_key[key_hex(message)].append(
                (1, 0, message["msg_key"] != stop[2].encode(), *sizes)
            )
        else:
            metrics_by_key[key_hex(message)].append((1, 1, 0, 0, 0))
    expected = [
        (key, *map(sum, zip(*metrics))) for key, metrics in metrics_by_key.items()
    ]
    assert_same_rows(stops.stop_topic_health(spark, tables.path), expected)
