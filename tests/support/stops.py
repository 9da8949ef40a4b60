"""Expected results for the train stop jobs, computed one message at a time."""

from collections import Counter

from tests.support import plain

DECODERS = {"stop_json": plain.stop_from_json, "stop_avro": plain.stop_from_avro}


def read_stored_stops(tables):
    return [tuple(stop.values()) for stop in tables.records("train_stops")]


def decode_messages(tables, topic):
    """Return a topic's ``(message, stop)`` pairs in sequence order. The stop is None if decoding fails."""
    messages = sorted(tables.records(topic), key=lambda message: message["msg_seq"])
    return [(message, DECODERS[topic](message["msg_value"])) for message in messages]


def key_hex(message):
    return None if message["msg_key"] is None else message["msg_key"].hex()


def first_valid_as_avro(tables):
    first_by_payload = {}
    for message, stop in decode_messages(tables, "stop_json"):
        if stop:
            first_by_payload.setdefault(
                message["msg_value"],
                (message["msg_seq"], key_hex(message), plain.stop_to_avro(stop).hex()),
            )
    return first_by_payload.values()


def latest_stops(tables):
    valid_messages = [
        (message, stop)
        for message, stop in decode_messages(tables, "stop_avro")
        if stop and stop[3] <= message["arrived_at"]
    ]
    valid_messages.sort(key=lambda pair: pair[1][3])
    return {
        stop[1]: (stop[1], message["msg_seq"], stop[0], *stop[2:])
        for message, stop in valid_messages
    }.values()


def merged_history(tables):
    updates = sorted(
        (message["arrived_at"], precedence, message["msg_seq"], (*stop, topic))
        for precedence, topic in enumerate(DECODERS)
        for message, stop in decode_messages(tables, topic)
        if stop
    )
    history = {stop[0]: (*stop, "train_stops") for stop in read_stored_stops(tables)}
    history |= {stop[0]: stop for *_, stop in updates}
    update_counts = Counter(stop[0] for *_, stop in updates)
    return [(*stop, update_counts[event_id]) for event_id, stop in history.items()]
