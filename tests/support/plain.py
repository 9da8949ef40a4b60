"""Pure-Python reference implementations of the formats and algorithms, used as test oracles."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from xml.etree import ElementTree

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MILLISECOND = timedelta(milliseconds=1)
STOP_MEMBERS = ("event", "trainId", "line", "stopTime", "passengerOn", "passengersOff")
BOOK_CHILDREN = ("author", "title", "genre", "price", "publish_date", "description")


def lines(text):
    return [line for line in re.split(r"\r\n|\r|\n", text) if line.strip(" \t")]


def is_integer(value, bits):
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def parse_utc_timestamp(text, pattern):
    """Parse ``text`` as a UTC timestamp. Raise ``ValueError`` if it is invalid or does not match ``pattern``."""
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return datetime.fromisoformat(text.removesuffix("Z")).replace(tzinfo=timezone.utc)


def json_object(text):
    """Parse ``text`` as a single strict JSON object, or return None if it is not one."""
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def name_record(line):
    record = json_object(line)
    if record is None:
        return None
    record_id = record.get("id")
    name = record.get("name")
    return (
        (record_id, name)
        if (record_id is None or is_integer(record_id, 64))
        and isinstance(name, str | None)
        else None
    )


def stop_from_json(text):
    event_id, train_id, line, stop_time, passengers_on, passengers_off = (
        (json_object(text) or {}).get(name) for name in STOP_MEMBERS
    )
    has_valid_strings = all(
        isinstance(value, str) for value in (event_id, line, stop_time)
    )
    if has_valid_strings and all(
        is_integer(value, 32) for value in (train_id, passengers_on, passengers_off)
    ):
        try:
            return (
                event_id,
                train_id,
                line,
                parse_utc_timestamp(
                    stop_time, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z"
                ),
                passengers_on,
                passengers_off,
            )
        except ValueError:
            pass
    return None


def stop_to_json(stop):
    record = dict(zip(STOP_MEMBERS, stop))
    record["stopTime"] = (
        record["stopTime"].isoformat(timespec="milliseconds").replace("+00:00", "Z")
    )
    return json.dumps(record, separators=(",", ":"), ensure_ascii=False)


def encode_varint(value):
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(128 + zigzag % 128)
        zigzag //= 128
    return bytes([*encoded, zigzag])


def stop_to_avro(stop):
    def encode_field(value):
        if isinstance(value, str):
            return encode_varint(len(value.encode())) + value.encode()
        return encode_varint(
            (value - EPOCH) // MILLISECOND if isinstance(value, datetime) else value
        )

    return b"".join(map(encode_field, stop))


def stop_from_avro(datum):
    buffer = list(datum or b"")

    def read_varint(bits):
        varint_bytes = [buffer.pop(0)]
        while varint_bytes[-1] > 127:
            varint_bytes.append(buffer.pop(0))
        zigzag = sum(byte % 128 * 128**index for index, byte in enumerate(varint_bytes))
        if zigzag >= 2**bits or 7 * (len(varint_bytes) - 1) >= bits:
            raise ValueError("too wide")
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_string():
        length = read_varint(64)
        if not 0 <= length <= len(buffer):
            raise ValueError("bad length")
        return bytes(buffer.pop(0) for _ in range(length)).decode()

    try:
        return (
            read_string(),
            read_varint(32),
            read_string(),
            EPOCH + read_varint(64) * MILLISECOND,
            read_varint(32),
            read_varint(32),
        )
    except (IndexError, OverflowError, ValueError):
        return None


def parse_csv_fields(text):
    """Parse one RFC 4180 record into ``(text, was_quoted)`` pairs, or return None if it is malformed."""
    fields, value, state = [], "", "start"
    for character in text:
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif character == ",":
            fields.append((value, state == "closed"))
            value, state = "", "start"
        elif character == '"' and state != "bare":
            state, value = "quoted", value + '"' * (state == "closed")
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            state, value = "bare", value + character
    return None if state == "quoted" else [*fields, (value, state == "closed")]


def csv_texts(text):
    return [value for value, _ in parse_csv_fields(text) or []]


def book_elements(text):
    return re.findall(r"(?s)<book[ \t\r\n>].*?(?:</book>|\Z)", text)


def book_record(text):
    try:
        element = ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None
    raw_fields = {child.tag: child.text for child in element} | {
        "id": element.get("id")
    }
    book = {
        name: (raw_fields.get(name) or "").strip(" \t\r\n") or None
        for name in ("id", *BOOK_CHILDREN)
    }
    if book["price"] is not None:
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", book["price"]):
            return None
        book["price"] = float(book["price"])
    return tuple(book.values())


def successors(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src is not None and dst is not None and src != dst:
            adjacency[src].add(dst)
    return dict(adjacency)


def neighbours(edges):
    return successors([*edges, *[(dst, src) for src, dst in edges]])


def distances(adjacency, source):
    hop_counts, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, set()) - hop_counts.keys():
            hop_counts[neighbour] = hop_counts[vertex] + 1
            queue.append(neighbour)
    return hop_counts


def components(edges):
    adjacency, labels = neighbours(edges), {}
    for vertex in sorted(
        {endpoint for edge in edges if None not in edge for endpoint in edge}
    ):
        if vertex not in labels:
            labels |= dict.fromkeys(distances(adjacency, vertex), vertex)
    return labels


def cycle_groups(edges):
    adjacency = successors(edges)
    reachable = {vertex: distances(adjacency, vertex) for vertex in adjacency}
    scc_by_vertex = {
        vertex: [
            target
            for target in reachable[vertex]
            if vertex in reachable.get(target, ())
        ]
        for vertex in reachable
    }
    return [
        (vertex, min(component), len(component))
        for vertex, component in scc_by_vertex.items()
        if len(component) > 1
    ]


def page_rank(edges, iterations):
    adjacency = successors(edges)
    vertices = neighbours(edges).keys()
    scores = {vertex: 1 / len(vertices) for vertex in vertices}
    for _ in range(iterations):
        contributions = Counter()
        for vertex, targets in adjacency.items():
            contributions.update(dict.fromkeys(targets, scores[vertex] / len(targets)))
        dangling_mass = sum(
            score for vertex, score in scores.items() if vertex not in adjacency
        )
        scores = {
            vertex: (0.15 + 0.85 * dangling_mass) / len(vertices)
            + 0.85 * contributions[vertex]
            for vertex in vertices
        }
    return scores


def communities(edges, iterations):
    adjacency = neighbours(edges)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(iterations):
        votes = {
            vertex: Counter(labels[voter] for voter in [vertex, *neighbour_ids])
            for vertex, neighbour_ids in adjacency.items()
        }
        labels = {
            vertex: max(sorted(label_counts), key=label_counts.get)
            for vertex, label_counts in votes.items()
        }
    return labels


def java_hash(text):
    encoded, hash_code = text.encode("utf-16-be"), 0
    for high_byte, low_byte in zip(encoded[::2], encoded[1::2]):
        hash_code = 31 * hash_code + 256 * high_byte + low_byte
    return (hash_code + 2**31) % 2**32 - 2**31
