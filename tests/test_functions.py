"""Test column functions against known results, and fuzz the parsers with randomly corrupted input."""

import random
from datetime import datetime, timezone
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.avro import to_avro_schema, decode_avro, encode_avro
from sparksieve.functions.csv_text import CsvDialect
from sparksieve.functions.json_text import parse_json
from sparksieve.functions.text import concat_columns, java_string_hash, sha256_bytes
from sparksieve.functions.xml_text import parse_xml
from sparksieve.operators.repair import repair_json, repair_xml
from sparksieve.schemas import BOOK_ELEMENT, NAME_LINE, STOP, STOP_MESSAGE
from sparksieve.session import temporary_settings
from tests.support import odd_tables, plain
from tests.support.tables import collect_rows

STOP_RECORD = (
    "é1",
    300,
    "R1",
    datetime(2024, 2, 29, 23, 59, 59, 7000, timezone.utc),
    -(2**31),
    64,
)


def generate_mutations(originals, fragments, count=4000):
    """Return the originals plus copies with up to two random slices each replaced by one of ``fragments``."""
    rng, results = random.Random(7), list(originals)
    while len(results) < count:
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fragments)
                + text[offset + rng.choice([0, 0, 1, 1, 2, len(text)]) :]
            )
        results.append(text)
    return results


def assert_parser_matches_reference(spark, parse, reference_parser, values):
    df = spark.createDataFrame([(value,) for value in values], ["value"])
    for value, is_valid, record in collect_rows(
        parse(df).select("value", "_valid", "_record")
    ):
        assert (tuple(record.values()) if is_valid else is_valid) == (
            reference_parser(value) or False
        ), value


JSON_PIECES = ["", *'{}[]",:\\ \n\t0-.e9sx', "null", '"id":3,', "\\u0022"]


def test_json_name_parsing_matches_standard_library(spark):
    values = generate_mutations(
        [*odd_tables.NAME_LINES, *odd_tables.NAME_LINES[:1] * 10], JSON_PIECES
    )
    values.append('{"id":1,"name":"' + 'x\\"' * 300_000 + '"}')
    assert_parser_matches_reference(
        spark, lambda df: parse_json(df, "value", NAME_LINE), plain.name_record, values
    )


def test_json_stop_parsing_matches_standard_library(spark):
    values = [*generate_mutations([plain.stop_to_json(STOP_RECORD)], JSON_PIECES), None]
    assert_parser_matches_reference(
        spark,
        lambda df: parse_json(df, "value", STOP_MESSAGE),
        plain.stop_from_json,
        values,
    )


def test_xml_parsing_matches_standard_library(spark):
    texts = generate_mutations(
        odd_tables.BOOK_ELEMENTS, ["", *"<>&\"'/ =x\n\x01", "]]>", "&lt;"]
    )
    values = [
        element
        for text in texts
        for element in plain.book_elements(text)
        if "/>" not in element[:20]
    ]
    assert_parser_matches_reference(
        spark,
        lambda df: parse_xml(df, "value", "book", BOOK_ELEMENT),
        plain.book_record,
        values,
    )


def test_csv_splitting_matches_reference_state_machine(spark):
    lines = [
        *generate_mutations(odd_tables.BOOK_LINES, ["", *'",\n a']),
        '"' + 'a""' * 300_000 + '"' + ",b" * 20_000,
    ]
    df = spark.createDataFrame([(line,) for line in lines], ["line"])
    for line, fields in collect_rows(
        df.select("line", CsvDialect().names(F.col("line")))
    ):
        assert (fields or []) == plain.csv_texts(line), line


def test_avro_decoding_matches_reference_decoder(spark):
    fragments = [
        b"",
        b"\x00",
        b"\x01",
        b"\x02",
        b"\x10",
        b"\x7f",
        b"\x80",
        b"\xff",
        b"\xff" * 5,
        b"\xed\xa0\x80",
    ]
    values = [*generate_mutations([plain.stop_to_avro(STOP_RECORD)], fragments), None]
    assert_parser_matches_reference(
        spark, lambda df: decode_avro(df, "value", STOP), plain.stop_from_avro, values
    )


def test_avro_varints_of_every_length_round_trip(spark):
    numbers = [
        boundary
        for bits in range(64)
        for boundary in (2**bits - 1, -(2**bits), 2**bits // 2)
    ]
    schema = StructType.fromDDL("number long")
    encoded_df = spark.createDataFrame([(n,) for n in [*numbers, None]], schema).select(
        encode_avro(schema).alias("datum")
    )
    expected = [(plain.encode_varint(number), number) for number in numbers]
    assert collect_rows(
        decode_avro(encoded_df, "datum", schema).select("datum", "_record.number")
    ) == [*expected, (None, None)]


def test_avro_encoding_matches_avro_library(spark, tmp_path):
    stop_df = spark.createDataFrame([STOP_RECORD], STOP_MESSAGE).coalesce(1)
    options = {
        "avroSchema": to_avro_schema(STOP_MESSAGE, "stop"),
        "compression": "uncompressed",
    }
    stop_df.write.save(
        str(tmp_path / "stop"), "org.apache.spark.sql.avro.AvroFileFormat", **options
    )
    (container,) = (tmp_path / "stop").glob("*.avro")
    ((datum,),) = collect_rows(stop_df.select(encode_avro(STOP_MESSAGE)))
    # An Avro container file ends with a length-prefixed data block followed by a 16-byte sync marker.
    assert container.read_bytes()[:-16].endswith(
        plain.encode_varint(len(datum)) + datum
    )


def test_avro_encoding_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="tags is array<int>"):
        encode_avro(StructType.fromDDL("tags array<int>"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_concatenation_with_and_without_nulls(spark, ansi):
    df = spark.createDataFrame(
        [(1, "x", Decimal(0)), (2, None, None), (None, None, None)],
        "a int, b string, c decimal(38,18)",
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        concatenated_df = df.select(
            concat_columns(*"abc"), concat_columns(*"abc", skip_nulls=True, sep="|")
        )
        assert collect_rows(concatenated_df) == [
            ("1x0." + "0" * 18, "1|x|0." + "0" * 18),
            (None, "2"),
            (None, ""),
        ]


def test_hashes(spark):
    texts = [*odd_tables.WORDS, "a long name that overflows \U0001f600 many times"]
    hashes_df = spark.createDataFrame([(text,) for text in texts], ["text"]).select(
        java_string_hash("text"), sha256_bytes("text")
    )
    assert collect_rows(hashes_df) == [
        (plain.java_hash(text), sha256(text.encode()).digest()) for text in texts
    ]
    assert plain.java_hash("Aa") == plain.java_hash("BB") == 2112


def repaired_texts(spark, repair, texts):
    result = repair(spark.createDataFrame([(text,) for text in texts], ["value"]))
    failed = dict.fromkeys(
        value for (value,) in collect_rows(result.errors.select("value"))
    )
    return failed | {
        row[0]: row[1]
        for row in collect_rows(result.success_with("value", "repaired_text"))
    }


def test_json_repair_fixes_syntax_without_guessing_values(spark):
    expected = {
        '{"id: 1, "name": "a"}': '{"id": 1, "name": "a"}',
        '{"id":1 "name":"b" "x":[]}': '{"id":1, "name":"b", "x":[]}',
        '{"id":1,"name":"a,} \\"b\\":",}': '{"id":1,"name":"a,} \\"b\\":"}',
        '{"id":1,"name":"c:\\dir\\\\"}': '{"id":1,"name":"c:\\\\dir\\\\"}',
        '{"id":1,"name":"whole {"': '{"id":1,"name":"whole {"}',
        '{"id":1,"name":"cut, of': '{"id":1}',
        '{"name":"a","id":12': '{"name":"a"}',
        '{"id":1,"x":{"y":[1,2': '{"id":1,"x":{"y":[1]}}',
        '{"id":12': None,
        '{"id":"text"}': None,
        "INFO started": None,
    }
    assert (
        repaired_texts(
            spark, lambda errors_df: repair_json(errors_df, NAME_LINE), expected
        )
        == expected
    )


def test_xml_repair_fixes_syntax_without_guessing_values(spark):
    expected = {
        '<book id="5" disk" by="it\'s"></book>': '<book id="5&quot; disk" by="it\'s"></book>',
        "<book id='it's'></book>": "<book id='it&apos;s'></book>",
        "<book><title>a & b &lt; <![CDATA[&]]></title></book>": (
            "<book><title>a &amp; b &lt; <![CDATA[&]]></title></book>"
        ),
        "<book><genre/><title>a</titel></book>": "<book><genre/><title>a</title></book>",
        "<book><title>a</title><price>12": "<book><title>a</title></book>",
        "<book><price>free</price></book>": None,
        '<book id="cut': None,
    }
    assert (
        repaired_texts(
            spark,
            lambda errors_df: repair_xml(errors_df, BOOK_ELEMENT, "book"),
            expected,
        )
        == expected
    )
