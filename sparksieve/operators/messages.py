"""JSON and Avro message serialization and deserialization, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.avro import decode_avro, encode_avro
from sparksieve.functions.columns import quoted
from sparksieve.sources.json_reader import read_json_column
from sparksieve.sources.quarantine import ReadResult

ENVELOPE_COLUMNS = ("msg_seq", "msg_key", "arrived_at")
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def to_json_messages(records: DataFrame, key: str) -> DataFrame:
    """Serialize each record as a message, with ``key`` as the UTF-8 key and all columns as the JSON value."""
    return records.select(
        F.col(quoted(key)).cast("string").cast("binary").alias("msg_key"),
        F.to_json(F.struct("*"), _JSON_TIMESTAMP_OPTIONS).alias("msg_value"),
    )


def read_json_messages(messages: DataFrame, schema: StructType) -> ReadResult:
    """Parse JSON values with ``schema``. Null values and schema mismatches are errors."""
    return read_json_column(messages, "msg_value", schema)


def read_avro_messages(messages: DataFrame, schema: StructType) -> ReadResult:
    """Decode headerless Avro values with ``schema``. Error records keep their raw bytes."""
    return ReadResult.of(decode_avro(messages, "msg_value", schema), "msg_value")


def rewrite_as_json(parsed: ReadResult, schema: StructType) -> DataFrame:
    """Serialize the valid messages in ``parsed`` as JSON, preserving key, sequence number and arrival time."""
    value = F.to_json(F.struct(*map(quoted, schema.names)), _JSON_TIMESTAMP_OPTIONS)
    return parsed.success_with(*ENVELOPE_COLUMNS).select(
        *ENVELOPE_COLUMNS, value.alias("msg_value")
    )


def rewrite_as_avro(parsed: ReadResult, schema: StructType) -> DataFrame:
    """Serialize the valid messages in ``parsed`` as Avro, preserving key, sequence number and arrival time."""
    return parsed.success_with(*ENVELOPE_COLUMNS).select(
        *ENVELOPE_COLUMNS, encode_avro(schema).alias("msg_value")
    )


def rewrite_as_avro_or_fail(parsed: ReadResult, schema: StructType) -> DataFrame:
    """Like ``rewrite_as_avro``, but fail the job on a corrupt message and report its ``msg_seq``."""
    failure = F.raise_error(
        F.concat_ws(" ", "_error_message", F.lit("at msg_seq"), "msg_seq")
    )
    return parsed.base.select(
        *ENVELOPE_COLUMNS, F.coalesce(encode_avro(schema), failure).alias("msg_value")
    )
