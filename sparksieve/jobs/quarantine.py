"""Quarantine tables for rejected records. Each row holds an ``ERROR_RECORD`` and its source metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from sparksieve.schemas import BINARY, ERROR_RECORD, LONG, STRING, nullable_struct
from sparksieve.sources.quarantine import ReadResult
from sparksieve.storage.store import Commit, Table

_MESSAGE_METADATA_SCHEMA = nullable_struct(msg_seq=LONG, msg_key=BINARY)

REJECTED_RECORDS = Table(
    "rejected_records", StructType([StructField("file_path", STRING), *ERROR_RECORD])
)
REJECTED_TEXT = Table(
    "rejected_text_messages", StructType([*_MESSAGE_METADATA_SCHEMA, *ERROR_RECORD])
)
REJECTED_BYTES = Table(
    "rejected_binary_messages",
    StructType(
        [*_MESSAGE_METADATA_SCHEMA, *ERROR_RECORD[:-1], StructField("value", BINARY)]
    ),
)


def rejected_records(load: ReadResult) -> DataFrame:
    """Return the errors from a file load in the ``REJECTED_RECORDS`` schema."""
    return load.errors_with("_file_path").withColumnRenamed("_file_path", "file_path")


def quarantine_messages(commit: Commit, parsed: ReadResult) -> Table:
    """Append invalid messages with their raw values to ``REJECTED_TEXT`` or ``REJECTED_BYTES``; return the table used."""
    errors = parsed.errors_with(*_MESSAGE_METADATA_SCHEMA.names)
    table = (
        REJECTED_BYTES if errors.schema["value"].dataType == BINARY else REJECTED_TEXT
    )
    commit.append(table, errors)
    return table
