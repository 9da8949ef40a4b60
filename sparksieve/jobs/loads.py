"""Write a load's valid and rejected records in one atomic commit, parsing the input only once."""

import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparksieve.jobs.quarantine import (
    REJECTED_RECORDS,
    quarantine_messages,
    rejected_records,
)
from sparksieve.schemas import ERROR_RECORD, LONG, STRING
from sparksieve.sources.quarantine import ReadResult
from sparksieve.storage.store import Commit, Store, Table

AUDIT_LOG = Table("audit_log", ERROR_RECORD)

_log = logging.getLogger(__name__)


class ErrorThresholdExceeded(ValueError):
    """Raised when a feed's error rate is too high, which suggests a faulty producer or a wrong declared schema."""


def loaded_records(schema: StructType, name: str = "loaded_records") -> Table:
    """Define the table for valid records read from files.

    The first column is ``_file_path``, prefixed with extra underscores if needed to avoid a name collision.
    """
    path_column = "_file_path"
    existing_columns = {column.lower() for column in schema.names}
    while path_column in existing_columns:
        path_column = f"_{path_column}"
    return Table(name, StructType([StructField(path_column, STRING), *schema]))


def define_messages_table(schema: StructType) -> Table:
    """Define the table for records decoded from a topic's valid messages, each with its ``msg_seq``."""
    return Table(
        "decoded_messages", StructType([StructField("msg_seq", LONG), *schema])
    )


def write_file_load(commit: Commit, load: ReadResult) -> Table:
    """Append valid records to ``loaded_records`` and errors to ``REJECTED_RECORDS``; return the former table."""
    table = loaded_records(load.success.schema)
    with load:
        commit.append(
            table, load.success_with(F.col("_file_path").alias(table.schema.names[0]))
        )
        commit.append(REJECTED_RECORDS, rejected_records(load))
    return table


def load_files(store: Store, load: ReadResult) -> Table:
    """Run ``write_file_load`` in its own commit."""
    with store.commit() as commit:
        return write_file_load(commit, load)


def load_messages(store: Store, parsed: ReadResult) -> tuple[Table, Table]:
    """Append valid messages to ``decoded_messages`` and quarantine the invalid ones; return both tables."""
    table = define_messages_table(parsed.success.schema)
    with parsed, store.commit() as commit:
        commit.append(table, parsed.success_with("msg_seq"))
        return table, quarantine_messages(commit, parsed)


def _check_error_rate(feed_name: str, load: ReadResult, max_error_rate: float) -> None:
    record_count, error_count = load.judged.agg(
        F.count("*"), F.count("_error_message")
    ).first()
    _log.info(
        "%s has %d records, of which %d are corrupt",
        feed_name,
        record_count,
        error_count,
    )
    if error_count > max_error_rate * record_count:
        raise ErrorThresholdExceeded(
            f"{error_count} of the {record_count} records of {feed_name} are corrupt; nothing was loaded"
        )


def load_with_audit(
    store: Store, loads: Mapping[str, ReadResult], max_error_rate: float | None = None
) -> dict[str, Table]:
    """Append each load's valid rows to the table of the same name, and all errors to ``AUDIT_LOG``.

    All errors in a run share one timestamp. If any feed's fraction of corrupt records exceeds ``max_error_rate``,
    raises ``ErrorThresholdExceeded`` and commits nothing. Returns the tables of valid rows; a feed with an empty
    inferred schema gets no table.
    """
    run_time = datetime.now(timezone.utc)
    tables = {
        name: Table(name, load.success.schema)
        for name, load in loads.items()
        if load.success.columns
    }
    with ExitStack() as stack, store.commit() as commit:
        for name, load in loads.items():
            stack.enter_context(load)
            if max_error_rate is not None:
                _check_error_rate(name, load, max_error_rate)
            if name in tables:
                commit.append(tables[name], load.success)
        commit.append(
            AUDIT_LOG,
            reduce(
                DataFrame.union,
                [replace(load, time=run_time).errors for load in loads.values()],
            ),
        )
    return tables
