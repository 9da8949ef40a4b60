"""Streaming file ingestion from a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparksieve.jobs.loads import write_file_load
from sparksieve.sources.files import FolderSource
from sparksieve.sources.json_reader import read_json_column
from sparksieve.storage.store import Commit, Store
from sparksieve.streaming.batches import Schedule, maintain_store


def load_new_json_files(
    source: FolderSource, schema: StructType, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Load each JSON Lines file once, writing the ``loaded_records`` table and ``REJECTED_RECORDS`` atomically."""

    def update(lines: DataFrame, commit: Commit) -> None:
        write_file_load(commit, read_json_column(lines, "_text", schema))

    return maintain_store(source.stream_lines(), store, schedule, update)
