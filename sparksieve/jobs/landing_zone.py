"""Incrementally ingest all feeds in the landing zone, loading each file's content exactly once.

Each run atomically commits the valid and rejected rows of every feed, along with the list of files seen.
An interrupted run commits nothing, and the next run reprocesses the same files.
"""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.csv_text import CsvDialect
from sparksieve.functions.text import sha256_bytes
from sparksieve.functions.times import utc_date
from sparksieve.jobs.loads import loaded_records
from sparksieve.jobs.quarantine import REJECTED_RECORDS, rejected_records
from sparksieve.operators.relational import first_per_key
from sparksieve.schemas import (
    BINARY,
    BOOK_ELEMENT,
    BOOK_LINE,
    LOGIN_EXPORT,
    NAME_LINE,
    PERSON_EXPORT,
    STRING,
    TIMESTAMP,
    nullable_struct,
)
from sparksieve.sources.csv_reader import read_csv, read_mixed_csv, read_typed_csv
from sparksieve.sources.files import FileArchive, FileSource
from sparksieve.sources.json_reader import read_json
from sparksieve.sources.quarantine import ReadResult
from sparksieve.sources.xml_reader import read_xml
from sparksieve.storage.scratch import save_with_count, save_partitioned, scratch_scope
from sparksieve.storage.store import Store, Table

Feeds = Mapping[str, Callable[[FileSource], ReadResult]]

MIXED_COLUMNS = ("id", "title", "author", "description", "edition")
# The producers of the mixed-header files encode null as "true".
MIXED_DIALECT = CsvDialect(null_value="true")
FEEDS: Feeds = {
    "names_json": partial(read_json, schema=NAME_LINE),
    "books_xml": partial(read_xml, schema=BOOK_ELEMENT, row_tag="book"),
    "books_csv": partial(read_csv, schema=BOOK_LINE, header=True),
    "mixed_csv": partial(
        read_mixed_csv,
        schema=nullable_struct(**dict.fromkeys(MIXED_COLUMNS, STRING)),
        keep_others=True,
        dialect=MIXED_DIALECT,
    ),
    "persons_csv": partial(read_typed_csv, schema=PERSON_EXPORT),
    "logins_csv": partial(read_typed_csv, schema=LOGIN_EXPORT),
}

SEEN_FILES = Table.insert_only(
    "seen_files",
    nullable_struct(file_path=STRING, folder=STRING, landed_at=TIMESTAMP),
    "file_path",
)
LOADED_FILES = Table.insert_only(
    "loaded_files",
    nullable_struct(folder=STRING, digest=BINARY, file_path=STRING),
    "folder",
    "digest",
)


def _filter_landed_since(files: DataFrame, since_micros: int | None) -> DataFrame:
    """Return the files that landed at or after ``since_micros``, plus those with a null landing time."""
    landed_at = F.col("landed_at")
    return files.filter(
        landed_at.isNull()
        | (landed_at >= F.timestamp_micros(F.lit(since_micros).cast("long")))
    )


def ingest_files(files: DataFrame, store: Store, feeds: Feeds = FEEDS) -> None:
    """Load each new archived file into the table named after its folder, sending errors to ``REJECTED_RECORDS``.

    Files are deduplicated by content within each folder: a file is skipped if it matches one from a previous
    run or one that landed earlier. Folders not listed in ``feeds`` are ignored.
    """
    with scratch_scope():
        # Most archived files have already been seen, so keep their content out of the two joins, which may shuffle.
        file_metadata = files.select(
            *SEEN_FILES.schema.names, sha256_bytes("file_text").alias("digest")
        )
        unseen = store.unknown(
            SEEN_FILES, file_metadata.filter(F.col("folder").isin(*feeds))
        )
        earliest_landing = Observation()
        new_files, new_count = save_with_count(
            unseen.observe(
                earliest_landing, F.min(F.unix_micros("landed_at")).alias("micros")
            )
        )
        if not new_count:
            return
        with ExitStack() as stack, store.commit() as commit:
            deduplicated = first_per_key(
                new_files, LOADED_FILES.key, "landed_at", "file_path"
            )
            inserted = commit.upsert(
                LOADED_FILES, store.unknown(LOADED_FILES, deduplicated)
            )
            recent_files = _filter_landed_since(files, earliest_landing.get["micros"])
            files_to_load = recent_files.join(
                inserted.select("file_path"), "file_path", "left_semi"
            )
            archive = FileArchive(save_partitioned(files_to_load, "folder", feeds))
            loads = {
                folder: stack.enter_context(reader(archive.folder(folder)))
                for folder, reader in feeds.items()
            }
            for folder, load in loads.items():
                table = loaded_records(load.success.schema, folder)
                commit.append(
                    table, load.success_with("_file_path").toDF(*table.schema.names)
                )
            commit.append(
                REJECTED_RECORDS,
                reduce(DataFrame.union, map(rejected_records, loads.values())),
            )
            commit.upsert(SEEN_FILES, new_files)


def summarise_daily_ingestion(store: Store, feeds: Feeds = FEEDS) -> DataFrame:
    """Count loaded and skipped files, and valid and rejected records, per ``folder`` and UTC ``landed_day``."""

    def tag_paths(paths: DataFrame, kind: str) -> DataFrame:
        return paths.toDF("file_path").withColumn("kind", F.lit(kind))

    # The feed tables are append-only and share the only column needed, so a single scan covers them all.
    parts = [
        part
        for folder in feeds
        for part in store.parts(loaded_records(StructType(), folder))
    ]
    tagged_paths = [
        tag_paths(store.read(LOADED_FILES).select("file_path"), "loaded_files"),
        tag_paths(store.read(REJECTED_RECORDS).select("file_path"), "error_records"),
        tag_paths(store.scan(loaded_records(StructType()), *parts), "good_records"),
    ]
    kinds = ["loaded_files", "good_records", "error_records"]
    count_exprs = [F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]
    counts_per_file = (
        reduce(DataFrame.union, tagged_paths).groupBy("file_path").agg(*count_exprs)
    )
    files = store.read(SEEN_FILES).join(counts_per_file, "file_path", "left").fillna(0)
    loaded_count, valid_count, error_count = (F.sum(kind).alias(kind) for kind in kinds)
    skipped_count = F.count_if(F.col("loaded_files") == 0).alias("skipped_files")
    return files.groupBy("folder", utc_date("landed_at").alias("landed_day")).agg(
        loaded_count, skipped_count, valid_count, error_count
    )
