"""Upsert incoming files into tables that hold the latest version of each record.

Versions are ordered by landing time, then file path, then position in the file. These columns are
stored with each row, so files can be merged in any order. Merged file paths are tracked, so merging
the same file again is a no-op.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from sparksieve.jobs.quarantine import REJECTED_RECORDS, rejected_records
from sparksieve.operators.relational import first_per_key
from sparksieve.schemas import (
    BOOK_ELEMENT,
    LONG,
    PERSON,
    PERSON_EXPORT,
    STRING,
    TIMESTAMP,
    nullable_struct,
)
from sparksieve.sources.csv_reader import read_typed_csv
from sparksieve.sources.files import FileSource
from sparksieve.sources.quarantine import ReadResult
from sparksieve.sources.xml_reader import read_xml
from sparksieve.storage.scratch import save
from sparksieve.storage.store import Store, Table

_VERSION_SCHEMA = nullable_struct(
    _landed_at=TIMESTAMP, _file_path=STRING, _position=LONG
)
_BOOK_SCHEMA = nullable_struct(
    title=STRING, author=STRING, genre=STRING, price=DoubleType()
)


def _latest_first_order() -> list[Column]:
    return [F.desc(name) for name in _VERSION_SCHEMA.names]


def _merge_books(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_VERSION_SCHEMA.names, *_BOOK_SCHEMA.names)).alias(
        "latest"
    )
    books = versions.groupBy("book_id").agg(latest, F.sum("versions").alias("versions"))
    return books.select("book_id", "latest.*", "versions")


def _merge_persons(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["id"], *_latest_first_order())


MERGED_FILES = Table.insert_only(
    "merged_files", nullable_struct(_file_path=STRING), "_file_path"
)
CATALOG = Table(
    "catalog",
    StructType(
        [
            *nullable_struct(book_id=STRING, versions=LONG),
            *_BOOK_SCHEMA,
            *_VERSION_SCHEMA,
        ]
    ),
    ("book_id",),
    _merge_books,
)
PERSONS = Table(
    "persons", StructType([*PERSON, *_VERSION_SCHEMA]), ("id",), _merge_persons
)


def _upsert_new_files(
    store: Store,
    load: ReadResult,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the valid records from files not yet merged and return the rows written."""
    with replace(
        load, judged=store.unknown(MERGED_FILES, load.judged)
    ) as new_load, store.commit() as commit:
        commit.upsert(table, transform(new_load.success_with(*_VERSION_SCHEMA.names)))
        commit.append(REJECTED_RECORDS, rejected_records(new_load))
        commit.upsert(MERGED_FILES, new_load.judged.select("_file_path").distinct())
    return store.read_commit(table, commit.name)


def merge_books(store: Store, files: FileSource) -> None:
    """Upsert valid ``book`` elements that have an ID into ``CATALOG`` and quarantine the corrupt ones."""

    def to_book_versions(books: DataFrame) -> DataFrame:
        return books.filter("_id IS NOT NULL").selectExpr(
            "*", "_id AS book_id", "1L AS versions"
        )

    _upsert_new_files(
        store, read_xml(files, BOOK_ELEMENT, row_tag="book"), CATALOG, to_book_versions
    )


def init_persons(store: Store, persons: DataFrame) -> None:
    """Overwrite ``PERSONS`` with the distinct rows of ``persons``. Any export takes precedence over these rows."""
    null_version_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in _VERSION_SCHEMA
    }
    with store.commit() as commit:
        commit.replace(PERSONS, persons.distinct().withColumns(null_version_columns))


def merge_person_exports(store: Store, files: FileSource) -> DataFrame:
    """Upsert valid rows from CSV exports into ``PERSONS`` and quarantine the rest.

    Returns the merged table with this merge's ``outcome`` for each row: inserted, updated or unchanged.
    """
    person_struct = F.struct(*PERSON.names)
    snapshot = store.read(PERSONS).select("id", person_struct.alias("before"))
    exports = read_typed_csv(files, PERSON_EXPORT)
    upserted = _upsert_new_files(
        store,
        exports,
        PERSONS,
        lambda df: df.withColumnRenamed("password", "password_hash"),
    )

    # Only exported IDs can have changed, so look up the previous rows for those IDs only.
    exported_ids = upserted.selectExpr("id", "true AS is_exported")
    previous_rows = save(
        exported_ids.join(snapshot.join(exported_ids, "id", "left_semi"), "id", "left")
    )
    outcome = (
        F.when(F.col("is_exported") & F.col("before").isNull(), "inserted")
        .when(F.col("before") != person_struct, "updated")
        .otherwise("unchanged")
    )
    return (
        store.read(PERSONS)
        .join(previous_rows, "id", "left")
        .select(*PERSON.names, outcome.alias("outcome"))
    )
