"""Parquet tables maintained by a job and updated through atomic commits.

A load must write its valid rows and its errors together, and a streaming job its output and its
state. Each load or micro-batch therefore writes to one hidden staging directory, which is then
renamed into place::

    <store>/0000000007-<commit name>/<table>/            rows written by that commit
    <store>/0000000008-<commit name>/<table>.since-5/    compacted rows of commits 5 to 8

An interrupted job leaves no partial writes visible to readers, and a retry can use the commit name to
detect completed work. Committed data is never overwritten, so each commit's directory listing is
cached. Like a streaming checkpoint, a store requires atomic renames and supports one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.columns import quoted
from sparksieve.schemas import conform_to_schema
from sparksieve.storage import paths
from sparksieve.storage.buckets import get_bucket_count, read_buckets, write_buckets
from sparksieve.storage.scratch import write_parquet
from sparksieve.storage.screening import KeyScreen, prefilter_by_keys
from sparksieve.storage.sizing import estimated_bytes, get_shuffle_partitions

_COMMIT_NUMBER_DIGITS = 10
_SINCE_MARKER = ".since-"

_log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Raised when another job commits to the store while this commit is in progress."""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """Definition of a stored table and its upsert semantics.

    ``merge`` reduces any mix of stored and new rows to the table's rows, and must give the same
    result regardless of how its input is batched. Without it, rows upserted for a ``key`` replace
    all earlier rows with that key. If neither is set, rows are appended.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    is_bucketed: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.name):
            raise ValueError(
                f"{self.name!r} is no table name: use a letter, then letters, digits or underscores"
            )

    @classmethod
    def insert_only(cls, name: str, schema: StructType, *key: str) -> "Table":
        """Define a table that only receives new keys and therefore needs no merging."""
        return cls(name, schema, key, merge=_identity)

    def bucketed(self) -> "Table":
        """Return a copy bucketed by key, so that lookups of any size shuffle only the lookup keys."""
        if not (self.key and self.merge):
            raise ValueError("only a table with a key and a merge can be bucketed")
        return replace(self, is_bucketed=True)

    def combine(self, parts: list[DataFrame]) -> DataFrame:
        """Merge per-commit parts, ordered oldest first, into the table's current rows."""
        if len(parts) == 1 and not self.is_bucketed:
            return parts[0]
        if self.merge:
            return self.merge(reduce(DataFrame.unionByName, parts))
        if not self.key:
            return reduce(DataFrame.unionByName, parts)
        indexed_parts = [
            part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
        ]
        rank = F.rank().over(Window.partitionBy(*self.key).orderBy(F.desc("_part")))
        ranked_df = reduce(DataFrame.unionByName, indexed_parts).withColumn(
            "_rank", rank
        )
        return ranked_df.filter("_rank = 1").drop("_part", "_rank")


class TablePart(NamedTuple):
    """A directory holding a table's rows from commit number ``since`` through the commit that wrote it."""

    folder: str
    since: int


def _merge_all_parts(table: Table, scans: list[DataFrame]) -> DataFrame:
    """Merge all parts. If the deltas update few rows of a large base, its unaffected rows bypass the merge."""
    base_df, *deltas = scans
    if deltas and table.key and table.merge is not _identity:
        key_filter = KeyScreen.of(
            reduce(DataFrame.union, deltas).select(*table.key), [base_df]
        )
        if key_filter:
            return key_filter.ruled_out(base_df).unionByName(
                table.combine([key_filter.possible(base_df), *deltas])
            )
    return table.combine(scans)


class Store:
    """A directory of tables. An upsert compacts a table's newer parts once it has ``max_parts`` parts."""

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 16) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.max_parts = max_parts
        self._commits: dict[int, str] = {}
        self._contents: dict[int, list[str]] = {}
        self._made: dict[int, paths.NewFolder] = {}

    def commits(self) -> dict[int, str]:
        """Return completed commit names by number, oldest first. Only uncached commits are listed from storage."""
        while True:
            last_number = next(reversed(self._commits), None)
            number_glob = (
                f"{last_number + 1:0{_COMMIT_NUMBER_DIGITS}d}"
                if last_number
                else "[0-9]" * _COMMIT_NUMBER_DIGITS
            )
            new_commits = [
                folder.partition("-")
                for folder in paths.list_names(
                    self.spark, self.path, f"{number_glob}-*"
                )
            ]
            if not new_commits:
                return dict(self._commits)
            self._commits |= {int(number): name for number, _, name in new_commits}

    def has_commit(self, name: str) -> bool:
        """Return whether a commit with this name has completed."""
        return name in self.commits().values()

    def has_table(self, table: Table) -> bool:
        """Return whether any commit has written to the table."""
        return any(self.parts(table))

    def _folder(self, number: int, name: str) -> str:
        return f"{self.path}/{number:0{_COMMIT_NUMBER_DIGITS}d}-{name}"

    def parts(self, table: Table) -> Iterator[TablePart]:
        """Yield the table's active parts, newest first. Its other directories may be deleted."""
        part = None
        for number, name in reversed(self.commits().items()):
            if part and number >= part.since:
                continue
            if folders := self._folders_of(table, number):
                part = TablePart(
                    f"{self._folder(number, name)}/{folders[-1]}",
                    int(folders[-1].partition(_SINCE_MARKER)[2] or number),
                )
                yield part

    def _folders_of(self, table: Table, number: int) -> list[str]:
        if number not in self._contents:
            self._contents[number] = paths.list_names(
                self.spark, self._folder(number, self._commits[number]), "*"
            )
        return [
            name
            for name in self._contents[number]
            if name.partition(_SINCE_MARKER)[0] == table.name
        ]

    def remove_superseded(self, table: Table) -> None:
        """Delete the table's superseded parts that were written by this instance."""
        active_folders = {part.folder for part in self.parts(table)}
        for number, folder in self._made.items():
            for name in self._folders_of(table, number):
                if (
                    f"{self._folder(number, self._commits[number])}/{name}"
                    not in active_folders
                ):
                    folder.remove_entry(name)
                    self._contents[number].remove(name)

    def scan(self, table: Table, *parts: TablePart) -> DataFrame:
        """Read the given parts of a table without merging them."""
        if table.is_bucketed and parts:
            folders = [part.folder.removeprefix(f"{self.path}/") for part in parts]
            return read_buckets(self.spark, self.path, folders, table.schema, table.key)
        return self.spark.read.schema(table.schema).parquet(
            *[paths.escape_glob(part.folder) for part in parts]
        )

    def _scans(self, table: Table) -> list[DataFrame]:
        """Return scans of the base part and the deltas. Deltas share one scan unless their order matters.

        Bucketed parts all share one scan: Spark can treat their union as bucketed when it is not.
        """
        parts = list(self.parts(table))[::-1]
        if parts and table.is_bucketed:
            return [self.scan(table, *parts)]
        if len(parts) < 2 or (table.key and not table.merge):
            return [self.scan(table, part) for part in parts]
        return [self.scan(table, parts[0]), self.scan(table, *parts[1:])]

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table; later commits don't change the result.

        ``matching`` filters rows with a semi join on all of its columns, and ``where`` with a predicate.
        Both apply before the parts are merged, so that a small batch can look up its keys in a large
        table. They must retain every stored row that contributes to a requested merged row.
        """
        scans = self._scans(table)
        if not scans:
            return self.scan(table).limit(0)
        if where is not None:
            scans = [scan.filter(where) for scan in scans]
        if matching is None:
            merged_df = _merge_all_parts(table, scans)
        else:
            join_keys = matching.columns
            merged_df = table.combine(
                [
                    scan.join(matching, join_keys, "left_semi")
                    for scan in prefilter_by_keys(scans, matching)
                ]
            )
        return merged_df.select(*map(quoted, table.schema.names))

    def read_commit(self, table: Table, name: str) -> DataFrame:
        """Return the rows that the named commit appended or upserted to the table."""
        number = {
            commit_name: number for number, commit_name in self.commits().items()
        }[name]
        return self.scan(
            table, TablePart(f"{self._folder(number, name)}/{table.name}", number)
        )

    def unknown(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table, using an anti join."""
        parts = list(self.parts(table))
        if not parts:
            return rows
        (stored_df,) = prefilter_by_keys(
            [self.scan(table, *parts)], rows.select(*table.key)
        )
        return rows.join(stored_df, list(table.key), "left_anti")

    @contextmanager
    def commit(self, name: str | None = None) -> Iterator["Commit"]:
        """Stage writes, at most one per table, and commit them atomically when the block exits."""
        name = name or uuid.uuid4().hex
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"{name!r} is no commit name: use letters, digits, dots, hyphens or underscores"
            )
        last_number = max(self.commits(), default=0)
        staging_dir = paths.NewFolder(
            self.spark, f"{self.path}/_pending-{uuid.uuid4().hex}"
        )
        try:
            yield Commit(self, name, staging_dir.uri)
            if max(self.commits(), default=0) != last_number:
                raise ConcurrentCommitError(
                    f"another job has written to {self.path}; run this one again"
                )
            staging_dir.rename_to(self._folder(last_number + 1, name))
        except Exception:
            staging_dir.remove()
            raise
        self._made[last_number + 1] = staging_dir
        _log.info("committed %s", self._folder(last_number + 1, name))


class Commit:
    """Stages the writes of one commit. Each write returns its rows, which are readable until the commit ends."""

    def __init__(self, store: Store, name: str, folder: str) -> None:
        self.name = name
        self.folder = folder
        self._store = store

    def _write(self, table: Table, rows: DataFrame, suffix: str = "") -> DataFrame:
        rows = conform_to_schema(rows, table.schema)
        folder = f"{self.folder}/{table.name}{suffix}"
        spark = self._store.spark
        if not table.is_bucketed:
            return write_parquet(rows, folder)
        latest_part = next(self._store.parts(table), None)
        num_buckets = (
            latest_part and get_bucket_count(spark, latest_part.folder)
        ) or get_shuffle_partitions(rows)
        write_buckets(rows, folder, table.key, num_buckets)
        return spark.read.schema(table.schema).parquet(paths.escape_glob(folder))

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._write(table, rows)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return self._write(table, rows, f"{_SINCE_MARKER}0")

    def upsert(
        self, table: Table, rows: DataFrame, is_merged: bool = False
    ) -> DataFrame:
        """Upsert rows using merge-on-read. Only the incoming rows are written, unless compaction is due.

        The incoming rows are first merged with each other, unless the caller sets ``is_merged``.
        """
        written_df = self._write(
            table, table.merge(rows) if table.merge and not is_merged else rows
        )
        parts = list(self._store.parts(table))[::-1]
        if len(parts) >= self._store.max_parts:
            self._merge_newer_parts(table, parts, written_df)
        return written_df

    def _merge_newer_parts(
        self, table: Table, parts: list[TablePart], written_df: DataFrame
    ) -> None:
        """Compact newer parts. An older part waits until later ones total its size, limiting write amplification."""
        scans = [*[self._store.scan(table, part) for part in parts], written_df]
        sizes = [estimated_bytes(scan) for scan in scans]
        eligible_indices = (
            index
            for index in range(len(parts))
            if sizes[index] <= sum(sizes[index + 1 :])
        )
        start_index = next(eligible_indices, len(parts) - 1)
        self._write(
            table,
            table.combine(scans[start_index:]),
            f"{_SINCE_MARKER}{parts[start_index].since}",
        )
