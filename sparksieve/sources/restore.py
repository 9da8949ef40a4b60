"""Restore archived files to the file system, so historical deliveries can be loaded like live ones.

An archived path may contain anything, including ``..``, so each restored file is named after its hex-encoded
path. ``open_restored_folder`` decodes that name back to the original path.
"""

from collections.abc import Iterator, Mapping
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sparksieve.sources.files import FileArchive, FolderSource
from sparksieve.storage.paths import escape_glob

# File systems limit file name length, so longer names are split into nested folders.
_NAME_CHUNK_LENGTH = 200


def _encode_restored_path(path: Column) -> Column:
    hex_path = F.regexp_replace(F.hex(path), f"(.{{{_NAME_CHUNK_LENGTH}}})(?=.)", "$1/")
    return F.concat(F.lit("/file-"), hex_path, F.lit(".txt"))


def archived_path(restored_path: Column) -> Column:
    """Decode a restored file's path to its original path in the archive."""
    hex_path = F.substring_index(F.substring_index(restored_path, "/file-", -1), ".", 1)
    return F.unhex(F.replace(hex_path, F.lit("/"))).cast("string")


def restore_files(archive: FileArchive, target_uris: Mapping[str, str]) -> None:
    """Write the files of each given archived folder under its target URI, as UTF-8, from the executors.

    Text that already starts with U+FEFF gets an extra byte order mark, so readers strip that one instead.
    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @cache
        def create_folder(uri: str) -> tuple[FileSystem, str]:
            file_system, path = FileSystem.from_uri(
                quote(uri.replace("s3a://", "s3://"), safe=":/@")
            )
            file_system.create_dir(path)
            return file_system, path

        for batch in batches:
            for uri, text in zip(batch["uri"].to_pylist(), batch["file_text"]):
                folder_uri, _, name = uri.rpartition("/")
                file_system, folder = create_folder(folder_uri)
                with file_system.open_output_stream(
                    f"{folder}/{name}", compression=None
                ) as file:
                    file.write(text.as_buffer())
        yield from ()

    target_uri = F.map_from_arrays(
        F.lit(list(target_uris)), F.lit(list(target_uris.values()))
    )[F.col("folder")]
    uri = F.concat(target_uri, _encode_restored_path(F.col("file_path")))
    text = F.regexp_replace("file_text", "\\A\ufeff", "\ufeff\ufeff")
    files_df = archive.files.filter(F.col("folder").isin(*target_uris)).select(
        uri.alias("uri"), text.alias("file_text")
    )
    files_df.mapInArrow(write_files, "uri string").write.format("noop").mode(
        "append"
    ).save()


def open_restored_folder(spark: SparkSession, uri: str) -> FolderSource:
    """Open a folder of restored files as a source with the same file paths and records as the archive."""
    path = escape_glob(uri)
    return FolderSource(
        spark, path, describe_path=archived_path, recursiveFileLookup="true"
    )
