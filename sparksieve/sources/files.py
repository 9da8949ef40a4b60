"""Sources that split landed text files into records, reading from directories or an archive table.

Both sources return rows of ``_file_path``, ``_landed_at`` and the record's ``_text``. Lines end in LF,
CRLF or CR, and lines containing only spaces and tabs are skipped.

A leading byte order mark (BOM) identifies a file's encoding and is stripped from its text. An archive
stores text that is already decoded, so every character is treated as data.
"""

from collections.abc import Callable
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksieve.functions.columns import with_columns_evaluated_once
from sparksieve.functions.xml_text import split_elements
from sparksieve.operators.relational import join_null_safe
from sparksieve.storage.sizing import MEGABYTE

ORIGIN_COLUMNS = ("_file_path", "_landed_at")
HeaderParser = Callable[[Column], Column]

_NON_BLANK_LINE_PATTERN = r"(?<![^\r\n])[ \t]*+[^\r\n]++"
_WHOLE_FILE_BYTES = 16 * MEGABYTE
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_STREAM_OPTIONS = {
    "maxFilesPerTrigger": "100000",
    # By default, a file stream silently skips files more than a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}


class FileSource(Protocol):
    """Interface that supplies raw text records to the readers."""

    def lines(self) -> DataFrame:
        """Return all non-blank lines."""

    def headers(self) -> DataFrame:
        """Return each file's first non-blank line as ``_text``."""

    def lines_under_header(self, parse_header: HeaderParser) -> DataFrame:
        """Return each data line with its ``_position`` and its file's parsed ``_header``."""

    def elements(self, tag: str) -> DataFrame:
        """Return each XML record with a ``_position`` that increases monotonically within its file."""


def _extract_non_blank_lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_NON_BLANK_LINE_PATTERN), 0)


class FileArchive:
    """File source backed by rows of ``file_path``, ``landed_at`` and ``file_text``. Reads require no shuffle."""

    def __init__(self, files: DataFrame) -> None:
        self.files = files

    def folder(self, name: str) -> "FileArchive":
        """Filter the archive to files whose ``folder`` column equals ``name``."""
        return FileArchive(self.files.filter(F.col("folder") == name))

    def _with_origin(self, *columns: Column) -> DataFrame:
        origin = F.col("file_path").alias("_file_path"), F.col("landed_at").alias(
            "_landed_at"
        )
        return self.files.select(*origin, *columns)

    def headers(self) -> DataFrame:
        """Return non-blank files with all their columns, plus the first non-blank line as ``_text``."""
        first_line = F.regexp_extract("file_text", _NON_BLANK_LINE_PATTERN, 0)
        return with_columns_evaluated_once(self.files, _text=first_line).filter(
            F.col("_text") != ""
        )

    def lines(self) -> DataFrame:
        return self._with_origin(
            F.explode(_extract_non_blank_lines(F.col("file_text"))).alias("_text")
        )

    def lines_under_header(self, parse_header: HeaderParser) -> DataFrame:
        files = self._with_origin(F.col("file_text"))
        files = with_columns_evaluated_once(
            files,
            _header=parse_header(
                F.regexp_extract("file_text", _NON_BLANK_LINE_PATTERN, 0)
            ),
        )
        lines = files.select(
            *ORIGIN_COLUMNS,
            "_header",
            F.posexplode(_extract_non_blank_lines(F.col("file_text"))),
        )
        return lines.filter("pos > 0").selectExpr(
            *ORIGIN_COLUMNS, "_header", "pos + 1L AS _position", "col AS _text"
        )

    def elements(self, tag: str) -> DataFrame:
        elements = self._with_origin(
            F.posexplode(split_elements(F.col("file_text"), tag))
        )
        return elements.selectExpr(
            *ORIGIN_COLUMNS, "pos + 1L AS _position", "col AS _text"
        )


class FolderSource:
    """Source of UTF-8 files from directories, globs or file paths. ``options`` are Spark file source options.

    Files may be any size. Those up to ``whole_file_bytes`` are read whole, which is the cheapest way to read
    many small files and requires no shuffle. Larger or compressed files are read line by line, across multiple
    tasks if they are splittable. When a record depends on its position in such a file, an initial pass
    computes each split's line count and first line.

    Use ``session.SMALL_FILE_SETTINGS`` for directories with many small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        *paths: str,
        whole_file_bytes: int = _WHOLE_FILE_BYTES,
        describe_path: Callable[[Column], Column] = lambda path: path,
        **options: str,
    ) -> None:
        self._spark = spark
        self._paths = [str(path) for path in paths]
        self._options = options
        is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
        self._is_small = (
            F.col("_metadata.file_size") <= whole_file_bytes
        ) & ~is_compressed
        self._origin = (
            describe_path(F.col("_metadata.file_path")).alias("_file_path"),
            F.col("_metadata.file_modification_time").alias("_landed_at"),
        )

    def _scan(self, file_format: str = "text", **options: str) -> DataFrame:
        return (
            self._spark.read.options(**self._options, **options)
            .format(file_format)
            .load(self._paths)
        )

    def _filled(self, scan: DataFrame) -> DataFrame:
        return scan.filter(F.col("value").rlike(r"[^ \t]"))

    def _read(
        self,
        read_small: Callable[[FileArchive], DataFrame],
        read_large: Callable[[], DataFrame],
    ) -> DataFrame:
        """Read records from the small files and union them with those from any large files in the listing."""
        scan = self._scan("binaryFile")
        text = F.col("content").cast("string")
        text = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(
            text
        )
        files = (
            scan.filter(self._is_small)
            .select(*self._origin, text)
            .toDF("file_path", "landed_at", "file_text")
        )
        records = read_small(FileArchive(files))
        return (
            records.union(read_large())
            if scan.filter(~self._is_small).rdd.getNumPartitions()
            else records
        )

    def lines(self) -> DataFrame:
        return self._read(FileArchive.lines, self._large_lines)

    def headers(self) -> DataFrame:
        return self._read(
            lambda archive: archive.headers().select("_text"), self._large_headers
        )

    def lines_under_header(self, parse_header: HeaderParser) -> DataFrame:
        return self._read(
            lambda archive: archive.lines_under_header(parse_header),
            lambda: self._large_lines_under_header(parse_header),
        )

    def elements(self, tag: str) -> DataFrame:
        return self._read(
            lambda archive: archive.elements(tag), lambda: self._large_elements(tag)
        )

    def stream_lines(self) -> DataFrame:
        """Stream ``lines``, reading each new file once, line by line, regardless of its modification time."""
        reader = self._spark.readStream.format("text").options(
            **_STREAM_OPTIONS | self._options
        )
        streams = [
            self._filled(reader.load(path)).select(*self._origin, "value")
            for path in self._paths
        ]
        return reduce(DataFrame.union, streams).withColumnRenamed("value", "_text")

    def _large_files(self, scan: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the large files and the per-split metadata needed to compute their file positions."""
        rows = scan.filter(~self._is_small).select(
            *self._origin,
            F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("_text"),
        )
        splits = rows.groupBy("_file_path", "split").agg(
            F.count("*").alias("rows"),
            F.min("row").alias("first_row"),
            F.min_by("_text", "row").alias("first_text"),
            F.sum(F.octet_length("_text")).alias("bytes"),
        )
        file_window = Window.partitionBy("_file_path")
        running_window = file_window.orderBy("split")
        return rows, splits.select(
            "_file_path",
            "split",
            (
                F.sum("rows").over(running_window)
                - F.col("rows")
                - F.col("first_row")
                + 1
            ).alias("shift"),
            F.first("first_text").over(running_window).alias("first_text"),
            F.sum("rows").over(file_window).alias("file_rows"),
            F.sum("bytes").over(file_window).alias("file_bytes"),
        )

    def _large_lines(self) -> DataFrame:
        return (
            self._filled(self._scan())
            .filter(~self._is_small)
            .select(*self._origin, "value")
        )

    def _large_headers(self) -> DataFrame:
        _, splits = self._large_files(self._filled(self._scan()))
        return splits.dropDuplicates(["_file_path"]).select("first_text")

    def _large_lines_under_header(self, parse_header: HeaderParser) -> DataFrame:
        rows, splits = self._large_files(self._filled(self._scan()))
        splits = splits.withColumn("_header", parse_header(F.col("first_text")))
        lines = join_null_safe(rows, splits, ["_file_path", "split"])
        return lines.selectExpr(
            *ORIGIN_COLUMNS, "_header", "row + shift AS _position", "_text"
        ).filter("_position > 1")

    def _large_elements(self, tag: str) -> DataFrame:
        end_tag = f"</{tag}>"
        chunks = join_null_safe(
            *self._large_files(self._scan(lineSep=end_tag)), ["_file_path", "split"]
        )
        chunk_number = F.col("row") + F.col("shift")
        # The scan strips the end tags. Use the file size to determine whether the last chunk had one.
        all_closed = F.col("file_bytes") + F.col("file_rows") * len(
            end_tag.encode()
        ) <= F.col("size")
        suffix = F.when(
            (chunk_number < F.col("file_rows")) | all_closed, end_tag
        ).otherwise("")
        return chunks.select(
            *ORIGIN_COLUMNS,
            chunk_number.alias("chunk"),
            F.posexplode(split_elements(F.concat("_text", suffix), tag)),
        ).selectExpr(
            *ORIGIN_COLUMNS, "shiftleft(chunk, 30) + pos AS _position", "col AS _text"
        )
