"""Commands for file ingestion."""

from argparse import ArgumentTypeError, Namespace

from pyspark.sql import SparkSession

from sparksieve.cli.command import (
    PATHS_ARG,
    SCHEDULE_ARGS,
    STORE_ARG,
    Argument,
    UsageError,
    command,
    schedule_from_args,
    schema_from_args,
)
from sparksieve.functions.csv_text import CsvDialect
from sparksieve.jobs import file_upserts, landing_zone
from sparksieve.jobs.loads import AUDIT_LOG, load_with_audit
from sparksieve.operators.repair import repair_json, repair_xml
from sparksieve.schemas import LANDED_FILE
from sparksieve.sources.csv_reader import read_csv, read_mixed_csv, read_typed_csv
from sparksieve.sources.files import FolderSource
from sparksieve.sources.json_reader import read_json
from sparksieve.sources.permissive_reader import FORMATS, read_permissive
from sparksieve.sources.quarantine import ReadResult
from sparksieve.sources.tables import read_parquet
from sparksieve.sources.xml_reader import read_xml
from sparksieve.storage.store import Store
from sparksieve.streaming.files import load_new_json_files


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


_TABLE_ARG = Argument("--table", "the table for the good rows", required=True)
_SCHEMA_ARG = Argument(
    "--schema", "such as 'id bigint, name string'; inferred if left out"
)
_REQUIRED_SCHEMA_ARG = Argument(
    "--schema", "such as 'id bigint, name string'", required=True
)
_OPTION_ARG = Argument(
    "--option",
    "KEY=VALUE for Spark's reader",
    action="append",
    default=[],
    type=_parse_key_value,
)
_ERROR_LIMIT_ARG = Argument(
    "--max-error-share",
    "load nothing if more than this share is corrupt, such as 0.2",
    type=float,
)
_LOAD_ARGS = (PATHS_ARG, STORE_ARG, _TABLE_ARG, _SCHEMA_ARG, _ERROR_LIMIT_ARG)


def _load_into_store(spark: SparkSession, args: Namespace, load: ReadResult) -> None:
    load_with_audit(Store(spark, args.store), {args.table: load}, args.max_error_share)


@command(*_LOAD_ARGS, _OPTION_ARG)
def load_json(spark: SparkSession, args: Namespace) -> None:
    """Append JSON lines to a table, quarantining corrupt records in audit_log."""
    _load_into_store(
        spark,
        args,
        read_json(
            FolderSource(spark, *args.paths),
            schema_from_args(args),
            **dict(args.option),
        ),
    )


@command(
    *_LOAD_ARGS,
    Argument("--row-tag", "the element that is one row", required=True),
    _OPTION_ARG,
)
def load_xml(spark: SparkSession, args: Namespace) -> None:
    """Append XML elements to a table, quarantining corrupt records in audit_log."""
    source = FolderSource(spark, *args.paths)
    _load_into_store(
        spark,
        args,
        read_xml(
            source, schema_from_args(args), row_tag=args.row_tag, **dict(args.option)
        ),
    )


@command(
    *_LOAD_ARGS,
    Argument(
        "--headers",
        "how columns are bound",
        choices=["none", "same", "mixed", "typed"],
        default="none",
    ),
    Argument(
        "--infer-types",
        "without a schema, find types instead of using text",
        action="store_true",
    ),
    Argument("--sep", "the field separator", default=","),
    Argument("--quote", "the quote character", default='"'),
    Argument("--null", "the text that stands for null", default=""),
)
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Append CSV lines to a table, quarantining corrupt records in audit_log.

    --headers none    maps columns by position and treats every line as data
    --headers same    maps columns by position and rejects files with a different header
    --headers mixed   maps columns by name and fills missing columns with null
    --headers typed   maps columns by name and rejects files missing a --schema column
    """
    source = FolderSource(spark, *args.paths)
    schema = schema_from_args(args)
    dialect = CsvDialect(args.sep, args.quote, args.null)
    if args.headers == "typed":
        if schema is None:
            raise UsageError("--headers typed needs a --schema")
        read_result = read_typed_csv(source, schema, dialect=dialect)
    elif args.headers == "mixed":
        read_result = read_mixed_csv(
            source, schema, infer_types=args.infer_types, dialect=dialect
        )
    else:
        read_result = read_csv(
            source,
            schema,
            header=args.headers == "same",
            infer_types=args.infer_types,
            dialect=dialect,
        )
    _load_into_store(spark, args, read_result)


@command(
    Argument("format", "the format of the files", choices=FORMATS),
    *_LOAD_ARGS,
    _OPTION_ARG,
)
def load_permissive(spark: SparkSession, args: Namespace) -> None:
    """Load files with Spark's permissive reader, which supports options such as multiLine, encoding and escape."""
    read_result = read_permissive(
        spark,
        args.format,
        *args.paths,
        schema=schema_from_args(args),
        **dict(args.option),
    )
    _load_into_store(spark, args, read_result)


@command(
    Argument("quarantine", "the STORE whose audit_log holds the records"),
    STORE_ARG,
    _TABLE_ARG,
    _REQUIRED_SCHEMA_ARG,
    _ERROR_LIMIT_ARG,
    Argument(
        "--row-tag", "the element that is one row, if the records are XML and not JSON"
    ),
)
def repair(spark: SparkSession, args: Namespace) -> None:
    """Repair syntax errors in quarantined JSON or XML records and load them into another store."""
    corrupt_records = Store(spark, args.quarantine).read(AUDIT_LOG).select("value")
    schema = schema_from_args(args)
    _load_into_store(
        spark,
        args,
        (
            repair_xml(corrupt_records, schema, args.row_tag)
            if args.row_tag
            else repair_json(corrupt_records, schema)
        ),
    )


@command(PATHS_ARG, STORE_ARG, _REQUIRED_SCHEMA_ARG, *SCHEDULE_ARGS)
def watch(spark: SparkSession, args: Namespace) -> None:
    """Load each new JSON-lines file in a landing folder once, into loaded_records and rejected_records."""
    source = FolderSource(spark, *args.paths)
    store = Store(spark, args.store)
    load_new_json_files(
        source, schema_from_args(args), store, schedule_from_args(args)
    ).awaitTermination()


@command(PATHS_ARG, STORE_ARG)
def merge_books(spark: SparkSession, args: Namespace) -> None:
    """Upsert XML files into the catalog table, keeping the latest version of each book."""
    file_upserts.merge_books(Store(spark, args.store), FolderSource(spark, *args.paths))


@command(Argument("landing", "the Parquet table of delivered files"), STORE_ARG)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files, deduplicated by content, into one table per feed and rejected_records."""
    landing_zone.ingest_files(
        read_parquet(spark, args.landing, LANDED_FILE), Store(spark, args.store)
    )
