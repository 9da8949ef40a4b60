"""Queries that load and audit the files in ``landing_files``.

Every reader accepts files from either that table or a folder. Read-only queries use the table directly,
while loads run the same job as live ingestion and return the contents of its output tables.

All readers accept LF, CRLF and CR line endings, skip blank lines and keep duplicate records.
"""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.json_text import explode_json_members
from sparksieve.jobs.account_report import build_report_from_exports
from sparksieve.jobs.file_upserts import (
    CATALOG,
    merge_books,
    merge_person_exports,
    init_persons,
)
from sparksieve.jobs.landing_zone import (
    FEEDS,
    MIXED_COLUMNS,
    MIXED_DIALECT,
    summarise_daily_ingestion,
    ingest_files,
)
from sparksieve.jobs.loads import AUDIT_LOG, load_files, load_with_audit, loaded_records
from sparksieve.jobs.person_history import (
    PERSON_HISTORY,
    build_person_history,
    count_logins_per_version,
)
from sparksieve.jobs.quarantine import REJECTED_RECORDS, rejected_records
from sparksieve.operators import deliveries
from sparksieve.operators.multiline import recover_multiline
from sparksieve.operators.ordering import split_by_time
from sparksieve.operators.repair import repair_json, repair_xml
from sparksieve.plans.workspace import Workspace
from sparksieve.schemas import (
    BOOK_ELEMENT,
    BOOK_LINE,
    LOGIN_EXPORT,
    NAME_LINE,
    PERSON_EXPORT,
    STRING,
    nullable_struct,
)
from sparksieve.session import SMALL_FILE_SETTINGS, temporary_settings
from sparksieve.sources.csv_reader import read_csv, read_mixed_csv, read_typed_csv
from sparksieve.sources.files import FileArchive, FileSource
from sparksieve.sources.json_reader import read_json
from sparksieve.sources.option_reader import read_with_options
from sparksieve.sources.permissive_reader import read_permissive
from sparksieve.sources.quarantine import ReadResult
from sparksieve.sources.restore import (
    archived_path,
    restore_files,
    open_restored_folder,
)
from sparksieve.sources.tables import load_table
from sparksieve.sources.xml_reader import read_xml
from sparksieve.storage.paths import escape_glob
from sparksieve.storage.scratch import create_scratch_folder, save
from sparksieve.streaming.files import load_new_json_files

# The first run of ``landing_zone_ingest`` only processes files that landed before this time.
FIRST_RUN_TIME = datetime(2025, 3, 17, tzinfo=timezone.utc)


def _load_archive(spark: SparkSession, tables_dir: str) -> FileArchive:
    return FileArchive(load_table(spark, tables_dir, "landing_files", spread=True))


def _load_archive_folder(
    spark: SparkSession, tables_dir: str, folder: str
) -> FileArchive:
    return _load_archive(spark, tables_dir).folder(folder)


_read_names = FEEDS["names_json"]
_read_book_elements = FEEDS["books_xml"]
_READERS = {
    folder: FEEDS[folder] for folder in ("names_json", "books_xml", "books_csv")
}


def _store_records_and_errors(
    spark: SparkSession, load: ReadResult, *fields: str
) -> DataFrame:
    """Store a read result, and return its errors and the given fields of its valid records. Missing fields are null."""
    store = Workspace(spark).store
    valid_df = store.read(load_files(store, load))
    field_exprs = [
        name if name in valid_df.columns else f"string(NULL) AS {name}"
        for name in fields
    ]
    errors_df = store.read(REJECTED_RECORDS).selectExpr(
        "file_path", "error_message", "value AS raw_text"
    )
    return valid_df.selectExpr(
        f"{valid_df.columns[0]} AS file_path", *field_exprs
    ).unionByName(errors_df, allowMissingColumns=True)


def _load_with_status(
    spark: SparkSession, files: FileSource, schema: StructType
) -> DataFrame:
    status_expr = "coalesce(substring_index(error_message, ':', 1), 'good') AS status"
    lines = _store_records_and_errors(
        spark, read_typed_csv(files, schema), *schema.names
    )
    return lines.selectExpr("file_path", status_expr, *schema.names)


def _records_as_json(load: ReadResult) -> DataFrame:
    """Serialise records as JSON so that the output columns don't depend on the inferred schema."""
    return load.judged.selectExpr(
        "_file_path AS file_path",
        "to_json(_record) AS record",
        "_corrupt_record AS raw_text",
    )


def json_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the JSON name files, quarantining invalid lines instead of failing.

    Valid lines yield ``id`` and ``name``, both optional. Lines that are not exactly one JSON object, or that
    have a type mismatch in either field, yield an error message and their raw text.
    """
    files = _load_archive_folder(spark, tables_dir, "names_json")
    return _store_records_and_errors(spark, _read_names(files), *NAME_LINE.names)


def xml_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the XML ``book`` elements, quarantining invalid ones without losing adjacent elements.

    Valid elements yield trimmed values, with empty values as null. Elements that are malformed or have a
    non-decimal price yield an error message and their raw text.
    """
    files = _load_archive_folder(spark, tables_dir, "books_xml")
    return _store_records_and_errors(
        spark, _read_book_elements(files), *BOOK_ELEMENT.names
    ).withColumnRenamed("_id", "book_id")


def csv_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV book files, quarantining lines with the wrong field count or invalid quoting.

    Fields are mapped by position, so all lines of a file with a mismatched header are also quarantined
    rather than loaded into the wrong columns.
    """
    files = _load_archive_folder(spark, tables_dir, "books_csv")
    return _store_records_and_errors(spark, FEEDS["books_csv"](files), *BOOK_LINE.names)


def csv_headerless_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV book files as three string columns, treating headers as data and quarantining malformed lines."""
    column_mapping = {"_c0": "c0", "_c1": "c1", "_c2": "c2"}
    files = _load_archive_folder(spark, tables_dir, "books_csv")
    return _store_records_and_errors(
        spark, read_csv(files, width=len(column_mapping)), *column_mapping
    ).withColumnsRenamed(column_mapping)


def csv_mixed_header_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load CSV files with reordered, missing or extra columns into one table, aligning columns by name.

    The stored table has the union of all header columns. The result contains ``MIXED_COLUMNS`` for valid
    lines, and the raw text of lines that don't match their own file's header.
    """
    files = _load_archive_folder(spark, tables_dir, "mixed_csv")
    return _store_records_and_errors(
        spark,
        read_mixed_csv(files, expected=MIXED_COLUMNS, dialect=MIXED_DIALECT),
        *MIXED_COLUMNS,
    )


def person_csv_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the person exports as typed records, mapping columns by name.

    Each line has a ``status``: good if valid, or bad_header, bad_line or bad_value if quarantined.
    """
    files = _load_archive_folder(spark, tables_dir, "persons_csv")
    return _load_with_status(spark, files, PERSON_EXPORT)


def login_csv_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the login exports as typed records, mapping columns by name and parsing timestamps as UTC.

    Each line has a ``status``: good if valid, or bad_header, bad_line or bad_value if quarantined.
    """
    files = _load_archive_folder(spark, tables_dir, "logins_csv")
    return _load_with_status(spark, files, LOGIN_EXPORT).withColumnRenamed(
        "timestamp", "login_time"
    )


def reader_options_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load three feeds with reader options that affect parsed values but cannot disable the quarantine.

    JSON scalars are read verbatim as strings, XML values are not trimmed, CSV headers are skipped without
    validation, and quoted empty CSV fields get a placeholder. The ``DROPMALFORMED`` mode is overridden.
    """
    xml_options = {"rowTag": "book", "ignoreSurroundingSpaces": False}
    feeds = [
        (
            "names_json",
            "json",
            nullable_struct(id=STRING, score=STRING),
            ("id", "score"),
            {"primitivesAsString": True},
        ),
        ("books_xml", "xml", BOOK_ELEMENT, ("_id", "description"), xml_options),
        (
            "books_csv",
            "csv",
            BOOK_LINE,
            ("id", "description"),
            {"header": True, "emptyValue": "(empty)"},
        ),
    ]
    results = []
    for folder, file_format, schema, output_columns, options in feeds:
        files = _load_archive_folder(spark, tables_dir, folder)
        read_result = read_with_options(
            files, file_format, schema, mode="DROPMALFORMED", **options
        )
        results.append(_store_records_and_errors(spark, read_result, *output_columns))
    return reduce(DataFrame.union, results).toDF(
        "file_path", "record_id", "value", "error_message", "raw_text"
    )


def csv_lenient_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV book files with Spark's built-in reader, trimming values and unescaping doubled quotes.

    The built-in reader tolerates unescaped quotes, so fewer lines are quarantined than in ``csv_quarantine_load``.
    It requires physical files, so they are restored from the archive first.
    """
    landing_dir = create_scratch_folder(spark, "landing")
    restore_files(_load_archive(spark, tables_dir), {"books_csv": landing_dir})
    trim_options = {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True}
    options = {
        "header": True,
        "enforceSchema": True,
        "escape": '"',
        "recursiveFileLookup": True,
        **trim_options,
    }
    with temporary_settings(spark, SMALL_FILE_SETTINGS):
        read_result = read_permissive(
            spark, "csv", escape_glob(landing_dir), schema=BOOK_LINE, **options
        )
        return _store_records_and_errors(
            spark, read_result, *BOOK_LINE.names
        ).withColumn("file_path", archived_path(F.col("file_path")))


def landing_zone_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all six feeds in three incremental runs, and summarise the stored tables by feed and day.

    The first run gets the files before ``FIRST_RUN_TIME``. The other two get all files, so the third is a no-op.
    """
    files = load_table(spark, tables_dir, "landing_files")
    store = Workspace(spark).store
    for available_files in (
        files.filter(F.col("landed_at") < FIRST_RUN_TIME),
        files,
        files,
    ):
        ingest_files(available_files, store)
    return summarise_daily_ingestion(store)


def person_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each account's version history from the exports, and count the logins per version."""
    store = Workspace(spark).store
    build_person_history(
        store,
        load_table(spark, tables_dir, "persons"),
        _load_archive_folder(spark, tables_dir, "persons_csv"),
    )
    output_columns = [
        "id",
        "version_no",
        "valid_from",
        "valid_to",
        "user_name",
        "email",
        "password_hash",
    ]
    return count_logins_per_version(
        store.read(PERSON_HISTORY).select(*output_columns),
        load_table(spark, tables_dir, "logins"),
    )


def json_inferred_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the JSON name files with an inferred schema, returning each record or, if corrupt, its raw text."""
    return _records_as_json(
        read_json(_load_archive_folder(spark, tables_dir, "names_json"))
    )


def xml_inferred_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the XML book files with an inferred schema, returning each record or, if corrupt, its raw text."""
    return _records_as_json(
        read_xml(_load_archive_folder(spark, tables_dir, "books_xml"), row_tag="book")
    )


def csv_inferred_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the CSV book files, taking column names from the header and inferring types from the data."""
    return _records_as_json(
        read_csv(
            _load_archive_folder(spark, tables_dir, "books_csv"),
            header=True,
            infer_types=True,
        )
    )


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the JSON name files into valid and corrupt records from one cached parse, then release the cache."""
    with _read_names(
        _load_archive_folder(spark, tables_dir, "names_json")
    ) as read_result:
        valid_df = read_result.success.selectExpr("'success' AS side", "*")
        errors_df = read_result.errors.selectExpr("'errors' AS side", "value")
        return save(valid_df.unionByName(errors_df, allowMissingColumns=True))


def export_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the rejected login export lines with their file path and error message, for reporting to the producer."""
    logins = read_typed_csv(
        _load_archive_folder(spark, tables_dir, "logins_csv"), LOGIN_EXPORT
    )
    return rejected_records(logins).select("file_path", "error_message", "value")


def error_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the JSON, XML and CSV feeds in one run, and return their errors from the shared audit table."""
    store = Workspace(spark).store
    load_with_audit(
        store,
        {
            folder: reader(_load_archive_folder(spark, tables_dir, folder))
            for folder, reader in _READERS.items()
        },
    )
    return store.read(AUDIT_LOG).select("application_name", "error_message", "value")


def multi_account_report_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report logins from addresses shared by multiple accounts, reading directly from the CSV exports.

    Only lines that match their schema are included. A person exported twice is listed twice per login.
    """
    archive = _load_archive(spark, tables_dir)
    return build_report_from_exports(
        archive.folder("persons_csv"),
        archive.folder("logins_csv"),
        Workspace(spark).store,
    )


def json_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the fields of the JSON name feed, which has schema drift, to help choose an explicit schema.

    For each top-level field in the well-formed lines, return the common type of its values and how often it
    is present and non-null.
    """
    lines = _load_archive_folder(spark, tables_dir, "names_json").lines()
    return deliveries.profile_json_fields(explode_json_members(lines, "_text"))


def _reconcile_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive = _load_archive(spark, tables_dir)
    read_results = {
        folder: reader(archive.folder(folder)) for folder, reader in _READERS.items()
    }
    read_results["mixed_csv"] = read_mixed_csv(
        archive.folder("mixed_csv"), BOOK_LINE, dialect=MIXED_DIALECT
    )
    return deliveries.reconcile_file_loads(archive.files, read_results)


def file_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count valid and corrupt records per name or book file, and classify it as empty, clean, partial or failed."""
    return _reconcile_archive(spark, tables_dir).drop("landed_at")


def daily_quarantine_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the corrupt record rate per feed and UTC day, and flag spikes."""
    return deliveries.daily_corruption_rates(_reconcile_archive(spark, tables_dir))


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each CSV folder's header layouts, when each was first seen, and how it differs from the usual layout."""
    files = load_table(spark, tables_dir, "landing_files")
    return deliveries.detect_header_drift(
        files.filter(F.col("folder").endswith("_csv"))
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect files that duplicate an earlier file in the same folder, so that their content is loaded only once."""
    return deliveries.detect_redeliveries(
        load_table(spark, tables_dir, "landing_files")
    )


def csv_multiline_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the CSV book records that were rejected only because a quoted field spans multiple lines.

    Each record includes its starting line and line count. Other corrupt lines remain quarantined.
    """
    recovery = recover_multiline(
        _load_archive_folder(spark, tables_dir, "books_csv"), BOOK_LINE
    )
    with Workspace(spark).store.commit() as commit:
        commit.append(
            REJECTED_RECORDS,
            recovery.errors.withColumnRenamed("_file_path", "file_path"),
        )
    return recovery.recovered.withColumnRenamed("_file_path", "file_path")


def corrupt_record_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair syntax errors in the quarantined JSON and XML records, and parse them again.

    Return the repairs applied to each record, plus its text and fields if it now parses. Values are never guessed.
    """
    archive = _load_archive(spark, tables_dir)
    names = repair_json(
        rejected_records(_read_names(archive.folder("names_json"))), NAME_LINE
    )
    books = repair_xml(
        rejected_records(_read_book_elements(archive.folder("books_xml"))),
        BOOK_ELEMENT,
        "book",
    )

    def build_repair_report(read_result: ReadResult, file_format: str) -> DataFrame:
        return read_result.judged.selectExpr(
            "file_path",
            f"'{file_format}' AS format",
            "value AS raw_text",
            "array_join(repairs, ',') AS repairs",
            "_error_message IS NULL AS is_repaired",
            "if(_error_message IS NULL, repaired_text, NULL) AS repaired_text",
            "to_json(_record) AS record",
        )

    return build_repair_report(names, "json").union(build_repair_report(books, "xml"))


def book_catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the XML book files into the catalogue in two batches, keeping the latest version of each book.

    ``versions`` counts a book's valid records. A newer corrupt record does not overwrite a valid one.
    """
    books = _load_archive_folder(spark, tables_dir, "books_xml")
    store = Workspace(spark).store
    for batch in split_by_time(books.files, "landed_at", 2):
        merge_books(store, FileArchive(batch))
    return store.read(CATALOG).selectExpr(
        "book_id",
        "title",
        "author",
        "genre",
        "price",
        "_file_path AS file_path",
        "versions",
    )


def person_export_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the CSV exports into a copy of ``persons``, and report each row as inserted, updated or unchanged."""
    store = Workspace(spark).store
    init_persons(store, load_table(spark, tables_dir, "persons"))
    return merge_person_exports(
        store, _load_archive_folder(spark, tables_dir, "persons_csv")
    )


def stream_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the JSON name files from a landing folder, and summarise the stored records per file.

    The files arrive in two batches, and the streaming query is stopped and resumed between them.
    """
    workspace = Workspace(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    store = workspace.store
    source = open_restored_folder(spark, landing_dir)
    names = FileArchive(load_table(spark, tables_dir, "landing_files")).folder(
        "names_json"
    )
    for batch in split_by_time(names.files, "landed_at", 2):
        restore_files(FileArchive(batch), {"names_json": landing_dir})
        with temporary_settings(spark, SMALL_FILE_SETTINGS):
            load_new_json_files(
                source, NAME_LINE, store, workspace.schedule()
            ).awaitTermination()

    valid_df = store.read(loaded_records(NAME_LINE)).selectExpr(
        "_file_path AS file_path", "true AS is_good", "id"
    )
    lines = valid_df.union(
        store.read(REJECTED_RECORDS).selectExpr("file_path", "false", "NULL")
    )
    return lines.groupBy("file_path").agg(
        F.count_if("is_good").alias("good_records"),
        F.count_if(~F.col("is_good")).alias("corrupt_records"),
        F.count_distinct("id").alias("distinct_ids"),
    )
