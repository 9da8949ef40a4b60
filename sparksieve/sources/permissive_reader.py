"""Quarantine support for Spark's built-in file readers, for input that needs their full set of options.

The strict readers require UTF-8 with one record per line. Spark's also support ``multiLine`` documents, other
encodings, escape and comment characters, date formats and so on. The trade-off is that Spark's rules decide
what is corrupt, and they accept a stray quote or trailing text after a JSON object.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.columns import quoted
from sparksieve.schemas import STRING, nullable_struct
from sparksieve.sources.files import ORIGIN_COLUMNS
from sparksieve.sources.options import normalize_options
from sparksieve.sources.quarantine import ReadResult

# With Spark's defaults, reordered CSV columns are silently mapped by position, and the rest of
# an XML file is dropped after its first malformed element.
_SAFE_DEFAULTS = {
    "json": {},
    "csv": {"enforceSchema": "false"},
    "xml": {"useLegacyXMLParser": "true"},
}
_QUARANTINE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_text"}
FORMATS = tuple(_SAFE_DEFAULTS)


def read_permissive(
    spark: SparkSession,
    text_format: str,
    *paths: str,
    schema: StructType | None = None,
    **options: object,
) -> ReadResult:
    """Read ``json``, ``csv`` or ``xml`` files with any Spark reader ``options`` except ``mode``.

    The schema is inferred unless provided. The load fails if a CSV header does not match it;
    use ``read_mixed_csv`` for such files.
    """
    if text_format not in FORMATS:
        raise ValueError(f"the format must be one of {', '.join(FORMATS)}")
    file_paths = [str(path) for path in paths]
    reader = spark.read.format(text_format).options(
        **_SAFE_DEFAULTS[text_format] | normalize_options(options) | _QUARANTINE_OPTIONS
    )
    if schema is None:
        schema = reader.load(file_paths).drop("_text").schema
    # Spark disallows reading only the corrupt record column, which is the only column if no record was valid.
    fields = schema or nullable_struct(_none=STRING)
    source_df = reader.schema(
        StructType([*fields, *nullable_struct(_text=STRING)])
    ).load(file_paths)

    # Spark validates only the fields a query uses. The generator prevents column pruning, so all are validated.
    parsed_df = source_df.select(
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_modification_time").alias("_landed_at"),
        F.inline(F.array(F.struct(*map(quoted, source_df.columns)))),
    )
    result_columns = {
        "_record": F.struct(*map(quoted, schema.names)),
        "_valid": F.col("_text").isNull(),
    }
    return ReadResult.of(
        parsed_df.withColumns(result_columns).select(
            *ORIGIN_COLUMNS, "_text", *result_columns
        )
    )
