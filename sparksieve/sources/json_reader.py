"""JSON Lines reader that quarantines malformed records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksieve.functions.json_text import (
    parse_json,
    parse_json_lenient,
    preserve_raw_values,
)
from sparksieve.sources.files import FileSource
from sparksieve.sources.inference import infer_schema, disambiguate_field_names
from sparksieve.sources.options import normalize_record_options
from sparksieve.sources.quarantine import ReadResult


def _parse_with_inferred_schema(
    df: DataFrame, column: str, options: Mapping[str, str]
) -> DataFrame:
    """Apply ``parse_json_lenient`` with a schema inferred from the well-formed objects."""
    well_formed_df = parse_json_lenient(df, column, StructType(), options).filter(
        F.col("_record").isNotNull()
    )
    schema = infer_schema(well_formed_df.select(column), "json", options)
    parsed_df = parse_json_lenient(df, column, schema, options)
    return parsed_df.withColumn(
        "_record", F.col("_record").cast(disambiguate_field_names(schema))
    )


def read_json(
    source: FileSource, schema: StructType | None = None, **options: object
) -> ReadResult:
    """Read files with one JSON object per line. See ``read_json_column`` for the validation rules."""
    return read_json_column(source.lines(), "_text", schema, **options)


def read_json_column(
    df: DataFrame, column: str, schema: StructType | None = None, **options: object
) -> ReadResult:
    """Parse a column of JSON strings into records, keeping the other columns as source metadata.

    A string is corrupt unless it is exactly one well-formed object. With a ``schema``, it is also
    corrupt if a field does not match its declared type. Without one, the schema is inferred from
    the well-formed strings only, which requires an extra pass over them.

    ``options`` are Spark JSON reader options, except that ``mode`` is always permissive. An option that
    relaxes the syntax, such as ``allowSingleQuotes``, also lets string fields accept values of any type.
    """
    options = normalize_record_options(options)
    enabled_options = [
        name.lower() for name, value in options.items() if value.lower() == "true"
    ]
    primitives_as_string = "primitivesasstring" in enabled_options
    is_lenient = primitives_as_string or any(
        name.startswith("allow") for name in enabled_options
    )
    if schema is not None and not is_lenient:
        return ReadResult.of(
            parse_json(df, column, schema, options).drop("_well_formed"), column
        )
    parsed_df = (
        parse_json_lenient(df, column, schema, options)
        if schema
        else _parse_with_inferred_schema(df, column, options)
    )
    if primitives_as_string:
        parsed_df = preserve_raw_values(parsed_df, column)
    return ReadResult.of(
        parsed_df.withColumn("_valid", F.col("_record").isNotNull()), column
    )


def expand_json_column(
    df: DataFrame, column: str, schema: StructType | None = None
) -> DataFrame:
    """Replace a column of JSON strings with its parsed fields and a ``status`` of good, blank or corrupt.

    No rows are quarantined: a field is null if it is missing or does not match its declared type, and all
    fields are null if the string is not a single object. The schema is inferred unless provided.
    """
    if schema is None:
        parsed_df = _parse_with_inferred_schema(df, column, {})
        is_object = F.col("_record").isNotNull()
    else:
        parsed_df = parse_json(df, column, schema)
        is_object = F.col("_well_formed")
    status = (
        F.when(is_object, "good")
        .when(F.col(column).rlike(r"[^ \t\r\n]"), "corrupt")
        .otherwise("blank")
    )
    return parsed_df.select(
        *df.drop(column).columns, status.alias("status"), "_record.*"
    )
