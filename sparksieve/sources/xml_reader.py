"""XML reader that quarantines malformed elements."""

from pyspark.sql.types import StructType

from sparksieve.functions.xml_text import parse_xml, parse_xml_lenient
from sparksieve.schemas import STRING, nullable_struct
from sparksieve.sources.files import FileSource
from sparksieve.sources.inference import infer_schema
from sparksieve.sources.options import normalize_record_options
from sparksieve.sources.quarantine import ReadResult


def read_xml(
    source: FileSource,
    schema: StructType | None = None,
    *,
    row_tag: str,
    **options: object
) -> ReadResult:
    """Read one record per ``row_tag`` element; attributes become fields prefixed with ``_``.

    Each element is parsed independently, whereas Spark's file reader drops the rest of a file after
    its first malformed element. An element is corrupt if it is not well-formed or a value does not
    match ``schema``. Without a schema, one is inferred from the well-formed elements only, which
    requires an extra pass over them. ``options`` are Spark XML reader options, except for ``mode``.
    Field names in a declared schema are matched exactly, regardless of ``spark.sql.caseSensitive``.
    """
    options = normalize_record_options(options)
    elements_df = source.elements(row_tag)
    if schema is not None:
        return ReadResult.of(parse_xml(elements_df, "_text", row_tag, schema, options))
    well_formed_df = parse_xml_lenient(
        elements_df, "_text", row_tag, nullable_struct(any=STRING), options
    ).filter("_valid")
    schema = infer_schema(
        well_formed_df.select("_text"), "xml", {**options, "rowTag": row_tag}
    )
    return ReadResult.of(
        parse_xml_lenient(elements_df, "_text", row_tag, schema, options)
    )
