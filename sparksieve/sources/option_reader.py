"""Single entry point to the strict readers, taking a format name and Spark reader options."""

from pyspark.sql.types import StructType

from sparksieve.functions.csv_text import CsvDialect
from sparksieve.sources.csv_reader import read_csv
from sparksieve.sources.files import FileSource
from sparksieve.sources.json_reader import read_json
from sparksieve.sources.options import normalize_options
from sparksieve.sources.quarantine import ReadResult
from sparksieve.sources.xml_reader import read_xml

# Maps Spark CSV option names to CsvDialect fields.
_DIALECT_OPTION_FIELDS = {
    "sep": "sep",
    "delimiter": "sep",
    "quote": "quote",
    "nullvalue": "null_value",
    "emptyvalue": "empty_value",
}
_BOOLEAN_OPTION_DEFAULTS = {
    "header": False,
    "enforceschema": True,
    "inferschema": False,
}


def _read_csv(
    source: FileSource, schema: StructType | None, options: dict[str, str]
) -> ReadResult:
    if (
        unsupported := options.keys()
        - _DIALECT_OPTION_FIELDS.keys()
        - _BOOLEAN_OPTION_DEFAULTS.keys()
    ):
        raise ValueError(f"only read_permissive takes {', '.join(sorted(unsupported))}")
    flags = _BOOLEAN_OPTION_DEFAULTS | {
        name: value.lower() == "true" for name, value in options.items()
    }
    return read_csv(
        source,
        schema,
        header=flags["header"],
        check_header=not flags["enforceschema"],
        infer_types=flags["inferschema"],
        dialect=CsvDialect(
            **{
                _DIALECT_OPTION_FIELDS[name]: value
                for name, value in options.items()
                if name in _DIALECT_OPTION_FIELDS
            }
        ),
    )


def read_with_options(
    source: FileSource,
    text_format: str,
    schema: StructType | None = None,
    **options: object,
) -> ReadResult:
    """Read ``json``, ``xml`` or ``csv`` files using Spark reader ``options``, whose names are case-insensitive.

    Malformed records are always quarantined, regardless of ``mode`` and ``columnNameOfCorruptRecord``.
    Options that the strict readers do not support are rejected rather than ignored.
    """
    reader_options = {
        name.lower(): value for name, value in normalize_options(options).items()
    }
    if text_format == "json":
        return read_json(source, schema, **reader_options)
    if text_format == "xml":
        return read_xml(
            source,
            schema,
            row_tag=reader_options.pop("rowtag", "ROW"),
            **reader_options,
        )
    if text_format == "csv":
        return _read_csv(source, schema, reader_options)
    raise ValueError("the format must be one of json, csv, xml")
