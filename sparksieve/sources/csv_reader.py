"""CSV readers that quarantine lines with the wrong field count, malformed quoting or invalid values.

Each line is validated independently and in full, so an unclosed quote never affects later lines,
and validity does not depend on column pruning. The three file readers differ in how they map
fields to columns: by position, by exact name, or by name across different layouts.

Fields are kept in arrays, one per type, until a single projection names them. This keeps the query plan
nearly constant in size as the column count grows, so thousands of columns load in seconds.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StructField, StructType

from sparksieve.functions.columns import (
    constant_array,
    quoted,
    evaluate_once,
    with_columns_evaluated_once,
)
from sparksieve.functions.conversion import all_of, try_cast_field
from sparksieve.functions.csv_text import CsvDialect
from sparksieve.operators.relational import count_by
from sparksieve.schemas import INT, LONG, STRING, TIMESTAMP
from sparksieve.sources.files import FileSource
from sparksieve.sources.quarantine import ReadResult

BAD_HEADER = "bad_header"
BAD_LINE = "bad_line"
BAD_VALUE = "bad_value"
# Limit on columns inferred from headers. Beyond it, the least frequent fields go into a single map column.
MAX_COLUMNS = 4096
EXTRA_FIELDS_COLUMN = "_other_fields"

_DEFAULT_DIALECT = CsvDialect()
_INFERABLE_TYPES = (INT, LONG, DoubleType(), BooleanType(), DateType(), TIMESTAMP)


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, STRING) for name in names])


def _most_common_value(df: DataFrame, column: Column) -> object | None:
    counts = df.groupBy(column.alias("value")).count().dropna()
    top_row = counts.orderBy(F.desc("count"), "value").first()
    return top_row["value"] if top_row else None


def _header_layout(names: Column, schema: StructType) -> Column:
    """Return the header's field count and the first index of each schema column (-1 if missing)."""
    expected_names = constant_array(schema.names, "string")
    positions = F.transform(
        expected_names, lambda name: F.array_position(names, name).cast("int") - 1
    )
    return F.struct(F.array_size(names).alias("width"), positions.alias("places"))


def _select_fields(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Add ``_texts`` with the fields at the positions in ``_header``, or null if the field count does not match."""
    lines = with_columns_evaluated_once(lines, _fields=dialect.split(F.col("_text")))
    selected_fields = F.transform(
        "_header.places", lambda pos: dialect.value(F.get("_fields", pos))
    )
    width_matches = F.array_size("_fields") == F.col("_header.width")
    return with_columns_evaluated_once(
        lines, _texts=F.when(width_matches, selected_fields)
    )


def _cast_field_group(
    field: StructField, positions: Column, cast_values: Column
) -> tuple[Column, Column]:
    """Return the ``_texts`` at ``positions`` cast to the type of ``field``, and a check that all are valid.

    ``cast_values`` must reference the column in which the caller stores the cast array.
    """
    raw_values = F.col("_texts")

    def is_invalid(pos: Column, index: Column) -> Column:
        return cast_values[index].isNull() & (
            raw_values[pos].isNotNull() | F.lit(not field.nullable)
        )

    return (
        F.transform(positions, lambda pos: try_cast_field(raw_values[pos], field)),
        F.size(F.filter(positions, is_invalid)) == 0,
    )


def _cast_fields(fields_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed ``_record`` and a ``_valid`` flag, true if the line was parsed and its fields match ``schema``."""
    field_groups = defaultdict(list)
    for pos, field in enumerate(schema):
        field_groups[
            field.dataType, field.nullable, field.metadata.get("pattern")
        ].append(pos)
    # Nullable strings without a pattern need no casting or validation.
    field_groups.pop((STRING, True, None), None)

    field_exprs = [f"_texts[{pos}]" for pos in range(len(schema))]
    arrays = {}
    checks = [F.col("_texts").isNotNull()]
    for positions in field_groups.values():
        name = f"_values_{len(arrays)}"
        arrays[name], is_valid = _cast_field_group(
            schema[positions[0]], constant_array(positions, "int"), F.col(name)
        )
        checks.append(is_valid)
        for index, pos in enumerate(positions):
            field_exprs[pos] = f"{name}[{index}]"
    record = F.expr(
        f"struct({', '.join(f'{expr} AS {quoted(name)}' for expr, name in zip(field_exprs, schema.names))})"
    )
    cast_df = with_columns_evaluated_once(fields_df, **arrays) if arrays else fields_df
    return with_columns_evaluated_once(
        cast_df, _record=record, _valid=all_of(checks)
    ).drop(*arrays)


def _infer_types(fields_df: DataFrame, schema: StructType) -> StructType:
    """Infer the narrowest type for each column that all its non-null values can be cast to."""
    values = fields_df.select(F.posexplode("_texts")).dropna()
    cast_checks = [
        F.bool_and(try_cast_field(F.col("col"), StructField("", data_type)).isNotNull())
        for data_type in _INFERABLE_TYPES
    ]
    type_indices = dict(
        values.groupBy("pos")
        .agg(F.array_position(F.array(*cast_checks), True))
        .collect()
    )
    candidate_types = (STRING, *_INFERABLE_TYPES)
    return StructType(
        [
            StructField(name, candidate_types[type_indices.get(pos, 0)])
            for pos, name in enumerate(schema.names)
        ]
    )


def _select_fields_by_position(
    lines: DataFrame, width: int, dialect: CsvDialect
) -> DataFrame:
    """Apply ``_select_fields`` by position to the lines whose ``_header`` is true."""
    positions = constant_array(range(width), "int")
    layout = F.when(
        F.col("_header"),
        F.struct(F.lit(width).alias("width"), positions.alias("places")),
    )
    return _select_fields(lines.withColumn("_header", layout), dialect)


def _build_read_result(
    fields_df: DataFrame, schema: StructType, infer_types: bool
) -> ReadResult:
    if infer_types:
        schema = _infer_types(fields_df, schema)
    return ReadResult.of(
        _cast_fields(fields_df, schema).drop("_header", "_fields", "_texts")
    )


def read_csv(
    source: FileSource,
    schema: StructType | None = None,
    *,
    header: bool = False,
    check_header: bool = True,
    width: int | None = None,
    infer_types: bool = False,
    dialect: CsvDialect = _DEFAULT_DIALECT,
) -> ReadResult:
    """Read CSV files that share one layout, mapping fields to columns by position.

    If ``header`` is true, each file's header must exactly match the columns of ``schema``, or all its lines
    are marked corrupt. The schema defaults to the header that covers the most data lines. Set
    ``check_header`` to false to skip headers without validating them.

    If ``header`` is false, every line is data and the schema defaults to ``width`` columns named ``_c0``,
    ``_c1`` and so on. ``width`` defaults to the most common field count.

    Undeclared columns are strings unless ``infer_types`` is set.
    """
    if header:
        if schema is None:
            names = _most_common_value(
                source.lines_under_header(dialect.names), F.col("_header")
            )
            schema = _string_schema(names or [])
        expected = constant_array(schema.names, "string")
        lines = source.lines_under_header(
            lambda line: (dialect.names(line) == expected) | F.lit(not check_header)
        )
    else:
        lines = source.lines().withColumn("_header", F.lit(True))
        if schema is None:
            width = (
                width
                or _most_common_value(
                    lines, F.array_size(dialect.split(F.col("_text")))
                )
                or 0
            )
            schema = _string_schema([f"_c{index}" for index in range(width)])
    return _build_read_result(
        _select_fields_by_position(lines, len(schema), dialect), schema, infer_types
    )


def read_csv_column(
    df: DataFrame,
    column: str,
    schema: StructType,
    *,
    dialect: CsvDialect = _DEFAULT_DIALECT,
) -> ReadResult:
    """Parse a column of CSV strings using ``schema``, keeping the other columns as source metadata."""
    lines = df.withColumnRenamed(column, "_text").withColumn("_header", F.lit(True))
    return _build_read_result(
        _select_fields_by_position(lines, len(schema), dialect),
        schema,
        infer_types=False,
    )


def _extra_fields_map(dialect: CsvDialect) -> Column:
    """Build a name-to-value map of the fields at the positions in ``_header.others``."""
    return F.transform_values(
        "_header.others", lambda _, pos: dialect.value(F.get("_fields", pos))
    )


def read_mixed_csv(
    source: FileSource,
    schema: StructType | None = None,
    *,
    expected: Sequence[str] = (),
    max_columns: int = MAX_COLUMNS,
    keep_others: bool = False,
    infer_types: bool = False,
    dialect: CsvDialect = _DEFAULT_DIALECT,
) -> ReadResult:
    """Read CSV files with different headers in a single scan, regardless of the number of layouts.

    Columns are matched by name, ignoring case and order. Duplicate names resolve to the first occurrence,
    and columns missing from a file are null. With ``keep_others``, fields that are not in ``schema`` are kept
    in the ``EXTRA_FIELDS_COLUMN`` map.

    The schema defaults to the union of all lowercased header names. Headerless files can add arbitrarily many
    names, so only ``max_columns`` become columns, prioritizing ``expected`` names and then the most frequent.
    The remaining fields are kept in the map.
    """

    def parse_lowercase_names(line: Column) -> Column:
        return F.transform(dialect.names(line), lambda name: F.lower(name))

    if schema is None:
        name_counts = count_by(
            source.headers().select(
                F.explode(parse_lowercase_names(F.col("_text"))).alias("name")
            ),
            "name",
        )
        ranked = name_counts.orderBy(
            ~F.col("name").isin(list(expected)), F.desc("count"), "name"
        ).take(max_columns + 1)
        schema = _string_schema(
            sorted({name for name, _ in ranked[:max_columns]} - {EXTRA_FIELDS_COLUMN})
        )
        keep_others |= len(schema) < len(ranked)
    lowercase_schema = _string_schema([name.lower() for name in schema.names])

    def build_layout(names: Column) -> Column:
        extra_names = F.array_except(
            names, constant_array(lowercase_schema.names, "string")
        )
        positions = F.transform(
            extra_names, lambda name: F.array_position(names, name).cast("int") - 1
        )
        layout = _header_layout(names, lowercase_schema)
        return (
            layout.withField("others", F.map_from_arrays(extra_names, positions))
            if keep_others
            else layout
        )

    fields_df = _select_fields(
        source.lines_under_header(
            lambda line: evaluate_once(parse_lowercase_names(line), build_layout)
        ),
        dialect,
    )
    parsed = _cast_fields(
        fields_df, _infer_types(fields_df, schema) if infer_types else schema
    )
    if keep_others:
        parsed = parsed.withColumn(
            "_record",
            F.col("_record").withField(EXTRA_FIELDS_COLUMN, _extra_fields_map(dialect)),
        )
    return ReadResult.of(parsed.drop("_header", "_fields", "_texts"))


def _get_header_error(names: Column, schema: StructType) -> Column:
    """Return the header's validation error, or null if it contains each ``schema`` column exactly once."""

    def format_error(prefix: str, columns: Column) -> Column:
        return F.when(
            F.size(columns) > 0, F.concat(F.lit(prefix), F.array_join(columns, ", "))
        )

    expected_names = constant_array(schema.names, "string")
    duplicates = F.filter(
        expected_names,
        lambda name: F.size(F.array_remove(names, name)) < F.size(names) - 1,
    )
    duplicates = F.when(F.size(F.array_distinct(names)) < F.size(names), duplicates)
    return F.coalesce(
        F.when(names.isNull(), "malformed header"),
        format_error("missing columns: ", F.array_except(expected_names, names)),
        format_error("repeated columns: ", duplicates),
    )


def read_typed_csv(
    source: FileSource, schema: StructType, *, dialect: CsvDialect = _DEFAULT_DIALECT
) -> ReadResult:
    """Read CSV files with headers using ``schema``, matching columns by exact name in any order.

    Extra columns are ignored. A rejected line gets the first error that applies:

    - ``bad_header``, followed by a colon and the missing or duplicate columns.
    - ``bad_line`` if it has the wrong field count or malformed quoting.
    - ``bad_value`` if a required field is empty or a field cannot be cast to its type.
    """

    def build_layout(names: Column) -> Column:
        return _header_layout(names, schema).withField(
            "problem", _get_header_error(names, schema)
        )

    lines = source.lines_under_header(
        lambda line: evaluate_once(dialect.names(line), build_layout)
    )
    header_error = F.col("_header.problem")
    error = (
        F.when(
            header_error.isNotNull(), F.concat(F.lit(f"{BAD_HEADER}: "), header_error)
        )
        .when(F.col("_texts").isNull(), BAD_LINE)
        .when(~F.col("_valid"), BAD_VALUE)
    )
    parsed = _cast_fields(_select_fields(lines, dialect), schema).withColumn(
        "_error_message", error
    )
    return ReadResult.of(
        parsed.drop("_header", "_fields", "_texts"), error=F.col("_error_message")
    )
