"""Strict parsing of JSON string columns.

``from_json`` on its own ignores trailing content after the first value, accepts single quotes and ``NaN``,
and coerces values of any type into string fields. Two preprocessing steps make it strict:

* The input is wrapped in an array and followed by an end sentinel. Both have random names, so the input
  cannot spoof them. The input is exactly one value only if the sentinel is parsed as the second element.
* Every string, including object keys, is prefixed with a tag after its opening quote. The tag
  distinguishes ``"5"`` from ``5`` after parsing.
"""

import json
import re
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from sparksieve.functions.columns import (
    quoted,
    evaluate_once,
    with_columns_evaluated_once,
)
from sparksieve.functions.conversion import all_fields_valid, all_of, try_cast_field

_STRING_TAG = "s"
_END_SENTINEL = f"_end_{secrets.token_hex(8)}"
_ITEMS_FIELD = f"items_{secrets.token_hex(8)}"
_LEXEME = r'(?s)"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:]++'
_AFTER_OPENING_QUOTE = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_PLAIN_STRING = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_INTEGER = r"(-?+(?:0|[1-9]\d*+))"
_STANDARD_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, _AFTER_OPENING_QUOTE, f'"{_STRING_TAG}$1')


def _parse_wrapped(
    text: Column, data_type: DataType, options: Mapping[str, str]
) -> Column:
    if isinstance(data_type, StructType):
        data_type = StructType([*data_type, StructField(_END_SENTINEL, StringType())])
    return F.from_json(
        F.concat(
            F.lit(f'{{"{_ITEMS_FIELD}":['),
            text,
            F.lit(f'\n,{{"{_END_SENTINEL}":"."}}]}}'),
        ),
        StructType()
        .add(_ITEMS_FIELD, ArrayType(data_type))
        .add("failed", StringType()),
        {
            **_STANDARD_SYNTAX,
            **options,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "failed",
        },
    )


def _extract_single_item(wrapped: Column) -> Column:
    items = wrapped[_ITEMS_FIELD]
    return F.when(
        wrapped["failed"].isNull() & F.get(items, 1)[_END_SENTINEL].isNotNull(),
        F.get(items, 0),
    )


def _needs_validation(field: StructField) -> bool:
    return (
        isinstance(field.dataType, StringType | IntegralType)
        or "pattern" in field.metadata
    )


def _extract_tokens_fast_path(text: Column, fields: list[StructField]) -> Column:
    """Extract tokens by regex if the object has exactly these fields, in order and without escapes; else null."""
    member_patterns, tags = [], []
    for field in fields:
        is_integral = isinstance(field.dataType, IntegralType)
        member_patterns.append(
            f"{re.escape(json.dumps(field.name))}: ?+{_PLAIN_INTEGER if is_integral else _PLAIN_STRING}"
        )
        tags.append("" if is_integral else _STRING_TAG)
    replacement = "\n".join(f"{tag}${group}" for group, tag in enumerate(tags, 1))
    lines = F.regexp_replace(
        text, rf"(?s)\A(?: *+\{{{', ?+'.join(member_patterns)}\}}\z|.*+)", replacement
    )
    return F.split(F.nullif(lines, F.lit("\n".join(tags))), "\n")


def _extract_tokens(text: Column, fields: list[StructField]) -> Column:
    """Return each field's value as text, with strings tagged, or null if ``text`` is not a single JSON object."""
    schema = StructType(
        [StructField(_STRING_TAG + field.name, StringType()) for field in fields]
    )

    def to_token_array(wrapped: Column) -> Column:
        item = _extract_single_item(wrapped)
        return F.when(item.isNotNull(), F.array(*[item[name] for name in schema.names]))

    fallback_tokens = evaluate_once(
        _parse_wrapped(_tag_strings(text), schema, {}), to_token_array
    )
    return F.coalesce(_extract_tokens_fast_path(text, fields), fallback_tokens)


def _convert_token(token: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return token.try_cast(field.dataType)
    return F.when(
        token.startswith(_STRING_TAG), try_cast_field(F.substr(token, F.lit(2)), field)
    )


def parse_json_lenient(
    df: DataFrame,
    column: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``column`` into ``_record``, which is null unless the input is exactly one JSON object.

    Uses Spark's default type coercion, so a string field accepts any value as text.
    Inferred schemas need this, because a string field may represent mixed types.
    """
    df = with_columns_evaluated_once(
        df, _record=_parse_wrapped(F.col(column), schema, options or {})
    )
    item = _extract_single_item(F.col("_record"))
    return df.withColumn(
        "_record",
        (
            item.dropFields(_END_SENTINEL)
            if schema
            else F.when(item.isNotNull(), F.struct())
        ),
    )


def _quote_values(text: Column) -> Column:
    """Quote each top-level non-string, non-null value of a well-formed JSON object, preserving its raw text."""

    def append_lexeme(acc: Column, lexeme: Column) -> Column:
        depth = acc["depth"]
        is_opening = lexeme.isin("[", "{")
        is_closing = lexeme.isin("]", "}")
        escaped = F.regexp_extract(F.to_json(F.array(lexeme)), r'(?s)\A\["(.*)"\]\z', 1)
        fragment = (
            F.when(is_opening & (depth == 1), F.concat(F.lit('"'), lexeme))
            .when(is_closing & (depth == 2), F.concat(lexeme, F.lit('"')))
            .when(depth > 1, escaped)
            .otherwise(
                F.regexp_replace(lexeme, r"\A\s*+(?!null)([\w.+-]++)\s*+\z", '"$1"')
            )
        )
        depth = depth + is_opening.cast("int") - is_closing.cast("int")
        return F.struct(
            depth.alias("depth"), F.concat(acc["text"], fragment).alias("text")
        )

    lexemes = F.regexp_extract_all(text, F.lit(_LEXEME), 0)
    return F.aggregate(
        lexemes, F.expr("struct(0 AS depth, '' AS text)"), append_lexeme
    )["text"]


def preserve_raw_values(parsed_df: DataFrame, column: str) -> DataFrame:
    """Restore the raw text from ``column`` for values coerced to strings in ``_record``; Spark turns 1.50 into 1.5."""
    string_schema = StructType(
        [
            field
            for field in parsed_df.schema["_record"].dataType
            if field.dataType == StringType()
        ]
    )
    if not string_schema:
        return parsed_df
    record = F.col("_record")
    raw_values = F.when(
        record.isNotNull(), F.from_json(_quote_values(F.col(column)), string_schema)
    )
    for name in string_schema.names:
        record = record.withField(
            quoted(name), F.coalesce(F.col("_written")[name], F.col("_record")[name])
        )
    return (
        with_columns_evaluated_once(parsed_df, _written=raw_values)
        .withColumn("_record", record)
        .drop("_written")
    )


def parse_json(
    df: DataFrame,
    column: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``column`` as a single standard JSON object and validate it against ``schema``.

    Adds ``_well_formed``; ``_record``, in which missing and mistyped fields are null; and ``_valid``,
    which also requires that no field is mistyped and no required field is null or missing. Keys are
    case-sensitive, extra keys are ignored, and the last value is used for duplicate keys.
    """
    strict_fields = [field for field in schema if _needs_validation(field)]
    lenient_fields = [field for field in schema if not _needs_validation(field)]
    df = with_columns_evaluated_once(
        df, _tokens=_extract_tokens(F.col(column), strict_fields)
    )

    tokens = [F.col("_tokens")[index] for index in range(len(strict_fields))]
    values = {
        field.name: _convert_token(token, field)
        for field, token in zip(strict_fields, tokens)
    }
    conditions = [
        F.col("_tokens").isNotNull(),
        all_fields_valid(strict_fields, tokens, F.col("_record")),
    ]
    if lenient_fields:
        df = parse_json_lenient(
            df, column, StructType(lenient_fields), options
        ).withColumnRenamed("_record", "_rest")
        values |= {field.name: F.col("_rest")[field.name] for field in lenient_fields}
        conditions += [F.col("_rest").isNotNull()]
        conditions += [
            values[field.name].isNotNull()
            for field in lenient_fields
            if not field.nullable
        ]

    df = with_columns_evaluated_once(
        df, _record=F.struct(*[values[name].alias(name) for name in schema.names])
    )
    validation_flags = {
        "_well_formed": F.col("_tokens").isNotNull(),
        "_valid": all_of(conditions),
    }
    return df.withColumns(validation_flags).drop("_tokens", "_rest")


def explode_json_members(df: DataFrame, column: str) -> DataFrame:
    """Return one row of ``name`` and ``kind`` per top-level key of each well-formed object in ``column``.

    ``kind`` is string, struct, array, boolean, bigint or double, or null for a JSON null. The last
    value is used for duplicate keys.
    """
    wrapped = _parse_wrapped(
        _tag_strings(F.col(column)), MapType(StringType(), StringType()), {}
    )
    objects = with_columns_evaluated_once(df, _enclosed=wrapped).select(
        _extract_single_item(F.col("_enclosed")).alias("members")
    )
    keys = F.map_keys("members")
    reversed_keys = F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), F.reverse(keys)
    )
    members = objects.withColumn("backwards", reversed_keys).select(
        "backwards", F.posexplode("members")
    )
    last_position = F.size("backwards") - F.array_position("backwards", F.col("key"))

    token = F.col("value")
    inferred_type = (
        F.when(token.startswith(_STRING_TAG), "string")
        .when(token.startswith("{"), "struct")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(
            F.when(~token.contains("."), token).try_cast("long").isNotNull(), "bigint"
        )
        .when(token.isNotNull(), "double")
    )
    return members.filter(
        F.col("backwards").isNull() | (F.col("pos") == last_position)
    ).select(F.substr("key", F.lit(2)).alias("name"), inferred_type.alias("kind"))
