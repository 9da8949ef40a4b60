"""Splitting XML text into row elements and parsing each one independently."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from sparksieve.functions.columns import with_columns_evaluated_once
from sparksieve.functions.conversion import all_fields_valid, try_cast_field


def split_elements(text: Column, tag: str) -> Column:
    """Split XML text into records, each from a start tag through the next end tag or the end of the input.

    Uses a regex rather than a parser, so a malformed record cannot corrupt the records that follow.
    A self-closing tag such as ``<row a="1"/>`` is a separate record.
    """
    escaped_tag = re.escape(tag)
    self_closing_pattern = (
        r"""(?:\s++[^\s=<>/]++\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+'))*+\s*+/>"""
    )
    body_pattern = rf"[ \t\r\n>](?:[^<]++|<(?!/{escaped_tag}>))*+(?:</{escaped_tag}>)?"
    return F.regexp_extract_all(
        text, F.lit(rf"<{escaped_tag}(?:{self_closing_pattern}|{body_pattern})"), 0
    )


def _parse_wrapped(
    column: str, tag: str, schema: StructType, options: Mapping[str, str]
) -> Column:
    """Parse inside a parent element so ``from_xml`` reads all input instead of stopping after the first element."""
    return F.from_xml(
        F.concat(F.lit("<_parent>"), column, F.lit("</_parent>")),
        StructType().add(tag, ArrayType(schema)).add("_failed", StringType()),
        {**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_failed"},
    )


def parse_xml_lenient(
    df: DataFrame,
    column: str,
    tag: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``_record``, parsed with Spark's type coercion, and ``_valid``, true for a single well-formed element."""
    df = with_columns_evaluated_once(
        df, _enclosed=_parse_wrapped(column, tag, schema, options or {})
    )
    elements = F.col("_enclosed")[tag]
    is_valid = F.col("_enclosed._failed").isNull() & F.array_size(elements).eqNullSafe(
        1
    )
    return df.withColumns({"_record": F.get(elements, 0), "_valid": is_valid}).drop(
        "_enclosed"
    )


def _needs_validation(field: StructField) -> bool:
    return (
        isinstance(field.dataType, StringType | NumericType)
        or "pattern" in field.metadata
    )


def _collect_field_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, StructType):
        return {
            name
            for field in data_type
            for name in (field.name, *_collect_field_names(field.dataType))
        }
    return (
        _collect_field_names(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else set()
    )


def _mask_case_mismatched_names(text: Column, names: set[str]) -> Column:
    """Double element and attribute names that differ from ``names`` only by case, so Spark does not match them."""
    names_pattern = "|".join(map(re.escape, sorted(names)))
    mismatch_pattern = (
        rf"(?<=[<\s/:])(?!(?:{names_pattern})[\s/>=])((?iu:{names_pattern}))(?=[\s/>=])"
    )
    content_pattern = (
        r"""(?s:<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>|>)[^<]*+|"[^"<]*+"|'[^'<]*+'"""
    )
    return F.regexp_replace(text, f"{content_pattern}|{mismatch_pattern}", "$0$1")


def parse_xml(
    df: DataFrame,
    column: str,
    tag: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse ``column`` as a single ``tag`` element matching ``schema``, adding ``_record`` and ``_valid``.

    Names are case-sensitive and empty values become null. Numbers are cast strictly, as Spark would read ``1,5`` as 15.
    """
    raw_schema = StructType(
        [
            StructField(f.name, StringType()) if _needs_validation(f) else f
            for f in schema
        ]
    )
    prefix = {name.lower(): value for name, value in (options or {}).items()}.get(
        "attributeprefix", "_"
    )
    names = {
        variant
        for name in _collect_field_names(schema)
        for variant in (name, name.removeprefix(prefix))
    }
    df = df.withColumn("_exact", _mask_case_mismatched_names(F.col(column), names))
    df = (
        parse_xml_lenient(df, "_exact", tag, raw_schema, options)
        .withColumnRenamed("_record", "_texts")
        .drop("_exact")
    )
    raw_values, values = [], []
    for field in schema:
        raw_value = F.col("_texts")[field.name]
        if _needs_validation(field) and field.dataType != StringType():
            raw_value = F.btrim(raw_value, F.lit(" \t\r\n"))
        raw_values.append(
            F.nullif(raw_value, F.lit("")) if _needs_validation(field) else raw_value
        )
        values.append(
            (
                try_cast_field(raw_values[-1], field)
                if _needs_validation(field)
                else raw_value
            ).alias(field.name)
        )
    df = with_columns_evaluated_once(df, _record=F.struct(*values))
    return df.withColumn(
        "_valid",
        F.col("_valid") & all_fields_valid(schema, raw_values, F.col("_record")),
    ).drop("_texts")
