"""Strict casting of strings to a field's declared type.

Spark's casts are lenient: they trim whitespace and accept ``2025`` as a timestamp and ``1f`` as a double.
Quarantining invalid values requires stricter validation, so strings must match a pattern before being cast.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampType,
)

_DEFAULT_PATTERNS = {
    IntegralType: r"[+-]?\d+",
    FractionalType: r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    BooleanType: r"(?i:true|false)",
    DateType: r"\d{4}-\d\d-\d\d",
    TimestampType: r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?Z?",
}


def _get_field_pattern(field: StructField) -> str | None:
    defaults = (
        pattern
        for data_type, pattern in _DEFAULT_PATTERNS.items()
        if isinstance(field.dataType, data_type)
    )
    return field.metadata.get("pattern") or next(defaults, None)


def try_cast_field(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the type of ``field``, returning null if it is invalid. Timestamps are parsed as UTC."""
    pattern, value = _get_field_pattern(field), text
    if isinstance(field.dataType, TimestampType):
        # Reject year 0, which Spark's cast accepts even though it is not a valid calendar year.
        pattern = f"(?!0000)(?:{pattern})"
        value = F.concat(F.replace(text, F.lit("Z")), F.lit("Z"))
    value = value.try_cast(field.dataType)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), value) if pattern else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    terms = list(conditions) or [F.lit(True)]
    # Reduce pairwise to keep the expression tree shallow, even with many conditions.
    while len(terms) > 1:
        terms = [
            reduce(and_, terms[start : start + 2]) for start in range(0, len(terms), 2)
        ]
    return terms[0]


def all_fields_valid(
    fields: Iterable[StructField], raw_values: Sequence[Column], record: Column
) -> Column:
    """Check that every field that is required or has a non-null raw value is non-null in ``record``."""
    return all_of(
        record[field.name].isNotNull() | (raw_value.isNull() & F.lit(field.nullable))
        for field, raw_value in zip(fields, raw_values, strict=True)
    )
