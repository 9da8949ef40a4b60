"""Helpers for referencing, building and evaluating column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def constant_array(values: Sequence[str | int], element_type: str) -> Column:
    """Build an array literal, passing the values in one JVM call rather than one per element as ``lit`` does."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumns``, predicate pushdown inlines an expression into every filter that references it,
    so a parser would run again for each field tested. Catalyst cannot push a filter on a generator's
    output below the generator, and this ``inline`` yields exactly one row per input row.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]
