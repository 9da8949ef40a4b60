"""Filter, aggregation and join helpers shared by the other operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.functions.columns import ColumnOrName, constant_array, quoted


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns; ``column_mapping`` maps old names to new ones."""
    return df.selectExpr(
        *[f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items()]
    )


def unpivot_to_long(
    wide_df: DataFrame, keys: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot to one row of ``keys``, column ``name`` and ``value`` per non-null cell. Scales to thousands of columns."""
    value_columns = [column for column in wide_df.columns if column not in keys]
    exploded = wide_df.selectExpr(
        *map(quoted, keys),
        f"posexplode(array({', '.join(map(quoted, value_columns))})) AS (_at, _cell)",
    )
    column_name = constant_array(value_columns, "string")[F.col("_at")]
    return exploded.filter("_cell IS NOT NULL").select(
        *map(quoted, keys), column_name.alias(name), F.col("_cell").alias(value)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    )


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Count the rows for each combination of ``keys``, treating null as a regular value."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row for each key. Spark also applies the limit before the shuffle, which reduces skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_number", row_number).filter("_number = 1").drop("_number")


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key. Null keys match each other.

    Use this when ``lookup_df`` was just aggregated by ``keys``. A plain join would run in the aggregation's
    stage, where adaptive query execution (AQE) can neither split a hot key nor detect that ``lookup_df``
    is small. Null-safe keys are partitioned differently, so the join gets its own stage.
    """
    aliases = {key: f"_attached_{index}" for index, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join each group's aggregates back to its rows. A window would need the whole group in one task."""
    aggregated = df.groupBy(*keys).agg(
        *[column.alias(name) for name, column in aggregates.items()]
    )
    return join_null_safe(df, aggregated, keys)


def find_shared_keys(
    df: DataFrame, key: str, member_col: str, min_members: int = 2
) -> DataFrame:
    """Return the keys with at least ``min_members`` distinct members, including null, with the count as ``members``."""
    counts = count_by(df.select(key, member_col).distinct(), key, name="members")
    return counts.filter(F.col("members") >= min_members)


def filter_rows_with_shared_keys(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Keep the rows whose non-null key has more than one distinct member, counting null as a member.

    Comparing each key's min and max needs only one small row per key and avoids computing distinct pairs.
    """
    non_null_df = filter_not_null(df, key)
    has_multiple_members = (F.min(member_col) != F.max(member_col)) | F.count(
        member_col
    ).between(1, F.count("*") - 1)
    shared_keys = (
        non_null_df.groupBy(key)
        .agg(has_multiple_members.alias("_varies"))
        .filter("_varies")
        .select(key)
    )
    return join_null_safe(non_null_df, shared_keys, [key], "left_semi")
