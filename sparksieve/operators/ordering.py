"""Sorting, ranking and running totals that never move a whole table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.functions.times import floor_div
from sparksieve.operators.relational import join_null_safe, count_by
from sparksieve.storage.scratch import save
from sparksieve.storage.sizing import get_shuffle_partitions

# The maximum copies of a row that one task generates, and the maximum that one row represents during a sort.
_COPIES_PER_TASK = 1_000_000
_COPIES_PER_SORTED_ROW = 16


def sort_balanced(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys``, breaking ties by input partition so that a hot key can span output partitions."""
    return df.orderBy(*keys, F.spark_partition_id())


def _split_into_chunks(df: DataFrame, count_col: str, chunk_size: int) -> DataFrame:
    """Split each row into rows that represent at most ``chunk_size`` copies each, with the offset in ``_lot``."""
    chunks = df.withColumn(
        "_lot", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk_size)))
    )
    return chunks.withColumn(
        count_col, F.least(F.col(count_col) - F.col("_lot"), F.lit(chunk_size))
    )


def sort_and_repeat(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Sort by ``keys`` and repeat each row ``count_col`` times. Counts must be positive.

    Rows are sorted as small chunks and expanded afterwards, so the sort shuffles a fraction of the rows and
    still produces balanced partitions. Rows with very large counts are first distributed across tasks.
    """
    repartitioned = _split_into_chunks(df, count_col, _COPIES_PER_TASK).repartition(
        get_shuffle_partitions(df), *df.columns, "_lot"
    )
    sorted_chunks = sort_balanced(
        _split_into_chunks(repartitioned, count_col, _COPIES_PER_SORTED_ROW).drop(
            "_lot"
        ),
        *keys,
    )
    return _split_into_chunks(sorted_chunks, count_col, 1).drop(count_col, "_lot")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add a running total of ``value`` per key, including the current row.

    ``bucket`` must split a key's rows into contiguous ranges of ``order_by``, such as the hour of a timestamp.
    Each bucket is summed separately and offset by the total of earlier ones, which spreads a hot key across tasks.
    """
    bucketed = df.withColumn("_section", bucket)
    totals = bucketed.groupBy(*keys, "_section").agg(F.sum(value).alias("_total"))
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_section")
    ) - F.col("_total")
    offsets = totals.select(
        *keys,
        "_section",
        preceding_total.alias("_amount"),
        F.lit(False).alias("_is_row"),
    )

    # Union each bucket's offset in as a leading row, which takes one shuffle where a join would take two.
    data_rows = bucketed.withColumns({"_amount": value, "_is_row": F.lit(True)})
    bucket_window = Window.partitionBy(*keys, "_section").orderBy("_is_row", *order_by)
    running_total = F.sum("_amount").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_totals = data_rows.unionByName(offsets, allowMissingColumns=True).withColumn(
        name, running_total
    )
    return with_totals.filter("_is_row").select(*df.columns, name)


def with_range_partitioned_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Apply ``with_running_total`` over similarly sized range partitions, for when ``order_by`` has no natural buckets.

    Range boundaries are sampled, so the rows are materialized to keep them stable. ``df`` is read twice.
    """
    partitioned = save(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return with_running_total(
        partitioned, keys, order_by, F.col("_range"), value, name
    ).drop("_range")


def sort_with_rank(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Sort by ``keys`` and add each row's rank: 1 plus the number of rows that sort strictly earlier.

    Per-key counts are accumulated within range partitions. Only their totals, one row each, go to a single task.
    """
    counts = with_range_partitioned_running_total(
        count_by(df, *keys, name="_rows"), [], keys, F.col("_rows"), "_so_far"
    )
    ranks = counts.select(*keys, (F.col("_so_far") - F.col("_rows") + 1).alias(name))
    return sort_balanced(join_null_safe(df, ranks, keys), name).select(
        name, *df.columns
    )


def list_members(
    df: DataFrame, group_col: str, member_col: str, sep: str = ", "
) -> DataFrame:
    """Return each group's ``member_count`` and its non-null ``members`` as one sorted, delimited string.

    Large groups are sorted and concatenated per range partition, and only the partial strings are merged in one task.
    The final string must still fit in a row (2 GB); ``list_member_pages`` has no such limit.
    """
    partitioned = df.select(group_col, member_col).repartitionByRange(
        group_col, member_col
    )
    sorted_members = F.sort_array(F.collect_list(member_col))
    partial_list = F.struct(
        F.get(sorted_members, 0).alias("first"),
        F.array_join(sorted_members, sep).alias("text"),
    )
    partial_lists = (
        partitioned.withColumn("_range", F.spark_partition_id())
        .groupBy(group_col, "_range")
        .agg(
            F.count("*").alias("rows"),
            F.when(F.count(member_col) > 0, partial_list).alias("piece"),
        )
    )
    return partial_lists.groupBy(group_col).agg(
        F.sum("rows").alias("member_count"),
        F.array_join(F.sort_array(F.collect_list("piece"))["text"], sep).alias(
            "members"
        ),
    )


def list_member_pages(
    df: DataFrame, group_col: str, member_col: str, page_size: int, sep: str = ", "
) -> DataFrame:
    """Paginate ``list_members`` for groups of any size: one row per 1-based ``page`` of ``page_size`` sorted members."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    numbered = with_range_partitioned_running_total(
        df.select(group_col, member_col), [group_col], [member_col], F.lit(1), "_place"
    )
    return numbered.groupBy(
        group_col, (floor_div(F.col("_place") - 1, page_size) + 1).alias("page")
    ).agg(
        F.count("*").alias("member_count"),
        F.array_join(F.sort_array(F.collect_list(member_col)), sep).alias("members"),
    )


def split_by_time(
    df: DataFrame, timestamp_col: str, num_periods: int
) -> list[DataFrame]:
    """Split rows into equal-length periods for replay in order. Null timestamps go in the first period."""
    micros = F.unix_micros(timestamp_col)
    min_micros, max_micros = df.agg(F.min(micros), F.max(micros)).fillna(0).first()
    period = F.coalesce(
        floor_div(micros - min_micros, (max_micros - min_micros) // num_periods + 1),
        F.lit(0),
    )
    return [df.filter(period == index) for index in range(num_periods)]
