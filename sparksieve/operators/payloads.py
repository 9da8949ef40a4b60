"""Message deduplication by payload.

A message is identified only by the SHA-256 of its value: keys are ignored, and a null value is not a payload.
Where the payload itself is not needed, only its 32-byte digest is shuffled.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.functions.columns import with_columns_evaluated_once
from sparksieve.functions.text import lower_hex, sha256_bytes, sha256_hex
from sparksieve.functions.times import floor_div, to_micros, utc_date
from sparksieve.operators.relational import join_null_safe, filter_not_null
from sparksieve.storage.scratch import save


def drop_null_values(messages: DataFrame) -> DataFrame:
    """Drop messages with a null value. Empty strings are kept."""
    return filter_not_null(messages, "msg_value")


def with_fingerprint(df: DataFrame, column: str) -> DataFrame:
    """Add a string column's UTF-8 size as ``value_bytes``, and its SHA-256 as ``digest_hex`` and binary ``digest``."""
    size = F.octet_length(column).cast("long")
    return df.withColumns(
        {
            "value_bytes": size,
            "digest_hex": sha256_hex(column),
            "digest": sha256_bytes(column),
        }
    )


def hash_values(messages: DataFrame) -> DataFrame:
    """Drop null values and replace the rest with their hex SHA-256. Keys and duplicates are preserved."""
    return drop_null_values(messages).withColumn("msg_value", sha256_hex("msg_value"))


def with_digest(messages: DataFrame) -> DataFrame:
    """Drop messages with a null value and add each remaining value's ``digest``."""
    return with_columns_evaluated_once(
        drop_null_values(messages), digest=sha256_bytes("msg_value")
    )


def filter_unseen(hashed_messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``digest`` is not in ``ledger``, including duplicates."""
    return hashed_messages.join(ledger.select("digest"), "digest", "left_anti")


def first_occurrences(messages: DataFrame) -> DataFrame:
    """Return each payload's ``digest`` and the ``msg_seq`` of its earliest message."""
    return (
        with_digest(messages).groupBy("digest").agg(F.min("msg_seq").alias("msg_seq"))
    )


def deduplicate_within_batches(hashed_messages: DataFrame) -> DataFrame:
    """Keep one row per digest in each Arrow batch, so that a hot payload does not overload one task.

    Streaming ``dropDuplicates`` shuffles every row, because it lacks the partial aggregation used in batch queries.
    """

    def keep_first_per_digest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    return hashed_messages.mapInArrow(keep_first_per_digest, hashed_messages.schema)


def filter_messages_by_seq(messages: DataFrame, seq_numbers: DataFrame) -> DataFrame:
    """Keep the messages whose ``msg_seq`` is in ``seq_numbers``. That key is unique, so hot payloads cause no skew."""
    return messages.join(seq_numbers, "msg_seq", "left_semi")


def repeat_report(messages: DataFrame) -> DataFrame:
    """Return the copy count, distinct key count, ``msg_seq`` range and wasted bytes of each duplicated payload."""
    with_sizes = with_digest(messages).withColumn("bytes", F.octet_length("msg_value"))
    payload_stats = with_sizes.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.count_distinct("msg_key").alias("key_count"),
        F.min("msg_seq").alias("first_seq"),
        F.max("msg_seq").alias("last_seq"),
        ((F.count("*") - 1) * F.max("bytes")).alias("wasted_bytes"),
    )
    return payload_stats.filter("copies > 1").select(
        lower_hex("digest").alias("digest_hex"), *payload_stats.columns[1:]
    )


def repeat_delays(messages: DataFrame) -> DataFrame:
    """Return a histogram of the delay between each duplicate and its payload's first arrival.

    Each duplicate is counted in ``repeats`` under the smallest ``within_minutes`` bound (1, 2, 4 and so on)
    that covers its delay. ``share_so_far`` is the cumulative fraction.
    """
    arrivals = save(
        with_digest(messages).select(
            "digest", F.unix_micros("arrived_at").alias("time")
        )
    )
    payload_stats = arrivals.groupBy("digest").agg(
        F.min("time").alias("first_time"), F.count("*").alias("copies")
    )
    duplicated = payload_stats.filter("copies > 1")
    delay_minutes = -floor_div(
        F.col("first_time") - F.col("time"), to_micros(timedelta(minutes=1))
    )
    copies = join_null_safe(arrivals, duplicated, ["digest"]).select(
        delay_minutes.alias("minutes"), F.lit(1).alias("repeats")
    )
    # Subtract one zero-delay copy per payload, since the first arrival is not a duplicate.
    delays = copies.union(duplicated.selectExpr("0", "-1"))
    upper_bound = F.expr(
        "if(minutes <= 1, 1L, shiftleft(1L, length(bin(minutes - 1))))"
    )
    histogram = (
        delays.groupBy(upper_bound.alias("within_minutes"))
        .agg(F.sum("repeats").alias("repeats"))
        .filter("repeats > 0")
    )
    # There is at most one row per power of two, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("within_minutes")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumn(
        "share_so_far",
        F.sum("repeats").over(cumulative_window) / F.sum("repeats").over(total_window),
    )


def daily_report(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the messages per UTC arrival day that were null, already in the ledger, duplicates or passed through."""
    daily_counts = messages.groupBy(
        sha256_bytes("msg_value").alias("digest"),
        utc_date("arrived_at").alias("arrival_day"),
    ).agg(F.count("*").alias("copies"), F.min("msg_seq").alias("first_seq"))
    # A digest now has at most one row per day, so this window is small even for a hot payload.
    is_first_day = F.col("first_seq") == F.min("first_seq").over(
        Window.partitionBy("digest")
    )
    known_digests = ledger.select("digest", F.lit(True).alias("is_known"))
    classified = daily_counts.withColumn("is_first_day", is_first_day).join(
        known_digests, "digest", "left"
    )

    def sum_copies_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    is_new = F.col("digest").isNotNull() & F.col("is_known").isNull()
    passed_count = F.count_if(is_new & F.col("is_first_day"))
    return classified.groupBy("arrival_day").agg(
        F.sum("copies").alias("messages"),
        sum_copies_if(F.col("digest").isNull()).alias("null_values"),
        sum_copies_if(F.col("is_known")).alias("in_ledger"),
        (sum_copies_if(is_new) - passed_count).alias("repeats"),
        passed_count.alias("passed"),
    )
