"""Analyze account activity per IP address over time.

Logins are skewed: one gateway may account for a third of them. To avoid sorting all of an IP's logins in a
single task, they are partitioned into time slots or reduced before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.functions.times import (
    DAY,
    floor_div,
    to_micros,
    micros_between,
    time_bucket_index,
)
from sparksieve.operators.relational import filter_not_null, with_group_aggregates

MAX_SWITCH_GAP = timedelta(minutes=5)


def filter_complete_logins(logins: DataFrame) -> DataFrame:
    """Select the IP, time and account of each login, dropping rows where any of them is null."""
    return filter_not_null(
        logins.select("ip", "login_time", "person_id"), "ip", "login_time", "person_id"
    )


def find_account_switches(
    logins: DataFrame, max_gap: timedelta = MAX_SWITCH_GAP
) -> DataFrame:
    """Find logins that directly follow a different account's login on the same IP within ``max_gap``.

    Logins near the end of a time slot are replicated into the next slot so that ``lag`` can see them there.
    No deduplication shuffle is needed: a duplicate row follows the same account, so it never counts as a switch.
    """
    gap_micros = to_micros(max_gap)
    slot_micros = max(12 * gap_micros, 1)
    login_micros = F.unix_micros("login_time")
    login_slot = floor_div(login_micros, slot_micros)
    slots = F.sequence(login_slot, floor_div(login_micros + gap_micros, slot_micros))
    window = Window.partitionBy("slot", "ip").orderBy("login_time", "person_id")
    return (
        filter_complete_logins(logins)
        .withColumn("slot", F.explode(slots))
        .withColumns(
            {
                "previous_id": F.lag("person_id").over(window),
                "previous_time": F.lag("login_time").over(window),
            }
        )
        .filter(
            (F.col("slot") == login_slot) & (F.col("previous_id") != F.col("person_id"))
        )
        .filter(micros_between("previous_time", "login_time") <= gap_micros)
        .drop("slot")
    )


def count_rolling_accounts(logins: DataFrame, days: int = 7) -> DataFrame:
    """Compute the exact distinct counts ``day_accounts`` and ``window_accounts`` per IP and active UTC ``login_day``.

    The rolling window covers that day and the preceding ``days - 1``. Single-account windows are excluded.
    An account's active days on an IP are encoded as one 64-bit bitmap per block of days, which reduces the logins
    to about one row per (IP, account) pair before the shuffle. Each block overlaps the end of the previous one
    so that no window is split across blocks.
    """
    if not 1 <= days <= 32:
        raise ValueError("days must be between 1 and 32")
    lookback, block_days = days - 1, 64 - days
    day = time_bucket_index("login_time", DAY)
    blocks = F.sequence(
        floor_div(day, block_days), floor_div(day + lookback, block_days)
    )
    bitmaps = (
        filter_complete_logins(logins)
        .withColumn("block", F.explode(blocks))
        .withColumn("bit", (day - F.col("block") * block_days + lookback).cast("int"))
        .groupBy("ip", "block", "person_id")
        .agg(F.expr("bit_or(shiftleft(1L, bit)) AS used"))
    )
    with_ip_stats = with_group_aggregates(
        bitmaps, ["ip", "block"], accounts=F.count("*"), active=F.bit_or("used")
    )
    lowest_set_bit = "bit_count(used ^ (used - 1)) - 1"
    highest_set_bit = "length(bin(used)) - 1"
    bit_range = F.expr(
        f"sequence(greatest({lowest_set_bit}, {lookback}), least({highest_set_bit} + {lookback}, 62))"
    )
    return (
        with_ip_stats.filter("accounts > 1")
        .withColumn("bit", F.explode(bit_range))
        .filter(
            f"getbit(active, bit) = 1 AND (shiftright(used, bit - {lookback}) & {2**days - 1}) != 0"
        )
        .groupBy(
            "ip",
            F.expr(
                f"date_from_unix_date(int(block * {block_days} + bit - {lookback})) AS login_day"
            ),
        )
        .agg(
            F.expr("count_if(getbit(used, bit) = 1) AS day_accounts"),
            F.count("*").alias("window_accounts"),
        )
        .filter("window_accounts > 1")
    )


def first_uses(logins: DataFrame) -> DataFrame:
    """Return the earliest login time for each (IP, account) pair."""
    return logins.groupBy("ip", "person_id").agg(
        F.min("login_time").alias("login_time")
    )


def build_shared_ip_alerts(
    first_logins: DataFrame, partial_counts: DataFrame
) -> DataFrame:
    """Build one alert per shared IP with its first two accounts, their first login times and its account count.

    ``first_logins`` is ``first_uses`` output that includes each IP's first two accounts. The ``account_count``
    values in ``partial_counts`` must sum to each IP's total. Spark keeps only two first logins per IP and task
    before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy("ip").orderBy("login_time", "person_id")
    )
    is_first = F.col("place") == 1
    is_second = F.col("place") == 2
    first_two_accounts = (
        first_logins.withColumn("place", row_number)
        .filter("place <= 2")
        .groupBy("ip")
        .agg(
            F.max(F.when(is_first, F.col("person_id"))).alias("first_id"),
            F.max(F.when(is_second, F.col("person_id"))).alias("second_id"),
            F.min("login_time").alias("used_since"),
            F.max("login_time").alias("shared_since"),
        )
    )
    account_counts = partial_counts.groupBy("ip").agg(
        F.sum("account_count").alias("account_count")
    )
    return first_two_accounts.join(account_counts.filter("account_count > 1"), "ip")
