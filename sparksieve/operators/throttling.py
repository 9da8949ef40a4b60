"""Throttle duplicate payloads so that each is accepted at most once per period.

Accepting an arrival depends on the previously accepted one, so a payload's arrivals must be processed in order.
Each iteration collects only the earliest arrivals in each period, where accepted arrivals are expected.
This keeps array sizes bounded regardless of the number of duplicates.

Arrivals have the columns ``digest``, ``arrived_at`` and ``msg_seq``.
"""

from datetime import timedelta
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.functions.times import floor_div, to_micros, micros_between
from sparksieve.operators.relational import join_null_safe, with_group_aggregates
from sparksieve.storage.scratch import save, save_with_count

MAX_FOLDED_COPIES = 500_000


def _filter_eligible_arrivals(
    arrivals: DataFrame, last_accepted: DataFrame, period: timedelta, how: str
) -> DataFrame:
    """Keep the arrivals that are not throttled by their digest's entry in ``last_accepted``."""
    joined = join_null_safe(
        arrivals,
        last_accepted.selectExpr("digest", "arrived_at AS passed_at"),
        ["digest"],
        how,
    )
    is_eligible = F.col("passed_at").isNull() | (
        micros_between("passed_at", "arrived_at") >= to_micros(period)
    )
    return joined.filter(is_eligible).drop("passed_at")


def _collect_passing_copies(period: timedelta, *extra_cols: str) -> Column:
    """Aggregate a digest's accepted arrivals into an array, assuming its first arrival is accepted."""

    def append_if_eligible(accepted: Column, arrival: Column) -> Column:
        elapsed_micros = micros_between(
            F.try_element_at(accepted, F.lit(-1))["arrived_at"], arrival["arrived_at"]
        )
        return F.when(elapsed_micros < to_micros(period), accepted).otherwise(
            F.array_append(accepted, arrival)
        )

    arrivals = F.collect_list(F.struct("arrived_at", "msg_seq", *extra_cols))
    return F.aggregate(
        F.sort_array(arrivals), F.slice(arrivals, 1, 0), append_if_eligible
    )


def _resolve_next_passes(
    eligible: DataFrame, period: timedelta, limit: int
) -> DataFrame:
    """Return each digest's next accepted arrivals (at least one), using ``limit`` arrivals in each of ``limit`` periods.

    Periods are measured from ``start``, the digest's first arrival time, and contain at most one accepted arrival each.
    If a truncated period has none among its collected rows, it may have one among the omitted rows, so all later
    periods are left unresolved.
    """
    row_number = F.row_number().over(
        Window.partitionBy("digest", "period").orderBy("arrived_at", "msg_seq")
    )
    truncated_periods = F.collect_list(F.when(F.col("place") == limit, F.col("period")))
    return (
        eligible.withColumn(
            "period",
            floor_div(micros_between("start", "arrived_at"), to_micros(period)),
        )
        .withColumn("place", row_number)
        .filter((F.col("period") < limit) & (F.col("place") <= limit))
        .groupBy("digest")
        .agg(
            _collect_passing_copies(period, "period").alias("passes"),
            truncated_periods.alias("cut_short"),
        )
        .selectExpr(
            "digest",
            "array_min(array_except(cut_short, passes.period)) AS in_doubt",
            "inline(passes)",
        )
        .filter("in_doubt IS NULL OR period < in_doubt")
        .select("digest", "arrived_at", "msg_seq")
    )


def throttle_arrivals(
    arrivals: DataFrame,
    last_accepted: DataFrame,
    period: timedelta,
    max_folded: int = MAX_FOLDED_COPIES,
) -> DataFrame:
    """Return the accepted arrivals, each of which suppresses others with the same digest for ``period``.

    ``last_accepted`` holds the ``digest`` and ``arrived_at`` of each digest's latest previously accepted arrival.
    ``max_folded`` caps the number of arrivals per array without affecting the result: each iteration resumes
    from the last arrival confirmed as accepted for each digest, until no eligible arrivals remain.
    """
    if period <= timedelta(0):
        raise ValueError("period must be positive")
    accepted_batches = []
    eligible = _filter_eligible_arrivals(arrivals, last_accepted, period, "left")
    while True:
        with_start = with_group_aggregates(
            eligible, ["digest"], start=F.min("arrived_at")
        )
        accepted_batches.append(
            save(_resolve_next_passes(with_start, period, max(isqrt(max_folded), 1)))
        )
        latest = (
            accepted_batches[-1]
            .groupBy("digest")
            .agg(F.max("arrived_at").alias("arrived_at"))
        )
        eligible, eligible_count = save_with_count(
            _filter_eligible_arrivals(eligible, latest, period, "inner")
        )
        if not eligible_count:
            return reduce(DataFrame.union, accepted_batches)
