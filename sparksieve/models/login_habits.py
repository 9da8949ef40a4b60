"""Compute login anomaly scores from each account's usual IP addresses and login hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.times import utc_hour
from sparksieve.operators.relational import join_null_safe
from sparksieve.operators.timeline import filter_complete_logins
from sparksieve.storage.scratch import save_with_metric

_HOURS_PER_DAY = 24
# Pseudo-count of logins that smooths accounts with little history towards the global distribution.
_PRIOR_LOGINS = 4


def count_logins_by_hour(logins: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return each account's login counts per UTC hour and the smoothed global distribution over hours."""
    counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in range(_HOURS_PER_DAY))
    totals_sql = ", ".join(
        f"coalesce(sum(hours[{hour}]), 0) + 1" for hour in range(_HOURS_PER_DAY)
    )
    profiles = logins.groupBy("person_id").agg(
        F.count("*").alias("logins"), F.expr(f"array({counts_sql}) AS hours")
    )
    profiles, global_counts = save_with_metric(profiles, F.expr(f"array({totals_sql})"))
    return profiles, [count / sum(global_counts) for count in global_counts]


def hour_likelihood(hour_prior: list[float], own_logins: int = 1) -> Column:
    """Estimate the probability of a login's hour from ``count_logins_by_hour``, smoothed across adjacent hours.

    ``own_logins`` is the number of times the scored login appears in those counts, and is subtracted from them.
    """
    prev_count, curr_count, next_count = (
        F.col("hours")[(F.col("hour") + _HOURS_PER_DAY + shift) % _HOURS_PER_DAY]
        for shift in (-1, 0, 1)
    )
    smoothed_count = (curr_count - own_logins) / 2 + (prev_count + next_count) / 4
    return (smoothed_count + _PRIOR_LOGINS * F.lit(hour_prior)[F.col("hour")]) / (
        F.col("logins") - own_logins + _PRIOR_LOGINS
    )


def score_logins(logins: DataFrame, persons: DataFrame) -> DataFrame:
    """Return ``ip_surprise`` and ``hour_surprise`` in bits, and their sum as ``score``, for each complete login.

    Scoring is leave-one-out within each account, so a login cannot lower its own score. An IP's surprisal
    grows with the number of logins from other IPs, and the sign-up IP counts as one prior visit.
    """
    logins = filter_complete_logins(logins).withColumn("hour", utc_hour("login_time"))
    profiles, hour_prior = count_logins_by_hour(logins)
    profiles = profiles.join(
        persons.selectExpr("id AS person_id", "first_ip").distinct(),
        "person_id",
        "left",
    )
    # If all of an account's logins from an IP share a timestamp, they are duplicates and count as one visit.
    visit_count = F.when(F.min("login_time") == F.max("login_time"), 1).otherwise(
        F.count("*")
    )
    visits = logins.groupBy("person_id", "ip").agg(visit_count.alias("visits"))

    is_signup_ip = F.col("ip").eqNullSafe(F.col("first_ip")).cast("int")
    ip_likelihood = (F.col("visits") - 0.5 + is_signup_ip) / (F.col("logins") + 1)
    scored = join_null_safe(
        join_null_safe(logins, visits, ["person_id", "ip"]), profiles, ["person_id"]
    ).select(
        "person_id",
        "ip",
        "login_time",
        (-F.log2(ip_likelihood)).alias("ip_surprise"),
        (-F.log2(hour_likelihood(hour_prior))).alias("hour_surprise"),
    )
    return scored.withColumn("score", F.col("ip_surprise") + F.col("hour_surprise"))
