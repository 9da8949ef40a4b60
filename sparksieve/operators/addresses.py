"""Detection of accounts that share IP addresses, a first indicator of a common owner.

``logins`` and ``persons`` follow ``schemas.LOGIN`` and ``schemas.PERSON``. IPs are compared by exact match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.times import utc_date
from sparksieve.operators.ordering import sort_and_repeat
from sparksieve.operators.relational import (
    count_by,
    select_and_rename,
    filter_rows_with_shared_keys,
    filter_not_null,
    with_group_aggregates,
)
from sparksieve.storage.scratch import save

# An IP with more accounts than this is treated as a public gateway, not as evidence of a common owner.
MAX_PRIVATE_ACCOUNTS = 20


def select_user_names(persons: DataFrame) -> DataFrame:
    """Return ``person_id`` and ``user_name`` for every row of ``persons``."""
    return select_and_rename(persons, {"id": "person_id", "user_name": "user_name"})


def distinct_ip_accounts(logins: DataFrame) -> DataFrame:
    """Return the distinct (``ip``, ``person_id``) pairs in which neither is null."""
    return (
        filter_not_null(logins, "ip", "person_id").select("ip", "person_id").distinct()
    )


def logins_with_user_names(logins: DataFrame, persons: DataFrame) -> DataFrame:
    """Join logins to persons and return ``ip`` and ``user_name`` for each match.

    Both sides feed the join directly from their scans, so adaptive query execution (AQE) can split a skewed account.
    """
    return logins.join(select_user_names(persons), "person_id").select(
        "ip", "user_name"
    )


def multi_account_report(logins: DataFrame, persons: DataFrame) -> DataFrame:
    """Return ``ip`` and ``user_name`` for every login from an IP used by multiple accounts, sorted by IP.

    Logins are pre-aggregated per IP and account. The joins and the sort run on those counts, which are
    expanded back to one row per login only in the last step.
    """
    login_counts = save(
        count_by(filter_not_null(logins, "ip"), "ip", "person_id", name="logins")
    )
    shared_ip_accounts = filter_rows_with_shared_keys(
        login_counts, "ip", "person_id"
    ).join(select_user_names(persons), "person_id")
    return sort_and_repeat(shared_ip_accounts, ["ip"], "logins").select(
        "ip", "user_name"
    )


def summarize_account_exposure(logins: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the login, IP and shared IP counts for each account in either table.

    Shared IPs are derived by subtracting an account's exclusive IPs, which avoids a skewed join on busy IPs.
    """
    logins = filter_not_null(logins, "person_id")
    account_ip_stats = logins.groupBy("person_id", "ip").agg(
        F.count("*").alias("logins"), F.max("login_time").alias("last_login")
    )
    exclusive_ip_accounts = (
        filter_not_null(logins, "ip")
        .groupBy("ip")
        .agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("last_id"))
        .filter("person_id = last_id")
        .select("person_id", F.lit(True).alias("is_own"))
    )
    combined = account_ip_stats.unionByName(
        exclusive_ip_accounts, allowMissingColumns=True
    )
    activity = combined.groupBy("person_id").agg(
        F.sum("logins").alias("login_count"),
        F.count("ip").alias("ip_count"),
        (F.count("ip") - F.count("is_own")).alias("shared_ip_count"),
        F.max("last_login").alias("last_login"),
    )
    registered = (
        select_user_names(persons)
        .distinct()
        .select("person_id", F.lit(True).alias("has_person"), "user_name")
    )
    defaults = {
        "has_person": False,
        "login_count": 0,
        "ip_count": 0,
        "shared_ip_count": 0,
    }
    return registered.join(activity, "person_id", "full").fillna(defaults)


def private_ip_accounts(
    logins: DataFrame, max_accounts: int = MAX_PRIVATE_ACCOUNTS
) -> DataFrame:
    """Return ``distinct_ip_accounts`` for IPs with 2 to ``max_accounts`` accounts, with the lowest as ``first_id``."""
    ip_accounts = with_group_aggregates(
        distinct_ip_accounts(logins),
        ["ip"],
        accounts=F.count("*"),
        first_id=F.min("person_id"),
    )
    return ip_accounts.filter(F.col("accounts").between(2, max_accounts)).drop(
        "accounts"
    )


def find_pairs_sharing_private_ips(
    logins: DataFrame, max_accounts: int = MAX_PRIVATE_ACCOUNTS
) -> DataFrame:
    """Return account pairs with the number of private IPs they share, and the smallest such IP as an example.

    ``max_accounts`` bounds both the collected list and the number of pairs per IP.
    """
    accounts_by_ip = (
        private_ip_accounts(logins, max_accounts)
        .groupBy("ip")
        .agg(F.collect_list("person_id").alias("ids"))
    )
    pairs = accounts_by_ip.select(
        "ip", F.explode("ids").alias("low_id"), F.explode("ids").alias("high_id")
    )
    return (
        pairs.filter("low_id < high_id")
        .groupBy("low_id", "high_id")
        .agg(F.count("*").alias("common_ips"), F.min("ip").alias("example_ip"))
    )


def signup_address_reuse(logins: DataFrame, persons: DataFrame) -> DataFrame:
    """For each account with a sign-up IP, count its own logins there and the others that signed up or logged in."""
    signups = persons.selectExpr(
        "first_ip AS ip", "id AS person_id", "true AS is_signup"
    )
    visits = logins.selectExpr("ip", "person_id", "false AS is_signup")
    ip_accounts = (
        filter_not_null(signups.union(visits), "ip", "person_id")
        .groupBy("ip", "person_id")
        .agg(
            F.bool_or("is_signup").alias("signed_up"),
            F.count_if(~F.col("is_signup")).alias("own_logins"),
        )
    )
    has_logins = F.col("own_logins") > 0
    with_ip_counts = with_group_aggregates(
        ip_accounts,
        ["ip"],
        signups=F.count_if("signed_up"),
        users=F.count_if(has_logins),
    )
    # The second predicate is implied by the first, but lets Spark filter out IPs without sign-ups before the join.
    return with_ip_counts.filter("signed_up AND signups > 0").select(
        F.col("person_id").alias("id"),
        F.col("ip").alias("first_ip"),
        (F.col("signups") - 1).alias("other_signups"),
        (F.col("users") - has_logins.cast("long")).alias("other_users"),
        "own_logins",
    )


def address_usage(logins: DataFrame) -> DataFrame:
    """Return ``login_count``, ``account_count`` and ``day_count`` (distinct UTC dates) for each non-null IP."""
    logins_with_ip = filter_not_null(logins, "ip")
    return logins_with_ip.groupBy("ip").agg(
        F.count("*").alias("login_count"),
        F.count_distinct("person_id").alias("account_count"),
        F.count_distinct(utc_date("login_time")).alias("day_count"),
    )
