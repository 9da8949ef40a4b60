"""Entity resolution: linking accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.conversion import all_of
from sparksieve.functions.text import ascii_lower, fingerprint_fields
from sparksieve.graph.components import connected_components
from sparksieve.operators.addresses import (
    MAX_PRIVATE_ACCOUNTS,
    private_ip_accounts,
    select_user_names,
)
from sparksieve.operators.relational import filter_not_null, with_group_aggregates

NAME_AND_ADDRESS_COLUMNS = (
    "first_name",
    "last_name",
    "city",
    "street",
    "street_number",
)


def normalized_email() -> Column:
    """Return ``email`` trimmed and ASCII-lowercased, or null if the result is empty."""
    return F.nullif(ascii_lower(F.trim("email")), F.lit(""))


def fingerprint_or_null(*columns: str) -> Column:
    """Return the fingerprint of ``columns``, or null if any of them is null."""
    return F.when(
        all_of(F.col(name).isNotNull() for name in columns),
        fingerprint_fields(*columns),
    )


def find_duplicate_registrations(persons: DataFrame) -> DataFrame:
    """Return each id's name and address fingerprint, with the number of ids that share it and the lowest of them."""
    fingerprints = persons.select(
        "id", fingerprint_fields(*NAME_AND_ADDRESS_COLUMNS).alias("fingerprint")
    ).distinct()
    return with_group_aggregates(
        fingerprints, ["fingerprint"], account_count=F.count("*"), first_id=F.min("id")
    )


def resolve_owners(persons: DataFrame) -> DataFrame:
    """Map each id to the lowest id transitively linked to it by matching email or matching name and address.

    Each account is linked to the lowest id with the same match key rather than pairwise, so the edge count
    stays linear in the number of accounts even when a third of them share one email.
    """
    match_keys = F.array(
        normalized_email(), fingerprint_or_null(*NAME_AND_ADDRESS_COLUMNS)
    )
    match_keys = filter_not_null(
        persons.select("id", F.posexplode(match_keys).alias("rule", "clue")), "clue"
    )
    matches = with_group_aggregates(
        match_keys, ["rule", "clue"], dst=F.min("id"), last_id=F.max("id")
    )
    # The first predicate filters out match keys with only one account before the join.
    edges = matches.filter("dst != last_id AND dst != id").selectExpr(
        "id AS src", "dst"
    )
    components = with_group_aggregates(
        connected_components(edges), ["component"], accounts=F.count("*")
    )
    return (
        persons.select("id")
        .distinct()
        .join(components, "id", "left")
        .selectExpr(
            "id",
            "coalesce(component, id) AS owner_id",
            "coalesce(accounts, 1) AS account_count",
        )
    )


def find_account_rings(
    logins: DataFrame, persons: DataFrame, max_accounts: int = MAX_PRIVATE_ACCOUNTS
) -> DataFrame:
    """Return the accounts transitively linked by shared private IPs, with each ring's lowest id and size."""
    ip_accounts = private_ip_accounts(logins, max_accounts).filter(
        "person_id != first_id"
    )
    components = connected_components(
        ip_accounts.selectExpr("person_id AS src", "first_id AS dst")
    )
    members = with_group_aggregates(
        components.toDF("person_id", "ring_id"), ["ring_id"], ring_size=F.count("*")
    )
    return members.join(select_user_names(persons).distinct(), "person_id", "left")
