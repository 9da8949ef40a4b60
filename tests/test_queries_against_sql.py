"""Verify that each query with a reference SQL statement returns the same columns and rows as that statement."""

import pytest

from sparksieve.plans import (
    accounts,
    accounts_sql,
    companies,
    companies_sql,
    messages,
    messages_sql,
    stops,
    stops_sql,
)
from tests.support.tables import assert_same_rows, collect_rows

STATEMENTS = {
    accounts: accounts_sql,
    companies: companies_sql,
    messages: messages_sql,
    stops: stops_sql,
}
CASES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in STATEMENTS.items()
    for name, statement in vars(sql_module).items()
    if name[0].isupper() and name != "COMPONENT_LABELS"
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_sql(spark, tables, query, statement):
    result = query(spark, tables.path)
    expected = tables.sql(statement)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def test_shared_ip_accounts_is_sorted_by_ip(spark, tables):
    ip_addresses = [
        ip for ip, _ in collect_rows(accounts.shared_ip_accounts(spark, tables.path))
    ]
    assert ip_addresses == sorted(ip_addresses)


def test_name_directory_is_sorted_by_rank(spark, tables):
    ranks = [
        row[0]
        for row in collect_rows(accounts.sorted_name_directory(spark, tables.path))
    ]
    assert ranks == sorted(ranks)
