"""Test that sketch estimates stay within their error bounds by comparing them with exact counts."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sparksieve.jobs.summaries import ACCOUNTS_PER_ADDRESS, summarise_logins
from sparksieve.operators.sketches import (
    BloomFilter,
    distinct_estimate,
    find_heavy_hitters,
)
from sparksieve.plans import accounts, messages, messages_sql, stops
from sparksieve.session import temporary_settings
from sparksieve.storage.store import Store
from tests.support import plain
from tests.support.tables import Tables, executed_plan, collect_rows


@pytest.fixture(scope="module", params=["large", "odd"])
def tables(request, odd_tables):
    """Provide the largest dataset as well as the edge-case tables, since sketches are exact on small inputs."""
    return (
        odd_tables
        if request.param == "odd"
        else Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    )


def test_approx_persons_per_ip_within_error_bounds(spark, tables):
    exact_counts = tables.sql(
        "SELECT ip, count(*), count(DISTINCT person_id) FROM logins "
        "WHERE ip IS NOT NULL AND person_id IS NOT NULL GROUP BY ip"
    )
    estimates = sorted(collect_rows(accounts.approx_persons_per_ip(spark, tables.path)))
    for (*actual, estimate), (*expected, exact_count) in zip(
        estimates, sorted(collect_rows(exact_counts)), strict=True
    ):
        assert actual == expected and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 1
        )


def test_stored_sketches_merge_and_ignore_duplicates(spark, tmp_path):
    store, estimates = Store(spark, tmp_path), []
    for start, end, num_partitions in [
        (0, 60_000, 1),
        (0, 60_000, 3),
        (30_000, 100_000, 2),
    ]:
        summarise_logins(
            store,
            spark.range(start, end, 1, num_partitions).selectExpr(
                "'gateway' AS ip", "id AS person_id"
            ),
        )
        estimates.append(
            store.read(ACCOUNTS_PER_ADDRESS).select(distinct_estimate()).first()[0]
        )
    assert estimates[0] == estimates[1]
    assert estimates[1:] == pytest.approx([60_000, 100_000], rel=0.05)


def test_approx_distinct_payloads_within_error_bounds(spark, tables):
    payloads_by_day = defaultdict(list)
    seen_payloads = set()
    for message in tables.records("raw_messages"):
        if message["msg_value"] is not None:
            payloads_by_day[message["arrived_at"].date()].append(message["msg_value"])
    result = sorted(collect_rows(messages.approx_distinct_payloads(spark, tables.path)))
    assert [row[:2] for row in result] == [
        (day, len(payloads_by_day[day])) for day in sorted(payloads_by_day)
    ]
    for day, _, *estimates in result:
        seen_payloads.update(payloads_by_day[day])
        assert estimates == pytest.approx(
            [len(set(payloads_by_day[day])), len(seen_payloads)], rel=0.05
        )


def test_seen_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    maybe_seen = dict(collect_rows(messages.approx_seen_filter(spark, tables.path)))
    unseen = {
        msg_seq: value
        for msg_seq, _, value in collect_rows(tables.sql(messages_sql.UNSEEN_MESSAGES))
    }
    assert maybe_seen.keys() == {
        row[0] for row in collect_rows(tables.sql(messages_sql.MESSAGES_WITH_VALUE))
    }
    assert all(maybe_seen[msg_seq] for msg_seq in maybe_seen.keys() - unseen.keys())
    assert len(
        {value for msg_seq, value in unseen.items() if maybe_seen[msg_seq]}
    ) <= 0.02 * len(set(unseen.values()))


def test_saved_bloom_filter_is_compact_and_works_without_source_data(spark, tmp_path):
    BloomFilter.build(spark.range(100_000), "id").save(str(tmp_path / "filter"))
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 4 * 100_000
    )
    probe_results = BloomFilter.load(spark, str(tmp_path / "filter")).probe(
        spark.range(200_000), "id", "maybe"
    )
    hit_counts = dict(
        collect_rows(
            probe_results.groupBy(F.col("id") < 100_000).agg(F.count_if("maybe"))
        )
    )
    assert hit_counts[True] == 100_000 and hit_counts[False] < 300


def test_probing_does_not_shuffle_saved_bloom_filter(spark, tmp_path):
    bloom_filter = BloomFilter.build(spark.range(2_200_000), "id").save(
        str(tmp_path / "filter")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        candidates = bloom_filter.possible_values(
            spark.range(3000).selectExpr("id % 1000 AS id"), "id"
        )
        plan = executed_plan(candidates)
        assert candidates.count() == 1000
    assert (
        "SelectedBucketsCount: 3 out of 3" in plan
        and plan.count("Exchange hashpartitioning(block") == 1
    )


def test_loading_missing_bloom_filter_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        BloomFilter.load(spark, str(tmp_path / "missing"))


def test_approx_heavy_ips_within_error_bounds(spark, tables):
    exact_counts = dict(
        collect_rows(
            tables.sql(
                "SELECT ip, count(*) FROM logins WHERE ip IS NOT NULL GROUP BY ip"
            )
        )
    )
    total = sum(exact_counts.values())
    estimates = dict(collect_rows(accounts.approx_heavy_ips(spark, tables.path)))
    assert {
        ip for ip, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    assert all(
        abs(estimate - exact_counts[ip]) <= 0.001 * total <= exact_counts[ip]
        for ip, estimate in estimates.items()
    )


def test_finds_heavy_hitters_at_threshold_among_unique_values(spark):
    values = spark.range(0, 500_000, 1, 16).selectExpr(
        "if(id % 500 = 0, -1, if(id % 1002 = 1, -2, id)) AS value"
    )
    assert dict(
        collect_rows(find_heavy_hitters(values, "value", 0.002))
    ) == pytest.approx({-1: 1000}, abs=250)


def test_approx_delivery_lag_quantiles_within_rank_error_bounds(spark, tables):
    lags_by_line = defaultdict(list)
    for message in tables.records("stop_json"):
        if stop := plain.stop_from_json(message["msg_value"]):
            lags_by_line[stop[2]].append(
                (message["arrived_at"] - stop[3]) // plain.MILLISECOND
            )
    result = collect_rows(stops.approx_delivery_lag(spark, tables.path))
    assert {row[:2] for row in result} == {
        (line, len(lags)) for line, lags in lags_by_line.items()
    }
    for line, count, *estimates in result:
        sorted_lags = sorted(lags_by_line[line])
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            ranks = range(
                bisect_left(sorted_lags, estimate) + 1,
                bisect_right(sorted_lags, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )
