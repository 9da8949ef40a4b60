"""Tests for physical plan properties that only matter on large or skewed data."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sparksieve.graph.fanout import Fanout
from sparksieve.operators.messages import read_json_messages
from sparksieve.operators.ordering import (
    list_member_pages,
    list_members,
    sort_and_repeat,
    sort_balanced,
    sort_with_rank,
)
from sparksieve.operators.relational import first_per_key, with_group_aggregates
from sparksieve.operators.similarity import find_similar_sets
from sparksieve.plans import accounts
from sparksieve.schemas import STOP_MESSAGE
from sparksieve.session import temporary_settings
from sparksieve.sources.tables import load_table
from tests.support.tables import (
    assert_same_rows,
    executed_plan,
    create_df,
    collect_rows,
)

# Lower the thresholds so that Spark plans a few megabytes of data as it would terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark, as_if_large):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )


def test_group_aggregates_use_skew_join(skewed):
    assert "skew=true" in executed_plan(
        with_group_aggregates(skewed, ["key"], rows=F.count("*"))
    )


def test_first_per_key_limits_rows_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in executed_plan(
        first_per_key(skewed, ["key"], "id")
    )


def test_balanced_sort_spreads_hot_key_across_partitions(skewed):
    result = (
        sort_balanced(skewed, "key")
        .select("key", F.spark_partition_id().alias("partition"))
        .toPandas()
    )
    assert result["key"].is_monotonic_increasing
    assert result["partition"].value_counts(normalize=True).max() < 0.2


def test_sort_and_repeat_spreads_copies_across_partitions(spark, as_if_large):
    counts_df = create_df(
        spark,
        [("b", 2_500_001), (None, 16), ("a", 17), ("c", 1)],
        "key string, copies long",
    )
    result = (
        sort_and_repeat(counts_df, ["key"], "copies")
        .withColumn("partition", F.spark_partition_id())
        .toArrow()
    )
    assert result["key"].to_pylist() == [None] * 16 + ["a"] * 17 + ["b"] * 2_500_001 + [
        "c"
    ]
    assert result["partition"].to_pandas().value_counts(normalize=True).max() < 0.45


def test_fanout_spreads_high_degree_vertex_across_partitions(spark, skewed):
    with Fanout(
        skewed.selectExpr("key AS src", "id AS dst"), edges_per_salt=500
    ) as fanout:
        received_df = fanout.send(spark.range(5000).selectExpr("id", "id AS sender"))
        assert_same_rows(received_df, collect_rows(skewed))
        assert (
            received_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 0.2 * skewed.count()
        )


def test_ranks_are_global_across_range_partitions(skewed):
    ranked = sort_with_rank(skewed, ["key"], "place").toPandas()
    assert (ranked["place"] == ranked["key"].rank(method="min")).all()


def test_member_lists_are_merged_across_range_partitions(spark, as_if_large):
    names = [None, *[f"n{i % 700}" for i in range(3000)]]
    members_df = create_df(
        spark, [(1, name) for name in names] + [(2, None)], "team int, name string"
    )
    assert_same_rows(
        list_members(members_df, "team", "name"),
        [(1, 3001, ", ".join(sorted(names[1:]))), (2, 1, "")],
    )


def test_pagination_spans_range_partitions(skewed):
    members = defaultdict(list)
    for name, key in sorted((str(row_id), key) for row_id, key in collect_rows(skewed)):
        members[key].append(name)
    pages = [
        (key, i, names[i : i + 70])
        for key, names in members.items()
        for i in range(0, len(names), 70)
    ]
    expected = [
        (key, offset // 70 + 1, len(names), ", ".join(names))
        for key, offset, names in pages
    ]
    assert_same_rows(
        list_member_pages(
            skewed.selectExpr("key", "string(id) AS id"), "key", "id", 70
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "min_size", "max_ranked"), [(0.6, 3, 99), (0.3, 1, 5), (1.0, 2, 99)]
)
def test_similar_sets_match_brute_force_jaccard(spark, threshold, min_size, max_ranked):
    rng = random.Random(5)
    sets = [
        set(rng.choices(range(30), range(30, 0, -1), k=rng.randint(1, 12)))
        for _ in range(300)
    ]
    members_df = create_df(
        spark,
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        "owner long, item long",
    )
    eligible_sets = [
        (owner, items) for owner, items in enumerate(sets) if len(items) >= min_size
    ]
    scored_pairs = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(eligible_sets, 2)
    ]
    similar_df = find_similar_sets(
        members_df, "owner", "item", threshold, min_size, max_ranked
    )
    assert_same_rows(
        similar_df, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


def test_item_shared_by_all_sets_does_not_cause_join_explosion(spark):
    """Joining on the item shared by every set (e.g. a gateway IP) would produce five billion pairs."""
    members_df = spark.range(100_000).selectExpr(
        "id", "explode(array(-1, 2 * (id div 2), 2 * (id div 2) + 1)) AS item"
    )
    assert find_similar_sets(members_df, "id", "item", 0.6, 3).count() == 50_000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = executed_plan(accounts.gender_counts(spark, sample_tables.path))
    assert "PushedFilters: [IsNotNull(street_number)]" in plan
    assert "ReadSchema: struct<gender:string,street_number:int>" in plan


def test_filtering_messages_does_not_repeat_json_parsing(spark, sample_tables):
    parsed = read_json_messages(
        load_table(spark, sample_tables.path, "stop_json"), STOP_MESSAGE
    )
    assert executed_plan(parsed.success.where("trainId > 0")).count("from_json(") == 1
