"""Test source mixing against a reference water-filling algorithm, and check that its schedule is balanced."""

import random
from collections import Counter, defaultdict

import pytest

from sparksieve.llm import queries
from sparksieve.llm.mixing import compute_golden_ratio_stride, mix_sources
from sparksieve.session import temporary_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    uses_python_workers,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, create_df, collect_rows


def create_docs_df(spark, docs):
    return create_df(spark, docs, "doc_id long, text string, source string")


def reference_targets(sizes, weights):
    targets = {}
    remaining_budget = sum(sizes.values())
    while unallocated_sources := sizes.keys() - targets.keys():
        level = remaining_budget / sum(
            weights[source] for source in unallocated_sources
        )
        capped = {
            source: 3 * sizes[source]
            for source in unallocated_sources
            if level * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: level * weights[source] for source in unallocated_sources
        }
        remaining_budget -= sum(capped.values())
    return targets


def assert_mix_matches_targets(usage_df, docs):
    doc_sizes = Counter()
    source_sizes = Counter()
    sampled_words = Counter()
    for doc_id, text, source in docs:
        doc_sizes[doc_id, source] += len(split_words(text))
        source_sizes[source] += len(split_words(text))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        source_sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    actual = usage_df.collect()
    assert len(actual) == len(doc_sizes)
    for row in actual:
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id, row.source],
            source_sizes[row.source],
        )
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        assert (
            not row.size
            or abs(row.taken / row.size - row.target / row.source_size) <= 1
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_each_source_meets_its_target(spark, sample_tables):
    usage_df = queries.source_mix(spark, sample_tables.path)
    assert not uses_python_workers(usage_df)
    assert_mix_matches_targets(
        usage_df,
        [
            (doc["doc_id"], doc["text"], doc["source"])
            for doc in sample_tables.records("documents")
        ],
    )


def test_handles_edge_case_rows_and_capped_sources(spark):
    docs = [(*row, "hot") for row in EDGE_CASE_ROWS] + [
        (20, "", "Empty"),
        (21, "a b c", None),
        (21, "w " * 3000, "😀"),
    ]
    docs += [(30, "w " * 5000, "￿"), (31, "w " * 9000, "é"), (None, "x y", None)]
    assert_mix_matches_targets(
        mix_sources(
            with_conflicting_columns(create_docs_df(spark, docs)), (5, 2, 1)
        ).usage(),
        docs,
    )


def test_handles_many_sources_with_skewed_sizes(spark):
    docs = [(i, "w " * (3000 // (i + 1) - 3), f"host{i}") for i in range(1000)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_mix_matches_targets(
            mix_sources(create_docs_df(spark, docs), (5, 2, 1)).usage(), docs
        )


@pytest.mark.parametrize(
    ("weights", "share", "taken"),
    [((0,), 1, (0, 0)), ((1,), 0, (0, 0)), ((1, 0), 9, (6, 0))],
)
def test_handles_zero_or_infeasible_budgets(spark, weights, share, taken):
    usage_df = mix_sources(
        create_docs_df(spark, [(0, "a b", "x"), (1, "c", "y")]), weights, share
    ).usage()
    assert_same_rows(usage_df.select("doc_id", "taken"), enumerate(taken))


def test_schedule_is_deterministic_and_every_prefix_is_balanced(spark):
    rng = random.Random(0)
    weights = {"a": 6, "b": 3, "c": 1}
    docs_df = create_docs_df(
        spark, [(i, "w " * rng.randrange(90), "abcd"[i % 4]) for i in range(800)]
    )
    spans = collect_rows(
        mix_sources(docs_df, weights, block_words=16).spans.select(
            "slot", "offset", "source", "words", "doc_id"
        )
    )
    rerun_df = mix_sources(docs_df.repartition(5), weights, block_words=16).spans
    assert_same_rows(
        rerun_df.select("slot", "offset", "source", "words", "doc_id"), spans
    )

    slot_sizes = Counter()
    sources_by_slot = defaultdict(set)
    for slot, offset, source, count, _ in sorted(spans):
        assert offset == slot_sizes[slot]
        slot_sizes[slot] += count
        sources_by_slot[slot].add(source)
    assert (
        list(slot_sizes) == list(range(len(slot_sizes)))
        and sum(count != 16 for count in slot_sizes.values()) <= 3
    )
    running_counts = Counter()
    for slot, (source,) in sources_by_slot.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * weight / 10) < 5
            for name, weight in weights.items()
        )


def test_upsamples_and_downsamples_whole_documents(spark):
    docs = [(doc_id, "one two", "big") for doc_id in range(20)] + [
        (None, "a b c", None),
        (30, "", None),
    ]
    input_df = with_conflicting_columns(create_docs_df(spark, docs))
    mixed_df = mix_sources(input_df, {"big": 1, None: 1}).documents(input_df)
    assert mixed_df.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert Counter(collect_rows(mixed_df.select("text", "_key"))) == {
        ("a b c", "extra"): 3,
        ("one two", "extra"): 17,
    }


def test_golden_ratio_stride_visits_every_slot():
    for num_slots in range(1, 300):
        stride = compute_golden_ratio_stride(num_slots)
        assert sorted(slot * stride % num_slots for slot in range(num_slots)) == list(
            range(num_slots)
        )
