"""Test embedding deduplication and nearest-neighbour search against brute-force references."""

import math

import numpy as np
import pytest

from sparksieve.llm import queries
from sparksieve.llm.arrays import sizes_to_offsets
from sparksieve.llm.embedding_dedup import dedup_embeddings, estimate_required_passes
from sparksieve.llm.multi_index import CellLayout, MultiIndex
from sparksieve.llm.quantiser import Quantiser
from tests.llm.support import with_conflicting_columns
from tests.support import plain
from tests.support.tables import Tables, assert_same_rows, create_df, collect_rows

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def reference_groups(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = plain.components(np.argwhere(adjacency).tolist())
    return [
        (row, adjacency[row].sum() - 1, components[row], components[row] == row)
        for row in range(len(vectors))
    ]


def reference_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        nearest = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        yield from (
            (query_id, rank, row, scores[row]) for rank, row in enumerate(nearest, 1)
        )


def compute_recall(actual, vectors, query_ids, k):
    actual, expected = sorted(actual), list(reference_neighbours(vectors, query_ids, k))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], abs=1e-12
    )
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_dedup_handles_pairs_chains_duplicates_and_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 24))
    angles = np.arange(12) * 0.17
    parts = [
        base_vectors,
        base_vectors[:150] + rng.normal(0, 0.19, (150, 24)),
        base_vectors[200] + rng.normal(0, 0.11, (400, 24)),
        base_vectors[[202] * 50] * rng.choice([1, 2], (50, 1)),
        np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)]),
    ]
    vectors = np.concatenate(parts)
    labels = np.where(np.arange(len(vectors)) < 750, np.arange(len(vectors)) % 2, 0)
    vectors_df = create_vectors_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    assert_same_rows(
        dedup_embeddings(vectors_df, window=64, tile_rows=50),
        reference_groups(vectors, labels),
    )


def test_dedup_runs_extra_passes_for_anisotropic_embeddings(spark):
    rng = np.random.default_rng(4)
    base_vectors = 1 + rng.normal(0, 0.26, (1500, 64))
    vectors = np.concatenate(
        [base_vectors, base_vectors[:500] + rng.normal(0, 0.17, (500, 64))]
    )
    vectors_df = create_vectors_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    expected = {
        row for row in reference_groups(vectors, np.zeros(len(vectors))) if row[1]
    }
    actual = {
        row
        for row in collect_rows(dedup_embeddings(vectors_df, window=64, miss_rate=0.02))
        if row[1]
    }
    assert actual <= expected and len(actual) >= 0.93 * len(expected) > 900


def test_invalid_or_incomparable_vectors_are_not_matched(spark):
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_VECTORS * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    duplicate_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, -0.0], 1),
        (None, [1e-200, 0.0], 1),
        (31, [1e200, 1e198], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicate_rows
    ]
    assert_same_rows(
        dedup_embeddings(create_vectors_df(spark, unmatched_rows + duplicate_rows)),
        expected,
    )


def test_required_passes_increase_with_row_count():
    passes = [
        estimate_required_passes(row_count, 0.98, 512, 1e-4)
        for row_count in (0, 500, 10**4, 10**7, 10**10)
    ]
    assert passes[:2] == [1, 1] and passes[1] < passes[2] < passes[3] < passes[4] < 60


def test_traverse_visits_all_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(1)
    quantiser = Quantiser(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    centroids = [
        np.concatenate([first, second])
        for first in quantiser.first
        for second in quantiser.second
    ]
    assert (
        list(quantiser.traverse(query))
        == np.argsort(-np.array(centroids) @ query).tolist()
    )


@pytest.mark.parametrize("candidates", [1, 30, 10_000])
def test_probe_distance_threshold_selects_exactly_the_visited_cells(candidates):
    rng = np.random.default_rng(3)
    quantiser = Quantiser(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    sizes = rng.integers(0, 6, quantiser.cell_count)
    order = np.array([cell for cell in quantiser.traverse(query) if sizes[cell]])
    visited = order[: np.searchsorted(sizes[order].cumsum(), candidates) + 1]

    blocks, max_distance = CellLayout(
        quantiser, sizes_to_offsets(sizes), block_rows=4
    ).probe(query, candidates)
    within_threshold = np.add.outer(*quantiser.distances(query)).ravel() <= max_distance
    assert set(np.flatnonzero(within_threshold & (sizes > 0))) == set(visited)
    assert set(blocks) == set(np.flatnonzero(np.repeat(within_threshold, sizes)) // 4)


def test_recall_on_embeddings_table(spark, data_dir):
    tables = Tables(data_dir / "sf0.1")
    records = sorted(tables.records("embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in records])
    actual = collect_rows(queries.nearest_neighbours(spark, tables.path))
    assert compute_recall(actual, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_generalises_beyond_samples_with_varying_norms_and_cell_skew(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 15))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 15)
    )
    vectors *= rng.uniform(0.5, 1.5, (3000, 1))
    vectors[::3] = 5 * vectors[0]
    vectors_df = create_vectors_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index = MultiIndex.build(vectors_df, sample_rows=1000, block_rows=300)
    assert (
        max(count for _, count in collect_rows(index.entries.groupBy("block").count()))
        < 400
    )
    actual = collect_rows(
        index.search(
            vectors_df.filter("vec_id % 5 = 0"),
            10,
            calibration_queries=150,
            queries_per_task=200,
        )
    )
    assert compute_recall(actual, vectors, range(0, 3000, 5), 10) >= 0.9
    assert [row[2] for row in sorted(actual)[:10]] == list(range(3, 33, 3))


def test_search_prunes_duplicate_vectors_before_reranking(spark, monkeypatch):
    vectors = np.random.default_rng(6).integers(-9, 10, (900, 6)).astype(float)
    vectors[::3] = 20
    vectors_df = create_vectors_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index = MultiIndex.build(vectors_df, block_rows=100)
    original_rerank = MultiIndex._rerank
    duplicate_counts = []

    def rerank_spy(self, *args):
        duplicate_counts.append(self.entries.filter("vec_id % 3 = 0").count())
        return original_rerank(self, *args)

    monkeypatch.setattr(MultiIndex, "_rerank", rerank_spy)
    neighbours_df = index.search(vectors_df.filter("vec_id % 4 = 0"), 5, recall=1)
    assert_same_rows(neighbours_df, reference_neighbours(vectors, range(0, 900, 4), 5))
    assert index.entries.count() == 900 and duplicate_counts == [6]


def test_search_ignores_invalid_vectors(spark):
    valid_vectors = [[1.0, 0.0], [1.0, 0.0], [-3.0, 1.0], [0.5, 2.0]]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(
            [*valid_vectors, *INVALID_VECTORS, [1.0, 2.0, 3.0]]
        )
    ]
    vectors_df = create_vectors_df(spark, [*rows, rows[0], (None, [1.0, 1.0], None)])
    assert_same_rows(
        MultiIndex.build(vectors_df).search(vectors_df, 20),
        reference_neighbours(np.array(valid_vectors), range(4), 20),
    )


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    vectors = np.random.default_rng(5).normal(size=(300, 5))
    vectors_df = create_vectors_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    index = MultiIndex.build(vectors_df, block_rows=100)
    index.save(str(tmp_path / "index"))
    assert_same_rows(
        MultiIndex.load(spark, str(tmp_path / "index")).search(vectors_df, 3),
        collect_rows(index.search(vectors_df, 3)),
    )
