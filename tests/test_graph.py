"""Test graph algorithms against plain Python reference implementations, on the test tables and pathological graphs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparksieve.functions.text import java_string_hash
from sparksieve.graph.chains import resolve_chains
from sparksieve.graph.components import METHODS, connected_components
from sparksieve.graph.cycles import strongly_connected_components
from sparksieve.graph.edges import ConvergenceError
from sparksieve.graph.hops import shortest_hops
from sparksieve.graph.property_graph import Graph, IdCollisionError
from sparksieve.plans import companies
from tests.support import plain
from tests.support.tables import assert_same_rows, create_df, collect_rows


def random_pairs(seed, num_vertices, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]


def path(vertices):
    return list(zip(vertices, vertices[1:]))


def create_edges_df(spark, pairs, id_type="long"):
    return create_df(spark, pairs, f"src {id_type}, dst {id_type}")


def suit_pairs(tables):
    return [
        (lawsuit["src_id"], lawsuit["dst_id"]) for lawsuit in tables.records("suits")
    ]


def name_pairs(tables):
    objects = [
        plain.json_object(line["raw_line"]) or {}
        for line in tables.records("suit_lines")
    ]
    pairs = [(obj.get("source"), obj.get("target")) for obj in objects]
    return [pair for pair in pairs if all(isinstance(name, str) for name in pair)]


@pytest.mark.parametrize("method", METHODS)
def test_connected_components_match_reference(spark, method):
    star_edges = [(999, leaf) for leaf in range(900, 990)]
    pairs = [
        *random_pairs(1, 300, 200),
        *star_edges,
        *path(random.Random(2).sample(range(500, 560), 60)),
        (-5, -5),
        (-6, None),
    ]
    assert_same_rows(
        connected_components(create_edges_df(spark, pairs), method),
        plain.components(pairs).items(),
    )


@pytest.mark.parametrize("method", METHODS)
def test_connected_components_converge_quickly_on_ascending_path(spark, method):
    pairs = path([f"v{number:04d}" for number in range(500)]) + [("a", "b")]
    labels_df = connected_components(
        create_edges_df(spark, pairs, "string"), method, max_iterations=20
    )
    assert_same_rows(labels_df, plain.components(pairs).items())


def test_splitting_hubs_across_tasks_preserves_components(spark):
    star_edges = [
        (hub, leaf) for hub in (500, 750, 999) for leaf in range(hub % 7 + 501, 990, 7)
    ]
    pairs = [
        *random_pairs(5, 200, 180),
        *star_edges,
        *star_edges,
        *path(range(2000, 2040)),
        *[(3001, 3000)] * 30,
    ]
    edges_df = create_edges_df(spark, pairs).repartition(5)
    assert_same_rows(
        connected_components(edges_df, hub_edges=3), plain.components(pairs).items()
    )


@pytest.mark.parametrize("method", METHODS)
def test_connected_components_raise_if_not_converged(spark, method):
    with pytest.raises(ConvergenceError):
        connected_components(
            create_edges_df(spark, path(random.Random(6).sample(range(100), 100))),
            method,
            1,
        )


def test_resolve_chains_finds_terminal_vertices_and_excludes_cycles(spark):
    pairs = [*path(range(41)), (50, 20), *path([60, 61, 62, 60]), (63, 60), (70, 70)]
    expected = [(vertex, 40, 40 - vertex) for vertex in range(40)] + [(50, 40, 21)]
    assert_same_rows(resolve_chains(create_edges_df(spark, pairs)), expected)


@pytest.mark.parametrize(("id_type", "convert"), [("long", int), ("string", str)])
def test_scc_separates_linked_cycles(spark, id_type, convert):
    linked_cycles = path([100, 101, 102, 100, 103, 104, 103, 105])
    pairs = [
        tuple(map(convert, pair)) for pair in random_pairs(3, 25, 55) + linked_cycles
    ]
    assert_same_rows(
        strongly_connected_components(create_edges_df(spark, pairs, id_type)),
        plain.cycle_groups(pairs),
    )


def test_scc_converges_quickly_on_long_cycle_chain_and_hub(spark):
    star_edges = [
        pair
        for leaf in range(2001, 2200)
        for pair in [(2000, leaf), (leaf, 2000)][: 1 + leaf % 2]
    ]
    pairs = [
        *path([*range(400), 0]),
        *path([0, *range(1000, 1040), 2000]),
        *path(range(3000, 3040)),
        *star_edges,
    ]
    assert_same_rows(
        strongly_connected_components(create_edges_df(spark, pairs), max_iterations=40),
        plain.cycle_groups(pairs),
    )


def test_components_of_many_small_disjoint_graphs(spark):
    pairs = [
        (20 * seed + a, 20 * seed + b)
        for seed in range(300)
        for a, b in random_pairs(seed, 20, 1 + seed % 45)
    ]
    edges_df = create_edges_df(spark, pairs)
    assert_same_rows(connected_components(edges_df), plain.components(pairs).items())
    assert_same_rows(strongly_connected_components(edges_df), plain.cycle_groups(pairs))


def test_page_rank(spark, tables):
    scores = dict(collect_rows(companies.company_pagerank(spark, tables.path)))
    assert scores == pytest.approx(plain.page_rank(suit_pairs(tables), 10), rel=1e-10)


def test_communities(spark, tables):
    labels = plain.communities(suit_pairs(tables), 5)
    sizes = Counter(labels.values())
    expected = [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    assert_same_rows(companies.company_communities(spark, tables.path), expected)


def reference_hops(adjacency, source):
    distances = plain.distances(adjacency, source)
    return [
        (
            vertex,
            hops,
            min(
                (
                    neighbour
                    for neighbour in adjacency[vertex]
                    if distances[neighbour] == hops - 1
                ),
                default=None,
            ),
        )
        for vertex, hops in distances.items()
    ]


def test_hops(spark, tables):
    adjacency = plain.neighbours(suit_pairs(tables))
    source = max(sorted(adjacency), key=lambda vertex: len(adjacency[vertex]))
    assert_same_rows(
        companies.company_hops(spark, tables.path), reference_hops(adjacency, source)
    )


@pytest.mark.parametrize("length", [5000, 9])
def test_shortest_hops_fully_traverses_long_chains(spark, length):
    cycle = path([0, *range(100, 100 + length), 0])
    pairs = [
        *random_pairs(4, 40, 55),
        *cycle,
        *path([0, 50, 51, 52]),
        (0, 1),
        (0, None),
        (60, 61),
        (51, 51),
    ]
    hops_df = shortest_hops(create_edges_df(spark, pairs), spark.range(1))
    assert_same_rows(hops_df, reference_hops(plain.neighbours(pairs), 0))


def test_java_hash_ids(spark, tables):
    ids = {name: plain.java_hash(name) for pair in name_pairs(tables) for name in pair}
    id_counts = Counter(ids.values())
    expected = [(name, hash_id, id_counts[hash_id]) for name, hash_id in ids.items()]
    assert_same_rows(companies.company_hash_ids(spark, tables.path), expected)


def test_hashed_edges_preserve_graph_structure(spark, tables):
    expected_df = create_edges_df(spark, name_pairs(tables), "string").select(
        F.xxhash64("src"), F.xxhash64("dst")
    )
    assert_same_rows(
        companies.hashed_edges(spark, tables.path).drop("type"),
        collect_rows(expected_df),
    )


def test_id_collisions_raise_unless_allowed(spark):
    graph = Graph.from_edges(
        create_df(spark, [("Aa", "BB", "claim")], "src string, dst string, type string")
    )
    with pytest.raises(IdCollisionError, match="2112"):
        graph.with_hashed_ids(java_string_hash)
    assert collect_rows(
        graph.with_hashed_ids(java_string_hash, allow_collisions=True).edges
    ) == [(2112, 2112, "claim")]


def test_saved_graph_preserves_duplicate_edges_and_edge_types(spark, tmp_path):
    edges = [("a", "b", "claim"), ("a", "b", "claim"), ("b", "b", None)]
    folder = str(tmp_path / "graph [1]")
    Graph.from_edges(
        create_df(
            spark, [*edges, ("c", None, None)], "src string, dst string, type string"
        )
    ).save(folder)
    loaded_graph = Graph.load(spark, folder)
    assert_same_rows(loaded_graph.vertices, [("a",), ("b",)])
    assert_same_rows(loaded_graph.edges, edges)
    assert_same_rows(loaded_graph.degrees(), [("a", 2, 0), ("b", 1, 3)])


def test_schema_inference_preserves_edge_endpoints(spark, sample_tables):
    inferred_df = (
        companies.suit_lines_inferred(spark, sample_tables.path)
        .select("source", "target")
        .dropna()
    )
    assert_same_rows(inferred_df, name_pairs(sample_tables))


def test_register_merge_keeps_existing_ids_and_assigns_unused_ids(spark, tables):
    register = sorted(
        tables.records("companies"), key=lambda company: -company["company_id"]
    )
    min_id_by_name = {
        company["company_name"]: company["company_id"] for company in register
    }
    used_ids = {company["company_id"] for company in register} | {
        vertex for pair in suit_pairs(tables) for vertex in pair
    }
    merged = collect_rows(companies.company_register_merge(spark, tables.path))
    names = {name for pair in name_pairs(tables) for name in pair}
    assert Counter(row[:2] for row in merged) == Counter(
        (name, min_id_by_name.get(name)) for name in names
    )
    assert all(
        new_id not in used_ids | {None} if old_id is None else new_id == old_id
        for _, old_id, new_id in merged
    )
    assert len({new_id for *_, new_id in merged}) == len(merged)
