"""Multi-source shortest paths to all reachable vertices, ignoring edge direction.

Each job advances the search frontier to the next branching vertex. Chains of degree-2 vertices are
contracted into a single weighted edge, so their length does not add search iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.graph.chains import resolve_chains
from sparksieve.graph.edges import (
    join_vertex_values,
    add_reverse_edges,
    links,
    count_neighbours,
)
from sparksieve.storage.scratch import save, save_with_metric, compute_and_save


def find_max_degree_vertex(edges: DataFrame) -> DataFrame:
    """Return the ``id`` with the most neighbours, breaking ties by lowest id. Empty if no vertex has a neighbour."""
    return (
        count_neighbours(links(edges))
        .orderBy(F.desc("neighbours"), "id")
        .limit(1)
        .select("id")
    )


def _contract_paths(adjacency: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each edge from ``src`` to the next branching, leaf or source vertex (``dst``), with its ``length``."""
    degrees = adjacency.groupBy("src").agg(
        F.count("*").alias("ways"), F.min("dst").alias("a"), F.max("dst").alias("b")
    )
    interior_vertices = degrees.filter("ways = 2").join(
        sources.toDF("src"), "src", "left_anti"
    )
    transitions = interior_vertices.selectExpr(
        "src AS middle", "stack(2, a, b, b, a) AS (entry, exit)"
    )
    chains = resolve_chains(
        transitions.selectExpr(
            "struct(entry AS src, middle AS dst)", "struct(middle AS src, exit AS dst)"
        )
    )
    extended = adjacency.join(
        chains.selectExpr("id.*", "end.dst AS junction", "length"),
        ["src", "dst"],
        "left",
    )
    return save(
        extended.selectExpr(
            "src", "coalesce(junction, dst) AS dst", "1 + coalesce(length, 0) AS length"
        )
    )


def _compute_distances(contracted_edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute distances from ``sources`` by relaxing the contracted edges until no distance improves."""
    distances = sources.selectExpr("id", "0L AS hops", "true AS changed")
    changed_count = 1
    while changed_count:
        candidates = contracted_edges.join(
            distances.filter("changed").selectExpr("id AS dst", "hops"), "dst"
        )
        candidates = candidates.selectExpr(
            "src AS id", "hops + length AS hops", "NULL AS held"
        )
        shortest = candidates.union(
            distances.selectExpr("id", "hops", "hops AS held")
        ).groupBy("id")
        shortest = shortest.agg(
            F.min("hops").alias("hops"),
            F.expr("min(hops) IS DISTINCT FROM min(held) AS changed"),
        )
        distances, changed_count = save_with_metric(shortest, F.count_if("changed"))
    return distances.selectExpr("id", "int(hops) AS hops")


def shortest_hops(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` and the lowest predecessor ``via_id`` for each ``id`` reachable from ``sources`` (unique ids)."""

    def compute_shortest_paths() -> DataFrame:
        adjacency = add_reverse_edges(save(links(edges)))
        source_ids = save(sources.select("id"))
        distances = _compute_distances(
            _contract_paths(adjacency, source_ids), source_ids
        )
        predecessors = join_vertex_values(adjacency, distances).filter(
            "dst_value = src_value - 1"
        )
        return distances.join(
            predecessors.groupBy("src").agg(F.min("dst")).toDF("id", "via_id"),
            "id",
            "left",
        )

    return compute_and_save(edges.sparkSession, compute_shortest_paths)
