"""Strongly connected components: sets of vertices that are mutually reachable along directed edges.

After trimming sources and sinks, each vertex is assigned a random colour and the minimum colours are
propagated forward and backward. A vertex with the same colour in both directions belongs to the component
of that colour's origin, and an edge between differently coloured vertices cannot be on a cycle. Each iteration
therefore resolves some components and splits the rest into smaller subgraphs (Yan et al., VLDB 2014).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.graph.chains import resolve_chains
from sparksieve.graph.edges import (
    MAX_ITERATIONS,
    ConvergenceError,
    get_distinct_edges,
    join_vertex_values,
)
from sparksieve.operators.relational import with_group_aggregates
from sparksieve.storage.scratch import (
    save,
    save_with_count,
    save_with_metric,
    compute_and_save,
)


def strongly_connected_components(
    edges: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the ``component`` (its minimum id) and ``size`` for each ``id`` in a component of two or more vertices."""
    labels = compute_and_save(
        edges.sparkSession, lambda: _find_components(edges, max_iterations)
    )
    components = with_group_aggregates(
        labels, ["origin"], component=F.min("id"), size=F.count("*")
    )
    return components.filter("size > 1").drop("origin")


def _find_components(edges: DataFrame, max_iterations: int) -> DataFrame:
    """Label each ``id`` on a cycle with its component's representative, ``origin``. May include some singletons."""
    remaining, edge_count = save_with_count(get_distinct_edges(edges))
    resolved_dfs = [remaining.toDF("id", "origin").limit(0)]
    for seed in range(max_iterations):
        if edge_count:
            remaining, edge_count = save_with_count(_trim_sources_and_sinks(remaining))
        if not edge_count:
            return reduce(DataFrame.union, resolved_dfs)
        colours = _propagate_colours(remaining, seed, max_iterations)
        resolved_dfs.append(colours.filter("above = below").select("id", "above"))
        unresolved = colours.filter("above != below").selectExpr(
            "id", "struct(above, below)"
        )
        same_colour_edges = join_vertex_values(remaining, unresolved).filter(
            "src_value = dst_value"
        )
        remaining, edge_count = save_with_count(same_colour_edges.select("src", "dst"))
    raise ConvergenceError(
        f"cycles were still unresolved after {max_iterations} iterations"
    )


def _build_bidirectional_graph(edges: DataFrame) -> DataFrame:
    """Return the disjoint union of the graph and its reverse, with structs of ``id`` and ``forward`` as vertices."""
    forward_edge = "struct(struct(src AS id, true AS forward) AS src, struct(dst AS id, true AS forward) AS dst)"
    backward_edge = "struct(struct(dst AS id, false AS forward) AS src, struct(src AS id, false AS forward) AS dst)"
    return edges.selectExpr(f"inline(array({forward_edge}, {backward_edge}))")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Remove sources and the in-degree-1 chains that start at them, and likewise sinks in the reverse direction."""
    incoming = _build_bidirectional_graph(edges).selectExpr(
        "stack(2, dst, src, src, NULL) AS (vertex, way)"
    )
    in_degrees = save(
        incoming.groupBy("vertex").agg(
            F.count("way").alias("ways"), F.min("way").alias("way")
        )
    )
    sources = in_degrees.filter("ways = 0").select("vertex")
    chains = resolve_chains(in_degrees.filter("ways = 1").select("vertex", "way"))
    to_remove = sources.union(chains.join(sources.toDF("end"), "end").select("id"))
    to_remove = save(to_remove.select("vertex.id"))
    return edges.join(to_remove.toDF("src"), "src", "left_anti").join(
        to_remove.toDF("dst"), "dst", "left_anti"
    )


def _propagate_colours(edges: DataFrame, seed: int, max_iterations: int) -> DataFrame:
    """For each ``id``, find the minimum-colour vertex that reaches it (``above``) and that it reaches (``below``).

    Any vertex that reaches a colour's origin also reaches every vertex of that colour, so shortcut edges
    update them all at once. A colour thus traverses a long cycle in a logarithmic number of iterations.
    """
    bidirectional_edges = _build_bidirectional_graph(edges)
    vertices = bidirectional_edges.selectExpr(
        "explode(array(src, dst)) AS vertex"
    ).distinct()
    initial_colour = (
        f"struct(xxhash64({seed}, vertex.id) AS rank, vertex.id AS origin) AS colour"
    )
    colours = save(vertices.selectExpr("vertex", initial_colour, "true AS changed"))
    for _ in range(max_iterations):
        shortcuts = colours.selectExpr(
            "struct(colour.origin AS id, vertex.forward AS forward) AS src",
            "vertex AS dst",
        )
        messages = bidirectional_edges.union(shortcuts).join(
            colours.selectExpr("vertex AS src", "colour"), "src"
        )
        messages = messages.selectExpr("dst AS vertex", "colour", "true AS changed")
        current = colours.withColumn("changed", F.lit(False))
        min_colours = (
            current.union(messages)
            .groupBy("vertex")
            .agg(F.min(F.struct("colour", "changed")).alias("best"))
        )
        colours, changed_count = save_with_metric(
            min_colours.select("vertex", "best.*"), F.count_if("changed")
        )
        if not changed_count:
            forward_origin, backward_origin = (
                F.expr(f"min(colour.origin) FILTER (WHERE {negation} vertex.forward)")
                for negation in ("", "NOT")
            )
            return save(
                colours.groupBy("vertex.id").agg(
                    forward_origin.alias("above"), backward_origin.alias("below")
                )
            )
    raise ConvergenceError(
        f"colours were still spreading after {max_iterations} iterations"
    )
