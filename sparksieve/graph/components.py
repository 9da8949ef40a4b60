"""Two connected components algorithms with identical results. Both run entirely as DataFrame jobs."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.graph.chains import resolve_chains
from sparksieve.graph.edges import (
    MAX_ITERATIONS,
    ConvergenceError,
    add_reverse_edges,
    get_vertex_ids,
    links,
)
from sparksieve.operators.relational import filter_not_null
from sparksieve.storage.scratch import (
    save,
    save_with_count,
    save_with_metric,
    compute_and_save,
)

METHODS = ("star", "propagation")
# A vertex with more edges than this is a hub; its edges are split across tasks to mitigate skew.
HUB_EDGE_THRESHOLD = 1_000_000
_MAX_HUBS = 200_000

_log = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame,
    method: str = "star",
    max_iterations: int = MAX_ITERATIONS,
    hub_edges: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Label each endpoint ``id`` with its ``component``: the minimum reachable id, ignoring edge direction.

    ``star``
        Alternates large-star and small-star steps (Kiveris et al., SoCC 2014). Each iteration takes two
        shuffles and one table write, which also provides the convergence check. This is the faster method.
    ``propagation``
        Merges every vertex into its minimum neighbour, collapsing whole chains by pointer jumping
        (Shiloach and Vishkin, 1982), then repeats on the contracted graph.

    Edges with a null endpoint are ignored. Raises ``ConvergenceError`` instead of returning partial results.
    """
    edges = filter_not_null(edges.select("src", "dst"), "src", "dst")
    algorithms = {
        "star": lambda: _run_star_contraction(edges, max_iterations, hub_edges),
        "propagation": lambda: _run_label_propagation(edges, max_iterations),
    }
    if method not in algorithms:
        raise ValueError(f"method must be one of {', '.join(METHODS)}")
    return compute_and_save(edges.sparkSession, algorithms[method])


def _with_min_neighbour(edges: DataFrame, max_edges: int, hub_edges: int) -> DataFrame:
    """Deduplicate edges and add the minimum neighbour of ``src`` as ``least``. ``max_edges`` bounds the edge count.

    To avoid shuffling all of a hub's edges into one task, its minimum neighbour is aggregated and
    broadcast, and its edges are salted with their input partition id.
    """
    hub_edges = max(hub_edges, max_edges // _MAX_HUBS)
    degrees = edges.groupBy("src").agg(
        F.count("*").alias("degree"), F.min("dst").alias("hub_least")
    )
    hubs = degrees.filter(
        (F.col("degree") > hub_edges) & F.lit(max_edges > hub_edges)
    ).drop("degree")
    salt = F.when(F.col("hub_least").isNotNull(), F.spark_partition_id())
    salted_edges = edges.join(F.broadcast(hubs), "src", "left").withColumn(
        "share", salt
    )

    window = Window.partitionBy("src", "share").orderBy("dst")
    min_neighbour = F.coalesce("hub_least", F.first("dst").over(window)).alias("least")
    is_duplicate = F.lag("dst").over(window).eqNullSafe(F.col("dst")).alias("is_repeat")
    return salted_edges.select(*edges.columns, min_neighbour, is_duplicate).filter(
        "NOT is_repeat"
    )


def _run_star_contraction(
    edges: DataFrame, max_iterations: int, hub_edges: int
) -> DataFrame:
    initial_edges, edge_count = save_with_count(
        edges.selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
    )
    oriented_edges = initial_edges.filter("src != dst")
    for iteration in range(max_iterations):
        large_star = _with_min_neighbour(
            add_reverse_edges(oriented_edges), 2 * edge_count, hub_edges
        ).filter("dst > src")
        large_star = large_star.selectExpr(
            "dst AS src", "least(src, least) AS dst", "least < src AS moved"
        )
        small_star = _with_min_neighbour(large_star, edge_count, hub_edges).selectExpr(
            "if(dst = least, src, dst) AS src",
            "least AS dst",
            "moved OR dst != least AS moved",
        )
        small_star, (edge_count, changed_count) = save_with_metric(
            small_star, F.expr("struct(count(*), count_if(moved))")
        )
        oriented_edges = small_star.drop("moved")
        _log.info(
            "iteration %d moved %d of %d links",
            iteration + 1,
            changed_count,
            edge_count,
        )
        if not changed_count:
            stars = add_reverse_edges(
                oriented_edges.union(initial_edges.filter("src = dst"))
            )
            return (
                stars.groupBy("src")
                .agg(F.least("src", F.min("dst")))
                .toDF("id", "component")
            )
    raise ConvergenceError(
        f"components were still merging after {max_iterations} iterations"
    )


def _apply_vertex_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each vertex id in ``column`` with the id it was merged into, if any."""
    joined = df.join(merges.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )


def _run_label_propagation(edges: DataFrame, max_iterations: int) -> DataFrame:
    edges = save(edges)
    remaining, merge_history = links(edges), []
    for _ in range(max_iterations):
        merges = resolve_chains(remaining.groupBy("dst").agg(F.min("src"))).select(
            "id", "end"
        )
        merge_history.append(merges)
        remaining, edge_count = save_with_count(
            links(
                _apply_vertex_merges(
                    _apply_vertex_merges(remaining, "src", merges), "dst", merges
                )
            )
        )
        if not edge_count:
            # The merge tables shrink with each iteration, so compose them in reverse order.
            labels = merge_history.pop()
            for earlier_merges in reversed(merge_history):
                labels = save(
                    _apply_vertex_merges(earlier_merges, "end", labels).union(labels)
                )
            return _apply_vertex_merges(
                get_vertex_ids(edges).withColumn("component", F.col("id")),
                "component",
                labels,
            )
    raise ConvergenceError(
        f"components were still merging after {max_iterations} iterations"
    )
