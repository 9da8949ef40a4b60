"""Triangle counting, PageRank and community detection. Duplicate edges and self-loops are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.graph.edges import (
    get_distinct_edges,
    join_vertex_values,
    add_reverse_edges,
    degrees,
    get_vertex_ids,
    links,
    count_neighbours,
)
from sparksieve.graph.fanout import Fanout
from sparksieve.operators.relational import count_by, first_per_key
from sparksieve.storage.scratch import (
    checkpoint,
    checkpoint_with_metric,
    save,
    save_with_metric,
)


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Count ``neighbours`` and ``triangles`` for each ``id`` with at least one neighbour.

    Each edge is oriented towards its higher-degree endpoint, and triangles are found by intersecting
    the adjacency lists of both endpoints. This bounds each list at ``sqrt(2 * edge count)`` entries,
    even for hubs (Suri and Vassilvitskii, WWW 2011).
    """
    undirected_edges = save(links(edges))
    neighbour_counts = save(count_neighbours(undirected_edges))
    oriented_edges = join_vertex_values(undirected_edges, neighbour_counts).selectExpr(
        "if(src_value <= dst_value, src, dst) AS id",
        "if(src_value <= dst_value, dst, src) AS above",
    )
    adjacency_lists = save(
        oriented_edges.groupBy("id").agg(F.collect_list("above").alias("above"))
    )
    triangles = (
        adjacency_lists.filter("size(above) > 1")
        .selectExpr("id AS low", "above AS above_low", "explode(above) AS id")
        .join(adjacency_lists, "id")
        .selectExpr(
            "low", "id AS middle", "explode(array_intersect(above_low, above)) AS high"
        )
    )
    triangles_per_vertex = count_by(
        triangles.selectExpr("explode(array(low, middle, high)) AS id"),
        "id",
        name="triangles",
    )
    return neighbour_counts.join(triangles_per_vertex, "id", "left").fillna(
        {"triangles": 0}
    )


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id``. Dangling mass is redistributed evenly, so scores sum to 1."""
    directed_edges = save(get_distinct_edges(edges))
    vertices = degrees(directed_edges).drop("in_edges")
    is_dangling = F.col("out_edges") == 0
    vertices, (vertex_count, dangling_count) = save_with_metric(
        vertices, F.struct(F.count("*"), F.count_if(is_dangling))
    )
    vertex_count = max(vertex_count, 1)
    scores = vertices.withColumn("score", F.lit(1 / vertex_count))
    dangling_mass = dangling_count / vertex_count
    with Fanout(directed_edges) as fanout:
        for _ in range(iterations):
            contributions = fanout.send(
                scores.filter(~is_dangling).selectExpr(
                    "id", "score / out_edges AS share"
                )
            )
            incoming = vertices.unionByName(
                contributions, allowMissingColumns=True
            ).groupBy("id")
            incoming = incoming.agg(
                F.max("out_edges").alias("out_edges"), F.sum("share").alias("share")
            )
            score = (
                1 - damping + damping * (dangling_mass or 0)
            ) / vertex_count + damping * F.coalesce("share", F.lit(0.0))
            scores, dangling_mass = checkpoint_with_metric(
                incoming.select("id", "out_edges", score.alias("score")),
                F.sum(F.when(is_dangling, F.col("score"))),
            )
    return scores.select("id", "score")


def label_propagation(edges: DataFrame, iterations: int = 5) -> DataFrame:
    """Assign a ``community`` to each ``id`` with at least one neighbour.

    In each iteration, all vertices synchronously adopt the most frequent label among themselves and
    their neighbours, breaking ties by lowest label.
    """
    undirected_edges = save(links(edges))
    if not iterations:
        return get_vertex_ids(undirected_edges).withColumn("community", F.col("id"))
    # All labels start out distinct, so the first iteration reduces to the tie-break: take the minimum.
    labels = checkpoint(
        add_reverse_edges(undirected_edges)
        .groupBy("src")
        .agg(F.least("src", F.min("dst")))
        .toDF("id", "community")
    )
    with Fanout(add_reverse_edges(undirected_edges)) as fanout:
        for _ in range(iterations - 1):
            label_counts = count_by(
                fanout.send(labels).unionByName(labels), "id", "community"
            )
            labels = checkpoint(
                first_per_key(label_counts, ["id"], F.desc("count"), "community").drop(
                    "count"
                )
            )
    return labels
