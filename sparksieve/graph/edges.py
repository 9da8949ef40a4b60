"""Transformations on edge tables with ``src`` and ``dst`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.operators.relational import count_by

MAX_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """Raised when an algorithm reaches its iteration limit before its labels converge."""


def get_vertex_ids(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``, in a single scan."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def get_distinct_edges(edges: DataFrame) -> DataFrame:
    """Return distinct directed edges, excluding self-loops and null endpoints."""
    return edges.select("src", "dst").filter("src != dst").distinct()


def links(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with ``src < dst``, excluding self-loops and null endpoints."""
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, in a single scan."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Count ``out_edges`` and ``in_edges`` for each endpoint ``id``, including duplicates and self-loops."""
    endpoints = edges.selectExpr("posexplode(array(src, dst)) AS (side, id)")
    return endpoints.groupBy("id").agg(
        F.expr("count_if(side = 0) AS out_edges"),
        F.expr("count_if(side = 1) AS in_edges"),
    )


def count_neighbours(undirected_edges: DataFrame) -> DataFrame:
    """Count the ``neighbours`` of each ``id``. Expects the deduplicated output of ``links``."""
    return count_by(add_reverse_edges(undirected_edges), "src").toDF("id", "neighbours")


def join_vertex_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Join the (id, value) table ``values`` to both endpoints as ``src_value`` and ``dst_value``."""
    return edges.join(values.toDF("src", "src_value"), "src").join(
        values.toDF("dst", "dst_value"), "dst"
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label from the (id, label) table ``labels``."""
    return join_vertex_values(edges, labels).selectExpr(
        "src_value AS src", "dst_value AS dst"
    )
