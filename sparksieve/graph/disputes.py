"""The graph of companies (``schemas.COMPANY``) and the lawsuits between them (``schemas.SUIT``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.graph.components import connected_components
from sparksieve.graph.edges import links, count_neighbours
from sparksieve.graph.property_graph import Graph
from sparksieve.operators.relational import filter_not_null

# Default attributes for a company that is party to a lawsuit but not registered. The misspelling is intentional.
UNKNOWN_COMPANY = {"company_name": "EvilCorp", "sector": "Mising"}


def build_lawsuit_edges(lawsuits: DataFrame) -> DataFrame:
    """Convert lawsuits to edges, dropping those where either party is null."""
    return filter_not_null(
        lawsuits.withColumnsRenamed({"src_id": "src", "dst_id": "dst"}), "src", "dst"
    )


def build_dispute_graph(companies: DataFrame, lawsuits: DataFrame) -> Graph:
    """Build a graph with registered companies as vertices and lawsuits as edges. Endpoints may be unregistered."""
    return Graph(
        companies.withColumnRenamed("company_id", "id"), build_lawsuit_edges(lawsuits)
    )


def find_components_by_kind(lawsuits: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``id`` within each lawsuit ``kind``. All kinds are processed as one graph."""
    edges = filter_not_null(build_lawsuit_edges(lawsuits), "kind")
    keyed_edges = edges.selectExpr(
        "struct(src AS id, kind) AS src", "struct(dst AS id, kind) AS dst"
    )
    return connected_components(keyed_edges).selectExpr(
        "id.kind", "id.id", "component.id AS component"
    )


def summarise_components(graph: Graph) -> DataFrame:
    """Return each component's size, lawsuit count, filing date range and member with the most neighbours.

    Expects a graph from ``build_dispute_graph``. Lawsuits are pre-aggregated per vertex to avoid skew:
    every join key is unique, and only partial aggregates of a giant component reach a single task.
    """
    filing_stats = graph.edges.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("suits"),
        F.min("filed_at").alias("first_filed"),
        F.max("filed_at").alias("last_filed"),
    )
    vertices = (
        connected_components(graph.edges)
        .join(filing_stats, "id", "left")
        .join(count_neighbours(links(graph.edges)), "id", "left")
        .join(graph.vertices.select("id", "company_name"), "id", "full")
        .fillna({"suits": 0, "neighbours": 0})
    )
    hub = F.min(F.struct(-F.col("neighbours"), "id", "company_name"))
    return vertices.groupBy(F.coalesce("component", "id").alias("component")).agg(
        F.count("*").alias("vertex_count"),
        F.sum("suits").alias("suit_count"),
        F.min("first_filed").alias("first_filed"),
        F.max("last_filed").alias("last_filed"),
        hub["id"].alias("hub_id"),
        hub["company_name"].alias("hub_name"),
    )


def find_reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Find pairs ``low_id < high_id`` that sued each other, with each party's lawsuit count and earliest filing."""
    filed_by_low_id = F.col("src") < F.col("dst")
    pair_keys = F.least("src", "dst").alias("low_id"), F.greatest("src", "dst").alias(
        "high_id"
    )
    non_loop_edges = edges.filter("src != dst")
    pairs = non_loop_edges.groupBy(*pair_keys).agg(
        F.count_if(filed_by_low_id).alias("low_suits"),
        F.count_if(~filed_by_low_id).alias("high_suits"),
        F.min(F.when(filed_by_low_id, F.col("filed_at"))).alias("low_first"),
        F.min(F.when(~filed_by_low_id, F.col("filed_at"))).alias("high_first"),
    )
    return pairs.filter("low_suits > 0 AND high_suits > 0")
