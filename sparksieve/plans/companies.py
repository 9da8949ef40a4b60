"""Queries on companies and their lawsuit graphs, keyed by numeric id in ``suits`` and by name in ``suit_lines``.

A lawsuit is an edge if both parties are non-null, even if they are missing from ``companies``. Names are matched
exactly. Connected components ignore edge direction and kind, and are labelled with their minimum id or name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.functions.text import concat_columns, java_string_hash
from sparksieve.graph import disputes, measures
from sparksieve.graph.components import connected_components
from sparksieve.graph.cycles import strongly_connected_components
from sparksieve.graph.edges import degrees
from sparksieve.graph.hops import find_max_degree_vertex, shortest_hops
from sparksieve.graph.property_graph import Graph, edges_from_json, parse_edge_lines
from sparksieve.jobs.company_register import merge_lawsuit_lines, init_register
from sparksieve.operators.ordering import list_member_pages, list_members, split_by_time
from sparksieve.operators.relational import select_and_rename, with_group_aggregates
from sparksieve.plans.workspace import Workspace
from sparksieve.sources.json_reader import read_json_column
from sparksieve.sources.tables import load_table
from sparksieve.storage.scratch import cached, save
from sparksieve.streaming.components import LABELS, track_components


def _load_suit_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disputes.build_lawsuit_edges(load_table(spark, tables_dir, "suits"))


def _load_graph_by_id(spark: SparkSession, tables_dir: str) -> Graph:
    return disputes.build_dispute_graph(
        load_table(spark, tables_dir, "companies"),
        load_table(spark, tables_dir, "suits"),
    )


def _load_suit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "suit_lines", spread=True)


def _load_named_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges_from_json(_load_suit_lines(spark, tables_dir), "raw_line").drop(
        "line_id"
    )


def _compute_named_components(
    spark: SparkSession, tables_dir: str, method: str
) -> DataFrame:
    return connected_components(_load_named_edges(spark, tables_dir), method)


def concat_null_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate each company's columns in two ways to show how nulls affect a concatenated key.

    ``normal`` is null if any column is null, while ``ws`` skips nulls.
    """
    companies = load_table(spark, tables_dir, "companies")
    return companies.select(
        "company_id",
        concat_columns(*companies.columns).alias("normal"),
        concat_columns(*companies.columns, skip_nulls=True).alias("ws"),
    )


def suits_as_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project every lawsuit onto the edge table columns ``src``, ``dst`` and ``type``."""
    return select_and_rename(
        load_table(spark, tables_dir, "suits"),
        {"src_id": "src", "dst_id": "dst", "kind": "type"},
    )


def suit_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw JSON lawsuits into a typed edge table, marking each line as good, blank or corrupt.

    Missing or non-string fields in a valid line are parsed as null.
    """
    return parse_edge_lines(
        _load_suit_lines(spark, tables_dir), "raw_line"
    ).withColumnRenamed("type", "kind")


def suit_lines_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all fields of the well-formed JSON lawsuits using an inferred schema."""
    return read_json_column(
        _load_suit_lines(spark, tables_dir), "raw_line"
    ).success_with("line_id")


def graph_from_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the JSON lawsuits as a graph keyed by name, and return each vertex's out-degree and in-degree."""
    with cached(_load_named_edges(spark, tables_dir)) as edges:
        return (
            Graph(degrees(edges), edges).save(Workspace(spark).path("graph")).vertices
        )


def company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct source and target names in the JSON lawsuits as vertices."""
    return Graph.from_edges(_load_named_edges(spark, tables_dir)).vertices


def company_hash_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the JSON lawsuit graph keyed by each name's 32-bit Java hash, and report hash collisions.

    When ``names_with_id`` exceeds 1, a tool that requires numeric ids would treat several companies as one.
    """
    with cached(_load_named_edges(spark, tables_dir)) as edges:
        hashed_graph = Graph.from_edges(edges).with_hashed_ids(
            java_string_hash, allow_collisions=True
        )
        vertices = hashed_graph.save(Workspace(spark).path("graph")).vertices
    return select_and_rename(
        vertices,
        {"name": "company_name", "id": "vertex_id", "names_with_id": "names_with_id"},
    )


def hashed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the JSON lawsuit edges keyed by 64-bit name hashes, failing on any hash collision."""
    return (
        Graph.from_edges(save(_load_named_edges(spark, tables_dir)))
        .with_hashed_ids()
        .edges
    )


def graph_default_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all vertices, adding a default vertex for each unregistered party to avoid dangling edges."""
    vertices = (
        _load_graph_by_id(spark, tables_dir)
        .with_default_vertices(**disputes.UNKNOWN_COMPANY)
        .vertices
    )
    return vertices.selectExpr(
        "id AS vertex_id", "company_name", "sector", "is_default"
    )


def components_numeric_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each registered company with its connected component.

    A company with no lawsuits forms its own component. Unregistered parties connect others but are not returned.
    """
    components = _load_graph_by_id(spark, tables_dir).components()
    return components.selectExpr(
        "id AS company_id", "company_name", "sector", "component"
    )


def components_by_name(
    spark: SparkSession, tables_dir: str, method: str = "star"
) -> DataFrame:
    """Label each name in the JSON lawsuits with its connected component and that component's size.

    The result is the same for every ``method`` supported by ``connected_components``.
    """
    return with_group_aggregates(
        _compute_named_components(spark, tables_dir, method),
        ["component"],
        component_size=F.count("*"),
    )


def components_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ``components_by_name`` using the large-star/small-star algorithm."""
    return components_by_name(spark, tables_dir, "star")


def components_by_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute ``components_by_name`` using minimum label propagation."""
    return components_by_name(spark, tables_dir, "propagation")


def company_groups_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the sorted company names in each connected component of the raw JSON lawsuits.

    The lines are parsed into an edge table, and the vertices are derived from its endpoints.
    """
    return list_members(
        _compute_named_components(spark, tables_dir, "star"), "component", "id"
    )


def company_group_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paginate the groups of ``company_groups_from_json`` at 100 names per page to support groups of any size."""
    return list_member_pages(
        _compute_named_components(spark, tables_dir, "star"),
        "component",
        "id",
        page_size=100,
    )


def company_groups_numeric_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the sorted names of the registered companies in each connected component.

    ``company_count`` includes registered companies without a name.
    """
    groups = list_members(
        _load_graph_by_id(spark, tables_dir).components(), "component", "company_name"
    )
    return groups.withColumnRenamed("member_count", "company_count")


def component_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each connected component: size, lawsuit count, filing date range and highest-degree vertex."""
    return disputes.summarise_components(_load_graph_by_id(spark, tables_dir))


def components_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute connected components separately for each lawsuit kind, excluding lawsuits with a null kind."""
    suits = load_table(spark, tables_dir, "suits", spread=True)
    return disputes.find_components_by_kind(suits).withColumnRenamed("id", "company_id")


def company_register_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the JSON lawsuits into copies of ``companies`` and ``suits``, and return the name-to-id mapping.

    A registered name maps to its minimum id. An unknown name is registered with a new, unused id.
    """
    store = Workspace(spark).store
    init_register(
        store,
        load_table(spark, tables_dir, "companies"),
        load_table(spark, tables_dir, "suits"),
    )
    return merge_lawsuit_lines(store, _load_suit_lines(spark, tables_dir))


def reciprocal_suits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find company pairs that have sued each other, with the lawsuit count and first filing time per direction."""
    return disputes.find_reciprocal_pairs(_load_suit_edges(spark, tables_dir))


def suit_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each company's distinct neighbours and triangles in the lawsuit graph."""
    return measures.triangle_counts(
        _load_suit_edges(spark, tables_dir)
    ).withColumnRenamed("id", "company_id")


def company_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank companies by their centrality as lawsuit targets, using ten iterations of PageRank."""
    return measures.page_rank(
        _load_suit_edges(spark, tables_dir), iterations=10
    ).withColumnRenamed("id", "company_id")


def company_hops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute unweighted shortest paths from the highest-degree company to every reachable company."""
    edges = _load_suit_edges(spark, tables_dir)
    return shortest_hops(edges, find_max_degree_vertex(edges)).withColumnRenamed(
        "id", "company_id"
    )


def suit_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the strongly connected components that contain at least two companies."""
    return strongly_connected_components(_load_suit_edges(spark, tables_dir)).toDF(
        "company_id", "group_id", "group_size"
    )


def company_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect communities, including within the giant component, using five iterations of label propagation."""
    labels = measures.label_propagation(
        _load_suit_edges(spark, tables_dir), iterations=5
    )
    return with_group_aggregates(
        labels, ["community"], community_size=F.count("*")
    ).withColumnRenamed("id", "company_id")


def stream_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update component labels incrementally from a lawsuit stream, and return the stored labels.

    The lawsuits arrive in two batches, and the job is stopped and resumed between them.
    """
    workspace = Workspace(spark)
    suits = _load_suit_edges(spark, tables_dir)
    topic = workspace.topic("suits", suits.select("src", "dst").schema)
    for batch in split_by_time(suits, "filed_at", 2):
        topic.publish(batch)
        track_components(
            topic.stream(), workspace.store, workspace.schedule()
        ).awaitTermination()
    return workspace.store.read(LABELS).withColumnRenamed("id", "company_id")
