"""A property graph with attributes on its vertices and edges."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.graph.components import connected_components
from sparksieve.graph.edges import degrees, get_vertex_ids
from sparksieve.operators.relational import filter_not_null, with_group_aggregates
from sparksieve.schemas import EDGE_LINE
from sparksieve.sources.json_reader import expand_json_column
from sparksieve.storage.paths import escape_glob
from sparksieve.storage.scratch import write_parquet


class IdCollisionError(ValueError):
    """Raised when distinct vertices hash to the same numeric id, which would merge them."""


def parse_edge_lines(lines: DataFrame, column: str) -> DataFrame:
    """Parse JSON objects with ``source``, ``target`` and ``type`` into ``status``, ``src``, ``dst`` and ``type``."""
    return expand_json_column(lines, column, EDGE_LINE).withColumnsRenamed(
        {"source": "src", "target": "dst"}
    )


def edges_from_json(lines: DataFrame, column: str) -> DataFrame:
    """Parse edges with ``parse_edge_lines``, dropping rows with a null endpoint."""
    return filter_not_null(parse_edge_lines(lines, column), "src", "dst").drop("status")


@dataclass(frozen=True)
class Graph:
    """A graph of ``vertices`` with a unique ``id`` of any sortable type, and ``edges`` from ``src`` to ``dst``."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "Graph":
        """Build a graph whose vertices are the edge endpoints. Duplicate edges are preserved."""
        edges = filter_not_null(edges, "src", "dst")
        return cls(get_vertex_ids(edges), edges)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Graph":
        """Read a saved graph from Parquet."""
        escaped_path = escape_glob(path)
        return cls(
            spark.read.parquet(f"{escaped_path}/vertices"),
            spark.read.parquet(f"{escaped_path}/edges"),
        )

    def save(self, path: str) -> "Graph":
        """Write ``vertices`` and ``edges`` as Parquet under a new path, and return a graph backed by those files."""
        edges = write_parquet(self.edges, f"{path}/edges")
        return Graph(write_parquet(self.vertices, f"{path}/vertices"), edges)

    def with_default_vertices(self, **defaults: object) -> "Graph":
        """Add a vertex with ``defaults`` for each endpoint missing from ``vertices``, flagged as ``is_default``.

        Null attributes of existing vertices stay null.
        """
        missing_ids = get_vertex_ids(self.edges).join(self.vertices, "id", "left_anti")
        default_vertices = missing_ids.withColumns(
            {
                name: F.lit(value)
                for name, value in {**defaults, "is_default": True}.items()
            }
        )
        existing_vertices = self.vertices.withColumn("is_default", F.lit(False))
        return Graph(
            existing_vertices.unionByName(default_vertices, allowMissingColumns=True),
            self.edges,
        )

    def degrees(self) -> DataFrame:
        """Count ``out_edges`` and ``in_edges`` for each endpoint ``id``, including duplicates and self-loops."""
        return degrees(self.edges)

    def with_hashed_ids(
        self,
        hash_fn: Callable[[str], Column] = F.xxhash64,
        allow_collisions: bool = False,
    ) -> "Graph":
        """Re-key the graph by hashing each id, which avoids a join. The original id is kept as ``name``.

        ``names_with_id`` counts the vertices with the same hash. Raises ``IdCollisionError`` if any count
        exceeds 1, unless ``allow_collisions`` is set, in which case checking is left to the caller.
        """
        hashed_vertices = self.vertices.withColumnRenamed("id", "name").withColumn(
            "id", hash_fn("name")
        )
        vertices = with_group_aggregates(
            hashed_vertices, ["id"], names_with_id=F.count("*")
        )
        collision = (
            None if allow_collisions else vertices.filter("names_with_id > 1").first()
        )
        if collision:
            raise IdCollisionError(
                f"{collision['name']!r} shares the id {collision['id']} with another vertex"
            )
        return Graph(
            vertices,
            self.edges.withColumns({"src": hash_fn("src"), "dst": hash_fn("dst")}),
        )

    def components(self, method: str = "star") -> DataFrame:
        """Return the vertices with their ``component``: the minimum reachable id, ignoring edge direction.

        Endpoints missing from ``vertices`` are omitted, but still connect other vertices and can be the label.
        """
        labelled = self.vertices.join(
            connected_components(self.edges, method), "id", "left"
        )
        return labelled.withColumn("component", F.coalesce("component", "id"))
