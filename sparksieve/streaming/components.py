"""Incremental connected components over a stream of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparksieve.graph.components import connected_components
from sparksieve.graph.edges import get_vertex_ids, relabel_edges
from sparksieve.operators.relational import filter_not_null
from sparksieve.schemas import LONG, nullable_struct
from sparksieve.storage.scratch import save
from sparksieve.storage.store import Commit, Store, Table
from sparksieve.streaming.batches import Schedule, maintain_store


def _get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each vertex's latest label. Labels only decrease, so the latest is the minimum."""
    return labels.groupBy("id").agg(F.min("component").alias("component"))


LABELS = Table(
    "labels", nullable_struct(id=LONG, component=LONG), ("id",), _get_latest_labels
).bucketed()


def _compute_label_updates(store: Store, edges: DataFrame) -> DataFrame:
    """Return the labels added or changed by new edges.

    Each existing component is contracted to its label, so earlier edges are never needed again. The only stored
    labels that are shuffled belong to the edges' endpoints or to components being merged into another.
    """
    vertex_ids = get_vertex_ids(edges)
    current_labels = vertex_ids.join(
        store.read(LABELS, matching=vertex_ids), "id", "left"
    )
    current_labels = save(
        current_labels.selectExpr(
            "id", "coalesce(component, id) AS component", "component IS NULL AS is_new"
        )
    )
    label_mapping = connected_components(
        relabel_edges(edges, current_labels.drop("is_new"))
    ).toDF("component", "merged")

    stale_labels = store.read(
        LABELS, matching=label_mapping.filter("component != merged").select("component")
    )
    labels_to_update = stale_labels.unionByName(
        current_labels.filter("is_new").drop("is_new")
    )
    return labels_to_update.join(label_mapping, "component").selectExpr(
        "id", "merged AS component"
    )


def track_components(
    edges: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Maintain each vertex's component in ``LABELS`` from a stream of (``src``, ``dst``) edges in any order.

    Each batch uses only the stored labels and its own edges, and writes only the labels that change.
    """

    def update(batch: DataFrame, commit: Commit) -> None:
        labels = (
            _compute_label_updates(store, batch)
            if store.has_table(LABELS)
            else connected_components(batch)
        )
        commit.upsert(LABELS, labels, is_merged=True)

    return maintain_store(
        filter_not_null(edges.select("src", "dst"), "src", "dst"),
        store,
        schedule,
        update,
    )
