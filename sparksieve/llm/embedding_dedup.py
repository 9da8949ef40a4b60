"""Deduplicate embeddings with sorted random-projection LSH (Charikar, STOC 2002; Ravichandran et al., ACL 2005).

Each pass builds a signature per vector from the signs of random projections, sorts the vectors by signature,
and compares each with a bounded window of its successors. Verified pairs from all passes are merged into
connected components, and passes continue while they still find pairs that earlier ones missed. A cluster of
near-duplicates can be larger than any window, so the edges within each component are counted exactly
afterwards, without materialising the edge list.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.columns import evaluate_once
from sparksieve.graph.components import connected_components
from sparksieve.llm.arrays import build_spanning_forest
from sparksieve.llm.vectors import to_normalized_matrix, is_valid_vector
from sparksieve.operators.ordering import with_range_partitioned_running_total
from sparksieve.operators.relational import (
    join_null_safe,
    count_by,
    with_group_aggregates,
)
from sparksieve.storage.scratch import save, save_with_count, compute_and_save

_SIGNATURE_BITS = 63
# Each pass shuffles the vectors once, so limit the passes per job to bound disk usage.
_PASSES_PER_JOB = 3
_WINDOWS_PER_BLOCK = 8
_ROWS_PER_BATCH = 256


def estimate_required_passes(
    num_rows: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Estimate the passes needed for a pair at the threshold to be missed with probability at most ``miss_rate``.

    Assumes uniformly distributed signatures: a pair shares a window if it agrees on enough leading bits to narrow
    ``num_rows`` rows down to a single window.
    """
    if num_rows <= window + 1 or threshold == 1:
        return 1
    recall_per_pass = (1 - math.acos(threshold) / math.pi) ** (
        math.log2(num_rows / window) + 1
    )
    return max(1, math.ceil(math.log(miss_rate) / math.log1p(-recall_per_pass)))


def _compute_lsh_signatures(passes: range, seed: int) -> Column:
    @F.arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().to_numpy()
        signatures = np.zeros((len(vectors), len(passes)), np.int64)
        for size in np.unique(sizes):
            matrix = to_normalized_matrix(vectors.filter(sizes == size))
            for column, pass_id in enumerate(passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).normal(
                    size=(size, _SIGNATURE_BITS)
                )
                signatures[sizes == size, column] = (matrix @ hyperplanes > 0) @ (
                    1 << np.arange(_SIGNATURE_BITS)
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * len(passes), signatures.ravel()
        )

    return hash_vectors("embedding")


def _find_window_edges(
    points: DataFrame, passes: range, threshold: float, window: int, seed: int
) -> DataFrame:
    """Return a reduced set of edges with the same connectivity as the pairs verified in ``passes``.

    The sorted rows are split into equal-sized blocks regardless of signature skew. Each block also includes
    the last window of the previous block.
    """

    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        ids = block["point"].to_numpy()
        matrix = to_normalized_matrix(block["embedding"])
        edges = []
        for start in range(0, len(matrix), _ROWS_PER_BATCH):
            similarities = (
                matrix[start : start + _ROWS_PER_BATCH]
                @ matrix[start : start + _ROWS_PER_BATCH + window].T
            )
            src_idx, dst_idx = np.nonzero(similarities >= threshold)
            in_window = (src_idx < dst_idx) & (dst_idx <= src_idx + window)
            edges.append(
                build_spanning_forest(
                    ids[start + src_idx[in_window]], ids[start + dst_idx[in_window]]
                )
            )
        return pa.table(
            list(build_spanning_forest(*np.concatenate(edges, axis=1))), ["src", "dst"]
        )

    keys = ["pass", "label", "dimensions"]
    block_size = window * _WINDOWS_PER_BLOCK
    signatures = save(
        points.select(
            "point",
            *keys[1:],
            F.posexplode(_compute_lsh_signatures(passes, seed)).alias(
                "pass", "signature"
            ),
        )
    )
    ranked = with_range_partitioned_running_total(
        signatures, keys, ["signature", "point"], F.lit(1), "rank"
    )
    block_expr = f"explode(sequence(rank div {block_size}, (rank + {window}) div {block_size})) AS block"
    block_points = (
        ranked.join(points.select("point", "embedding"), "point")
        .selectExpr("*", block_expr)
        .drop("signature")
    )
    return block_points.groupBy(*keys, "block").applyInArrow(
        find_block_edges, "src long, dst long"
    )


def _get_cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct pairs of components connected by ``edges``. An unassigned point is its own component."""
    for endpoint in ("src", "dst"):
        joined = edges.join(components.toDF(endpoint, "component"), endpoint, "left")
        edges = joined.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
            "component"
        )
    return (
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
        .distinct()
    )


def _find_components(
    points: DataFrame, threshold: float, window: int, miss_rate: float, seed: int
) -> DataFrame:
    """Return the ``id`` and ``component`` of each point for which the passes find a near-duplicate.

    Vectors concentrated in a narrow cone need more passes than ``estimate_required_passes`` predicts. Each further
    batch of passes therefore validates the earlier ones, until the number of newly connected component pairs is
    at most ``miss_rate`` times the number of linked points.
    """
    (max_group_size,) = (
        count_by(points, "label", "dimensions").agg(F.max("count")).first()
    )
    num_passes = estimate_required_passes(
        max_group_size or 0, threshold, window, miss_rate
    )
    if num_passes == 1:
        return connected_components(
            _find_window_edges(points, range(1), threshold, window, seed)
        )
    pass_batches = (
        range(start, start + _PASSES_PER_JOB)
        for start in itertools.count(0, _PASSES_PER_JOB)
    )
    edge_batches = (
        save(_find_window_edges(points, passes, threshold, window, seed))
        for passes in pass_batches
    )
    initial_batches = itertools.islice(
        edge_batches, max(1, (num_passes - 1) // _PASSES_PER_JOB)
    )
    components = connected_components(reduce(DataFrame.union, initial_batches))
    while True:
        missed_edges, num_missed = save_with_count(
            _get_cross_component_edges(next(edge_batches), components)
        )
        if not num_missed:
            return components
        components = connected_components(missed_edges.union(components))
        if num_missed <= miss_rate * components.count():
            return components


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalise(vector: Column) -> Column:
    doubles = vector.cast("array<double>")
    return evaluate_once(
        F.sqrt(_dot(doubles, doubles)),
        lambda norm: F.transform(doubles, lambda x: F.try_divide(x, norm)),
    )


def _flag_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Flag members within half the threshold angle of their component's centroid as ``is_core``.

    Any two core members of a component are guaranteed to meet the similarity threshold.
    """
    coordinates = members.select(
        "component", F.posexplode(_l2_normalise(F.col("embedding")))
    )
    sums = coordinates.groupBy("component", "pos").agg(F.sum("col").alias("col"))
    centroids = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("pos", "col")))["col"].alias("centre")
    )
    with_centroids = join_null_safe(
        members,
        centroids.withColumn("centre", _l2_normalise(F.col("centre"))),
        ["component"],
    )
    similarity = F.nanvl(
        _dot(_l2_normalise(F.col("embedding")), F.col("centre")), F.lit(-1.0)
    )
    is_core = F.coalesce(
        similarity > math.sqrt((1 + threshold) / 2) + 1e-9, F.lit(False)
    )
    return with_centroids.withColumn("is_core", is_core).drop("centre")


def _compute_neighbourhood_sizes(
    members: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each ``point`` with ``near``, the exact count of similar rows in its component, including its own copies.

    Core members are counted in aggregate. Only pairs involving a non-core member are compared, in bounded tiles.
    """

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            point_ids, neighbour_counts = [], []
            for left, right, is_diagonal in zip(
                batch["left"], batch["right"], batch["is_diagonal"].to_pylist()
            ):
                sides = [left.values, right.values]
                matches = (
                    to_normalized_matrix(sides[0].field("embedding"))
                    @ to_normalized_matrix(sides[1].field("embedding")).T
                )
                matches = (matches >= threshold) | (
                    is_diagonal and np.eye(len(matches), dtype=bool)
                )
                for source, target, adjacency in [
                    (*sides, matches),
                    (*sides[::-1], matches.T),
                ][: 2 - is_diagonal]:
                    point_ids.append(source.field("point").to_numpy())
                    neighbour_counts.append(
                        adjacency @ target.field("copies").to_numpy()
                    )
            yield pa.record_batch(
                {
                    "point": np.concatenate(point_ids),
                    "near": np.concatenate(neighbour_counts),
                }
            )

    with_sizes = with_group_aggregates(
        save(_flag_core_members(members, threshold)),
        ["component"],
        core_rows=F.sum(F.when(F.col("is_core"), F.col("copies"))),
        rim_blocks=F.ceil(F.count_if(~F.col("is_core")) / tile_rows),
        core_blocks=F.ceil(F.count_if("is_core") / tile_rows),
    )
    block_expr = "if(is_core, rim_blocks + pmod(xxhash64(point), core_blocks), pmod(xxhash64(point), rim_blocks)) AS block"
    block_members = with_sizes.filter("rim_blocks > 0").selectExpr("*", block_expr)
    member_list = F.collect_list(F.struct("point", "copies", "embedding")).alias("left")
    blocks = save(
        block_members.groupBy("component", "block", "rim_blocks", "core_blocks").agg(
            member_list
        )
    )
    tiles = (
        blocks.filter("block < rim_blocks")
        .selectExpr(
            "*", "explode(sequence(block, rim_blocks + core_blocks - 1)) AS other"
        )
        .join(
            blocks.selectExpr("component", "block AS other", "left AS right"),
            ["component", "other"],
        )
        .selectExpr("left", "right", "block = other AS is_diagonal")
    )
    partial_counts = tiles.mapInArrow(count_neighbours, "point long, near long").union(
        with_sizes.filter("is_core").select("point", "core_rows")
    )
    return partial_counts.groupBy("point").agg(F.sum("near").alias("near"))


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    window: int = 512,
    miss_rate: float = 1e-4,
    seed: int = 0,
    tile_rows: int = 256,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` values have a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows it links to), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own). Similarity is computed in
    double precision, and passes run until only about ``miss_rate`` of the pairs are missed.

    Rows with a null label or a null, zero or non-finite vector are never linked, and vectors of different lengths
    never match. Duplicate rows link to each other and all appear in the output. A row with a null id is marked
    ``kept`` only if every id in its component is null. Empty input gives empty output, and other columns
    are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and window > 0):
        raise ValueError(
            "threshold and miss_rate must be between 0 and 1, and window positive"
        )
    df = embeddings.select("vec_id", "label", "embedding")
    is_valid = F.col("label").isNotNull() & is_valid_vector("embedding")

    def find_duplicates() -> DataFrame:
        distinct_vectors = df.filter(is_valid).groupBy("label", "embedding")
        distinct_vectors = distinct_vectors.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        points = save(
            distinct_vectors.withColumns(
                {
                    "point": F.monotonically_increasing_id(),
                    "dimensions": F.size("embedding"),
                }
            )
        )
        components = _find_components(points, threshold, window, miss_rate, seed).toDF(
            "point", "component"
        )
        members = save(points.join(components, "point").drop("label", "dimensions"))
        min_ids = with_group_aggregates(
            members.select("point", "component", "least_id"),
            ["component"],
            id=F.min("least_id"),
        )
        point_stats = min_ids.select("point", "id").join(
            _compute_neighbourhood_sizes(members, threshold, tile_rows), "point"
        )
        duplicates = points.join(point_stats, "point", "left").filter(
            "near IS NOT NULL OR copies > 1"
        )
        return duplicates.selectExpr(
            "label",
            "embedding",
            "coalesce(near, copies) - 1 AS n_links",
            "coalesce(id, least_id) AS component_id",
        )

    valid_rows = df.filter(is_valid).join(
        compute_and_save(df.sparkSession, find_duplicates),
        ["label", "embedding"],
        "left",
    )
    all_rows = valid_rows.unionByName(df.filter(~is_valid), allowMissingColumns=True)
    return all_rows.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
