"""Nearest-neighbour search by inner product with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

The two halves of each vector are quantised separately, and the centroid pair identifies its cell. A query
probes cells in order of summed distance until it has enough candidates, which are then reranked exactly.
The candidate count is calibrated against a brute-force search on a sample of the queries.

Entries are partitioned into equal-sized blocks, so a large cell spans several. Each query is routed only to
the blocks containing its cells, and each block emits only its top candidates. Instead of a list of cells, a
query carries the distance threshold at which its traversal stopped, and each block filters on that. Duplicate
vectors that cannot win the tie-break are pruned, so search cost does not grow with the number of duplicates.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksieve.llm.arrays import sizes_to_offsets, concat_ranges
from sparksieve.llm.corpus import bounded_sample
from sparksieve.llm.model_files import read_parameters, read_table, write_model
from sparksieve.llm.quantiser import Quantiser
from sparksieve.llm.vectors import is_valid_vector, to_matrix
from sparksieve.operators.relational import join_null_safe, count_by, first_per_key
from sparksieve.session import temporary_settings
from sparksieve.storage.scratch import save, save_with_count, compute_and_save
from sparksieve.storage.sizing import get_shuffle_partitions

_ROWS_PER_CELL = 8
_MAX_CENTROIDS = 1024
_ROUTING_BATCH_SIZE = 64
_CANDIDATES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

_log = logging.getLogger(__name__)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    return valid.select(F.col("vec_id").cast("long"), "embedding")


def _dedup_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return first_per_key(
        _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions),
        ["vec_id"],
        "embedding",
    )


def _select_top_k(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> dict:
    # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
    scores = np.einsum("ij,j->i", vectors, query)[ids != query_id]
    ids = ids[ids != query_id]
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(ids) > k
        else np.arange(len(ids))
    )
    top_k = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
    return {"query_id": query_id, "vec_ids": ids[top_k], "scores": scores[top_k]}


def _build_candidate_table(results: list[dict]) -> pa.Table:
    types = {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
    return pa.Table.from_pylist(results, pa.schema(types))


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.selectExpr(
        "query_id", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class CellLayout:
    """Mapping of cells to blocks. Consecutive ``offsets`` delimit a cell, and each block has ``block_rows`` slots."""

    quantiser: Quantiser
    offsets: np.ndarray
    block_rows: int

    def blocks(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each entry's block, using its hash to choose a slot within its cell."""
        return (
            self.offsets[cells] + hashes % np.diff(self.offsets)[cells]
        ) // self.block_rows

    def probe(self, query: np.ndarray, num_candidates: int) -> tuple[np.ndarray, float]:
        """Return the blocks to probe for at least ``num_candidates`` entries, and the ``Quantiser.reach`` threshold."""
        sizes, visited, num_entries = self._sizes, [], 0
        for cell in self.quantiser.traverse(query):
            if sizes[cell]:
                visited.append(cell)
                if (num_entries := num_entries + sizes[cell]) >= num_candidates:
                    break
        cells = np.array(visited, np.int64)
        first = self.offsets[cells] // self.block_rows
        last = (self.offsets[cells + 1] - 1) // self.block_rows
        return np.unique(concat_ranges(first, last - first + 1)), self.quantiser.reach(
            query, cell
        )

    @cached_property
    def _sizes(self) -> list[int]:
        return np.diff(self.offsets).tolist()

    def depths(self, query: np.ndarray, cells: np.ndarray) -> list[int]:
        """Return the number of entries a query must scan to reach each of ``cells``."""
        distances = np.add.outer(*self.quantiser.distances(query)).ravel()
        sizes = np.diff(self.offsets)
        return [sizes[distances < distances[cell]].sum() + 1 for cell in cells]


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index over materialised ``entries`` (``vec_id``, ``embedding``, ``cell``, ``block``)."""

    entries: DataFrame
    dimensions: int
    layout: CellLayout

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 32_768,
        block_rows: int = 8192,
        seed: int = 0,
    ) -> "MultiIndex":
        """Index the ``embedding`` column, fitting the codebooks on a sample of at most ``sample_rows`` rows.

        Rows are skipped if ``vec_id`` is null, or the vector is null, zero, non-finite or not of the most
        common length. Duplicate ids are deduplicated, keeping the vector that sorts first. Empty input
        produces an empty index, and other columns are ignored.
        """
        lengths = count_by(
            _filter_valid_vectors(vectors).select(F.size("embedding").alias("length")),
            "length",
        )
        dimensions, _ = lengths.orderBy(F.desc("count"), "length").first() or (2, 0)
        deduped, count = save_with_count(_dedup_vectors(vectors, dimensions))
        sample = bounded_sample(deduped, "vec_id", count, sample_rows).toArrow()[
            "embedding"
        ]
        num_centroids = min(math.isqrt(count // _ROWS_PER_CELL) + 1, _MAX_CENTROIDS)
        quantiser = Quantiser.fit(
            to_matrix(sample) if len(sample) else np.zeros((1, dimensions)),
            num_centroids,
            seed,
        )

        @F.arrow_udf("int")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantiser.cells(to_matrix(embeddings)))

        return cls._laid_out(
            save(deduped.withColumn("cell", assign_cell("embedding"))),
            dimensions,
            quantiser,
            block_rows,
        )

    @classmethod
    def _laid_out(
        cls,
        quantised: DataFrame,
        dimensions: int,
        quantiser: Quantiser,
        block_rows: int,
    ) -> "MultiIndex":
        """Build an index by counting the materialised rows per ``cell`` and assigning them to blocks."""
        counts = count_by(quantised, "cell").toArrow()
        sizes = np.zeros(quantiser.cell_count, np.int64)
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        layout = CellLayout(quantiser, sizes_to_offsets(sizes), block_rows)

        @F.arrow_udf("long")
        def assign_block(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(layout.blocks(cells.to_numpy(), hashes.to_numpy()))

        return cls(
            quantised.withColumn("block", assign_block("cell", F.xxhash64("vec_id"))),
            dimensions,
            layout,
        )

    def save(self, path: str) -> None:
        """Write the index to a new path."""
        parameters = {"dimensions": self.dimensions, **asdict(self.layout)}
        write_model(self.entries.sparkSession, path, parameters, entries=self.entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MultiIndex":
        """Load a saved index. It returns the same neighbours as the original."""
        parameters = read_parameters(spark, path)
        quantiser = Quantiser(
            **{
                half: np.array(centroids)
                for half, centroids in parameters["quantiser"].items()
            }
        )
        layout = CellLayout(
            quantiser, np.array(parameters["offsets"]), parameters["block_rows"]
        )
        return cls(read_table(spark, path, "entries"), parameters["dimensions"], layout)

    def exact_neighbours(self, queries: pa.Table, k: int) -> DataFrame:
        """Run a brute-force ``search`` for a small set of valid queries, which is sent to every task."""
        query_rows = list(
            zip(queries["vec_id"].to_pylist(), to_matrix(queries["embedding"]))
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, vectors = batch["vec_id"].to_numpy(), to_matrix(batch["embedding"])
                yield from _build_candidate_table(
                    [_select_top_k(*query, ids, vectors, k) for query in query_rows]
                ).to_batches()

        return _rank_candidates(
            self.entries.select("vec_id", "embedding").mapInArrow(
                scan, _CANDIDATES_SCHEMA
            ),
            k,
        )

    def candidates_for_recall(self, queries: pa.Table, k: int, recall: float) -> int:
        """Return the candidates per query needed to reach ``recall`` at ``k`` on a small sample of queries."""
        if not len(queries):
            return int(self.layout.offsets[-1])
        ground_truth = self.entries.select("vec_id", "cell").join(
            F.broadcast(self.exact_neighbours(queries, k)), "vec_id"
        )
        cells = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
        )
        query_rows = zip(queries["vec_id"].to_pylist(), to_matrix(queries["embedding"]))
        depths = [
            depth
            for query_id, query in query_rows
            for depth in self.layout.depths(query, cells.get(query_id, []))
        ]
        return max(k + 1, int(np.quantile(depths or [0], recall, method="higher")))

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        calibration_queries: int = 256,
        queries_per_task: int = 4096,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours by inner product for each query, excluding itself.

        The output columns are ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and the exact
        double-precision ``score``. Search depth is calibrated to reach ``recall`` on a sample of ``calibration_queries``
        queries. Queries are filtered and deduplicated like indexed rows, and empty input produces empty output.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall between 0 and 1")

        def find_neighbours() -> DataFrame:
            valid_queries, count = save_with_count(
                _dedup_vectors(queries, self.dimensions)
            )
            sample = bounded_sample(
                valid_queries, "vec_id", count, calibration_queries
            ).toArrow()
            index = self._contenders(k)
            num_candidates = index.candidates_for_recall(sample, k, recall)
            _log.info(
                "a recall of %s takes %d of %d entries",
                recall,
                num_candidates,
                self.layout.offsets[-1],
            )
            return _rank_candidates(
                index._rerank(
                    save(index._probes(valid_queries, num_candidates)),
                    k,
                    queries_per_task,
                ),
                k,
            )

        return compute_and_save(queries.sparkSession, find_neighbours)

    def _contenders(self, k: int) -> "MultiIndex":
        """Prune duplicate vectors that cannot be in any query's top ``k``, with no loss of recall.

        Ties between identical vectors go to the smallest ids, so keep ``k`` of them plus one for the query itself.
        """
        duplicate_rank = F.row_number().over(
            Window.partitionBy("cell", "embedding").orderBy("vec_id")
        )
        pruned = (
            self.entries.drop("block")
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
            .drop("copy")
        )
        # Up to this threshold, Spark also applies the limit before the shuffle.
        group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(k + 1)}
        with temporary_settings(self.entries.sparkSession, group_limit_conf):
            return self._laid_out(
                save(pruned),
                self.dimensions,
                self.layout.quantiser,
                self.layout.block_rows,
            )

    def _probes(self, queries: DataFrame, num_candidates: int) -> DataFrame:
        """Add the ``blocks`` to probe and the distance threshold ``reach`` to each query."""
        layout = self.layout

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE):
                    chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
                    blocks, thresholds = zip(
                        *[
                            layout.probe(query, num_candidates)
                            for query in to_matrix(chunk["embedding"])
                        ]
                    )
                    yield chunk.append_column("blocks", pa.array(blocks)).append_column(
                        "reach", pa.array(thresholds)
                    )

        schema = f"vec_id long, embedding {dict(queries.dtypes)['embedding']}, blocks array<long>, reach double"
        return queries.repartition(
            get_shuffle_partitions(queries), "vec_id"
        ).mapInArrow(route_queries, schema)

    def _rerank(self, probes: DataFrame, k: int, queries_per_task: int) -> DataFrame:
        """Return the top ``k`` entries per query and block. Hot blocks are salted and replicated across tasks."""
        quantiser = self.layout.quantiser

        def rerank_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(queries) or not len(block):
                return _build_candidate_table([])
            ids = block["vec_id"].to_numpy()
            vectors = to_matrix(block["embedding"])
            results = []
            first_codes, second_codes = np.divmod(
                block["cell"].to_numpy().astype(np.intp), len(quantiser.second)
            )
            query_rows = zip(
                queries["vec_id"].to_pylist(),
                to_matrix(queries["embedding"]),
                queries["reach"].to_pylist(),
            )
            for query_id, query, threshold in query_rows:
                first_dists, second_dists = quantiser.distances(query)
                candidates = np.flatnonzero(
                    first_dists[first_codes] + second_dists[second_codes] <= threshold
                )
                results.append(
                    _select_top_k(
                        query_id,
                        query,
                        ids[candidates],
                        vectors.take(candidates, axis=0),
                        k,
                    )
                )
            return _build_candidate_table(results)

        block_probes = probes.withColumn("block", F.explode("blocks")).drop("blocks")
        salt_counts = count_by(block_probes, "block").selectExpr(
            "block", f"ceil(count / {queries_per_task}) AS salts"
        )
        salted_sides = [
            join_null_safe(block_probes, salt_counts, ["block"]).withColumn(
                "salt", F.expr("pmod(xxhash64(vec_id), salts)")
            ),
            join_null_safe(self.entries, salt_counts, ["block"]).withColumn(
                "salt", F.expr("explode(sequence(0, salts - 1))")
            ),
        ]
        num_partitions = get_shuffle_partitions(probes)
        keys = ["block", "salt"]
        query_groups, entry_groups = (
            side.drop("salts").repartition(num_partitions, *keys).groupBy(*keys)
            for side in salted_sides
        )
        return query_groups.cogroup(entry_groups).applyInArrow(
            rerank_block, _CANDIDATES_SCHEMA
        )
