"""Message passing over a fixed set of edges, without reshuffling the edges in every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.operators.relational import count_by
from sparksieve.storage.scratch import save_with_count
from sparksieve.storage.sizing import choose_partition_count

EDGES_PER_SALT = 100_000


class Fanout:
    """Context manager that caches already materialised edges on the executors, partitioned by ``src``.

    To mitigate skew, a hub's edges are salted in proportion to its degree and its value is replicated per salt.
    """

    def __init__(self, edges: DataFrame, edges_per_salt: int = EDGES_PER_SALT) -> None:
        salt_counts = count_by(edges, "src").selectExpr(
            "src", f"count div {edges_per_salt} + 1 AS _salts"
        )
        self._hubs, self._hub_count = save_with_count(salt_counts.filter("_salts > 1"))
        salted_edges = self._salted(edges, "pmod(xxhash64(dst), _salts)")
        self._edges = salted_edges.repartition(
            choose_partition_count(edges), "src", "_salt"
        )

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self._hub_count:
            df = df.join(self._hubs, "src", "left").fillna({"_salts": 1})
        else:
            df = df.withColumn("_salts", F.lit(1).cast("long"))
        return df.withColumn("_salt", F.expr(salt_expr)).drop("_salts")

    def send(self, values: DataFrame) -> DataFrame:
        """Send the row of each ``id`` along its outgoing edges. In the result, ``id`` is the destination vertex."""
        salted_values = self._salted(
            values.withColumnRenamed("id", "src"), "explode(sequence(0, _salts - 1))"
        )
        # Vertices are evenly distributed, so use them as the build side of a hash join to avoid sorting the edges.
        messages = self._edges.join(
            salted_values.hint("shuffle_hash"), ["src", "_salt"]
        )
        return messages.drop("src", "_salt").withColumnRenamed("dst", "id")

    def __enter__(self) -> "Fanout":
        self._edges.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()
