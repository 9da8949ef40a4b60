"""Bounded-size sketches for approximate queries. Sketches can be stored and merged."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksieve.operators.relational import filter_not_null
from sparksieve.schemas import LONG, nullable_struct
from sparksieve.storage.buckets import get_bucket_count, read_buckets, write_buckets
from sparksieve.storage.paths import NewFolder, qualify_path
from sparksieve.storage.scratch import save
from sparksieve.storage.sizing import get_shuffle_partitions

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14
_MERGE_GROUPS = 256
_WORDS_PER_BLOCK = 4
_VALUES_PER_BLOCK = 16
_MIN_BLOCKS_PER_BUCKET = 65_536
_BLOOM_BLOCK_SCHEMA = nullable_struct(
    block=LONG,
    **{f"word_{word}": LONG for word in range(_WORDS_PER_BLOCK)},
    block_count=LONG,
)


def build_hll_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of the non-null ``column`` values per key."""
    # Hash first to support values of any type, including empty strings, which the sketch would otherwise skip.
    sketch = F.hll_sketch_agg(F.xxhash64(column), _HLL_LOG2_REGISTERS)
    return (
        filter_not_null(df, column)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``build_hll_sketches`` results from multiple batches, as if built from a single batch."""
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def distinct_estimate() -> Column:
    """Estimate the distinct count from a row's ``sketch``, independent of input order and duplicates."""
    # Union the sketch with itself, because an unmerged sketch uses an order-dependent estimator.
    return F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))


def running_distinct_estimate(period_col: str) -> Column:
    """Estimate the cumulative distinct count by ``period_col``. A single task reads all sketches, one per period."""
    return F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(Window.orderBy(period_col))
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that make up at least ``share`` of the non-null rows, each with a count ``estimate``.

    Values below ``share / 2`` are never reported, and estimated frequencies are accurate to within ``share / 4``.
    Each task builds a frequent-items sketch. These are merged in two stages so that no task receives them all.
    """
    max_tracked = ceil(16 / share)
    top_k = ceil(2 / share)
    values = filter_not_null(df, column).select(
        F.col(column).alias("item"), F.spark_partition_id().alias("task")
    )
    return (
        values.groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
        )
        # Unlike a global aggregate, a constant key yields no row for empty input. Spark cannot combine zero sketches.
        .groupBy(F.lit(True))
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= 0.75 * share * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )


def _block_index(hash_col: str, block_count: int) -> Column:
    return F.expr(f"pmod(xxhash64({hash_col}), {block_count}L) AS block")


def _word_mask_sql(hash_col: str, word: int) -> str:
    """Build SQL for the mask of the two bits a value sets in a word. Each bit position uses six bits of the hash."""
    bits = [
        f"shiftleft(1L, int(shiftright({hash_col}, {12 * word + shift}) & 63))"
        for shift in (0, 6)
    ]
    return f"({' | '.join(bits)})"


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with a false positive rate of about 0.2% and no false negatives.

    The filter is a table of 256-bit blocks, sized at 16 bits per value, with all bits for a value in one block
    (Putze et al., 2007). It can therefore be built with an aggregation and probed with one join, and never
    needs to fit on a single machine.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from the values of a column."""
        block_count = df.count() // _VALUES_PER_BLOCK + 1
        words = [
            F.expr(f"bit_or({_word_mask_sql('hash', word)}) AS word_{word}")
            for word in range(_WORDS_PER_BLOCK)
        ]
        hashes = df.select(F.xxhash64(column).alias("hash"))
        return cls(
            hashes.groupBy(_block_index("hash", block_count)).agg(*words), block_count
        )

    def save(self, path: str) -> "BloomFilter":
        """Write the filter to a new path and return the reloaded copy, bucketed so that probes do not shuffle it."""
        spark = self.blocks.sparkSession
        blocks = self.blocks.selectExpr("*", f"{self.block_count}L AS block_count")
        bucket_count = min(
            get_shuffle_partitions(blocks),
            self.block_count // _MIN_BLOCKS_PER_BUCKET + 1,
        )
        write_buckets(blocks, NewFolder(spark, path).uri, ["block"], bucket_count)
        return BloomFilter.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Read a stored filter."""
        parent, _, folder = qualify_path(spark, path).rpartition("/")
        if get_bucket_count(spark, path) is None:
            raise FileNotFoundError(f"no complete filter is stored at {path}")
        blocks = read_buckets(spark, parent, [folder], _BLOOM_BLOCK_SCHEMA, ["block"])
        first_row = blocks.select("block_count").first()
        return cls(blocks.drop("block_count"), first_row[0] if first_row else 1)

    def _hits(self, hashed: DataFrame) -> DataFrame:
        all_bits_set = " AND ".join(
            f"({_word_mask_sql('_hash', word)} & ~word_{word}) = 0"
            for word in range(_WORDS_PER_BLOCK)
        )
        return (
            hashed.select("*", _block_index("_hash", self.block_count))
            .join(self.blocks, "block")
            .filter(all_bits_set)
        )

    def possible_values(self, df: DataFrame, column: str) -> DataFrame:
        """Return the distinct values of a column that may be in the set."""
        return self._hits(
            df.select(column).distinct().withColumn("_hash", F.xxhash64(column))
        ).select(column)

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only for values that are definitely not in the set.

        Each distinct value is looked up once, regardless of duplicates. The hits are materialized so that Spark
        can tell whether they are small enough to broadcast, which avoids shuffling ``df``.
        """
        hashed = df.withColumn("_hash", F.xxhash64(column))
        hits = save(
            self._hits(hashed.select("_hash").distinct()).selectExpr(
                "_hash", "true AS _hit"
            )
        )
        return hashed.join(hits, "_hash", "left").select(
            *df.columns, F.col("_hit").isNotNull().alias(output_col)
        )
