"""Helpers for estimating scan sizes and choosing partition counts."""

from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1024 * 1024
# An estimate of a petabyte or more means Spark has no size statistics, e.g. for a Kafka batch.
UNKNOWN_BYTES = 2**50
BATCH_BYTES_CONF_KEY = "spark.sparksieve.batchBytes"


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def core_count(df: DataFrame) -> int:
    """Return the number of tasks that can run concurrently (the default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch: the ``BATCH_BYTES_CONF_KEY`` setting, or 1 GiB per core by default."""
    return int(
        spark.conf.get(BATCH_BYTES_CONF_KEY, None)
        or 1024 * MEGABYTE * spark.sparkContext.defaultParallelism
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def leaves_cores_idle(df: DataFrame) -> bool:
    """Check whether a Parquet scan is large enough to repartition but likely has fewer row groups than cores."""
    return MEGABYTE // 4 < estimated_bytes(df) < core_count(df) * 32 * MEGABYTE


def choose_partition_count(df: DataFrame) -> int:
    """Return the shuffle partition count, reduced for small scans since Spark does not coalesce cached plans."""
    return min(
        get_shuffle_partitions(df), max(core_count(df), estimated_bytes(df) // MEGABYTE)
    )
