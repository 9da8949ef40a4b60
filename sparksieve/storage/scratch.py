"""Materialize intermediate results in the cluster's shared checkpoint directory.

Jobs truncate their lineage here, so losing an executor only reruns its active tasks. There are two options.
``save`` writes Parquet, so Spark knows the result's actual size and can prune scans of it. ``checkpoint``
is cheaper, but inherits its plan's size estimate, which multiplies with every join.
"""

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparksieve.session import temporary_settings
from sparksieve.storage import paths
from sparksieve.storage.sizing import MEGABYTE

# Without this, shuffle files remain until their plans are garbage-collected and accumulate in iterative jobs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Parquet's default row group size, which is buffered for each open output file.
_ROW_GROUP_BYTES = 128 * MEGABYTE

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master != "local" and not spark_context.master.startswith(
            "local["
        ):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sparksieve-")
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a folder of a new name under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends or, outside any, until the application does.
    """
    folder = paths.NewFolder(
        spark, f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.remove_on_exit()
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables saved inside the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block. Lineage is preserved, so it can be recomputed after executor loss."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that does not exist yet, clean up its shuffle files, and read it back."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(paths.escape_glob(path))


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back."""
    return write_parquet(df, f"{create_scratch_folder(df.sparkSession, 'saved')}/rows")


def save_partitioned(df: DataFrame, column: str, values: Collection[str]) -> DataFrame:
    """Save the rows whose ``column`` is in a small set of ``values``, partitioned by it to allow partition pruning."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'saved')}/rows"
    # Allowing more writers than partition values avoids a sort in each task. They split one row group's buffer size.
    max_writers = len(values) + 1
    settings = {
        **_SHUFFLE_CLEANUP_CONF,
        "spark.sql.maxConcurrentOutputFileWriters": str(max_writers),
    }
    with temporary_settings(spark, settings):
        writer = df.filter(F.col(column).isin(*values)).write.partitionBy(column)
        writer.option("parquet.block.size", _ROW_GROUP_BYTES // max_writers).parquet(
            path
        )
    return spark.read.schema(df.schema).parquet(paths.escape_glob(path))


def compute_and_save(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Save the result of ``compute`` and delete any intermediate tables it saved."""
    folder = create_scratch_folder(spark, "saved")
    with scratch_scope():
        return write_parquet(compute(), f"{folder}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and return the checkpointed DataFrame."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _materialize_with_metric(
    materialize: Callable[[DataFrame], DataFrame], df: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def save_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like ``save``, but also compute an aggregate metric during the write."""
    return _materialize_with_metric(save, df, metric)


def save_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``save``, but also count the rows during the write."""
    return save_with_metric(df, F.count(F.lit(1)))


def checkpoint_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like ``checkpoint``, but also compute an aggregate metric during the write."""
    return _materialize_with_metric(checkpoint, df, metric)
