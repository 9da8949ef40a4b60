"""Parquet folders bucketed by a key, so joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so a folder is temporarily registered as an external table
to write it or to resolve a scan. The bucket count is stored as a marker in the folder itself.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparksieve.functions.columns import quoted
from sparksieve.storage import paths

_BUCKET_MARKER_PREFIX = "_buckets-"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"sparksieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return a folder's bucket count, or ``None`` if it is not bucketed."""
    markers = paths.list_names(spark, path, f"{_BUCKET_MARKER_PREFIX}*")
    return int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX)) if markers else None


def write_buckets(
    df: DataFrame, uri: str, bucket_columns: Sequence[str], num_buckets: int
) -> None:
    """Write one sorted file per bucket to a folder that does not exist yet."""
    writer = (
        df.repartition(num_buckets, *bucket_columns)
        .write.bucketBy(num_buckets, *bucket_columns)
        .sortBy(*bucket_columns)
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=uri, __globPaths__="false"
        )
    paths.NewFolder(df.sparkSession, f"{uri}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def read_buckets(
    spark: SparkSession,
    base_path: str,
    folders: Sequence[str],
    schema: StructType,
    bucket_columns: Sequence[str],
) -> DataFrame:
    """Read ``folders`` under ``base_path`` in one scan, which is bucketed if they all have the same bucket count."""
    alternatives = ",".join(paths.escape_glob(folder) for folder in folders)
    pattern = (
        f"{paths.escape_glob(paths.qualify_path(spark, base_path))}/{{{alternatives}}}"
    )
    num_buckets, *other_counts = {
        get_bucket_count(spark, f"{base_path}/{folder}") for folder in folders
    }
    if num_buckets is None or other_counts:
        return spark.read.schema(schema).parquet(pattern)
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quoted, bucket_columns))}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)
