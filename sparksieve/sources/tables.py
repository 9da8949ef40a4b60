"""Readers for the Parquet tables in ``schemas.TABLES``, each stored as ``<tables_dir>/<name>.parquet``.

Set ``spread`` before expensive per-row work such as parsing. A table that is too small to use all
cores is then repartitioned across them; larger tables are not shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparksieve.schemas import TABLES, conform_to_schema
from sparksieve.storage.paths import escape_glob
from sparksieve.storage.sizing import batch_bytes, core_count, leaves_cores_idle


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    return df.repartition(core_count(df), *df.columns[:2])


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or folder and validate it against a declared schema."""
    source_df = spark.read.parquet(escape_glob(path))
    df = conform_to_schema(source_df, schema)
    return (
        _repartition_across_cores(df) if spread and leaves_cores_idle(source_df) else df
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, spread: bool = False
) -> DataFrame:
    """Stream a Parquet file or folder in place: existing data first, then any newly added files.

    A backlog is read in size-limited micro-batches. File order is not guaranteed, so a job that needs
    ordered rows should read a ``FolderTopic`` to which they were published in order.
    """
    static_df = spark.read.parquet(escape_glob(path))
    reader = spark.readStream.schema(static_df.schema).option(
        "maxBytesPerTrigger", batch_bytes(spark)
    )
    # A file stream needs a folder or a glob, and a table may be a single file.
    folder, slash, name = escape_glob(path).rstrip("/").rpartition("/")
    stream_df = conform_to_schema(reader.parquet(f"{folder}{slash}{{{name}}}"), schema)
    return (
        _repartition_across_cores(stream_df)
        if spread and leaves_cores_idle(static_df)
        else stream_df
    )


def load_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a declared table by name using ``read_parquet``."""
    return read_parquet(spark, f"{tables_dir}/{name}.parquet", TABLES[name], spread)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream a declared table by name using ``stream_parquet``."""
    return stream_parquet(spark, f"{tables_dir}/{name}.parquet", TABLES[name], spread)
