"""Corpus table schemas and column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from sparksieve.schemas import INT, LONG, STRING, nullable_struct
from sparksieve.sources.tables import read_parquet

TABLE_SCHEMAS = {
    "documents": nullable_struct(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": nullable_struct(doc_id=LONG, quality=INT, toxic=INT),
    "embeddings": nullable_struct(
        vec_id=LONG, embedding=ArrayType(FloatType()), label=INT
    ),
    "conversations": nullable_struct(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
}
# Only ASCII whitespace separates words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and validate it against its schema in ``TABLE_SCHEMAS``."""
    return read_parquet(spark, f"{tables_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and ``text``, with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def row_key() -> Column:
    """Return a compact, non-null key that uses a text hash to distinguish rows with a null or duplicate ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that cannot collide with the columns of ``df``."""
    prefix = "_" * (
        1 + max(len(column) - len(column.lstrip("_")) for column in df.columns)
    )
    return [prefix + name for name in names]


def bounded_sample(df: DataFrame, key: str, row_count: int, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` of the ``row_count`` rows by hashing ``key``."""
    bucket = F.pmod(F.xxhash64(key), F.lit(max(row_count, 1)))
    return df.filter(bucket < limit).orderBy(bucket, key).limit(limit)
