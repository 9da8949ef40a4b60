"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
including any extra ones. Null text is treated as empty, rows with null or duplicate ids get no special
handling, and empty input produces empty output. See the operators in ``sparksieve.llm`` for details.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.llm.corpus import load_table, make_temp_column_names
from sparksieve.llm.line_dedup import dedup_lines
from sparksieve.llm.mixing import mix_sources
from sparksieve.llm.packing import chunk_documents, pack_pieces
from sparksieve.llm.queries import SOURCE_WEIGHTS
from sparksieve.llm.simhash import drop_near_duplicates
from sparksieve.llm.tokenizing import Vocabulary
from sparksieve.llm.toxicity import fit_toxicity
from sparksieve.storage.scratch import compute_and_save


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table in ``sf_dir`` and drop the documents it flags."""
    return fit_toxicity(docs, load_table(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document. Emptied documents are retained."""
    count_columns = make_temp_column_names(docs, "n_lines", "n_dropped")
    n_chars = F.when(F.col(count_columns[1]) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        dedup_lines(docs, count_columns=count_columns)
        .withColumn("n_chars", n_chars)
        .drop(*count_columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate cluster. Documents with no words form one cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights, preserving their ids."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its chunks with token ids and sequence positions."""
    return pack_pieces(
        chunk_documents(docs, Vocabulary.load(spark)).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = compute_and_save(spark, partial(stage, spark, docs, sf_dir))
    return docs
