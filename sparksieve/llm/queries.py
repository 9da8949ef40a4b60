"""Queries that run each operator on its full input table. Each takes ``(spark, tables_dir)``.

Large outputs, such as text or token ids, are reported as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksieve.llm.corpus import load_table, text_or_empty
from sparksieve.llm.embedding_dedup import dedup_embeddings
from sparksieve.llm.language_model import PitmanYorModel
from sparksieve.llm.line_dedup import dedup_lines
from sparksieve.llm.mixing import mix_sources
from sparksieve.llm.multi_index import MultiIndex
from sparksieve.llm.packing import chunk_documents, pack_pieces
from sparksieve.llm.simhash import find_near_duplicate_groups
from sparksieve.llm.token_files import read_token_files, write_token_files
from sparksieve.llm.tokenizing import Vocabulary
from sparksieve.llm.toxicity import fit_toxicity
from sparksieve.storage.scratch import create_scratch_folder

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping the first document's, and report line counts and a text digest."""
    deduped = dedup_lines(load_table(spark, tables_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents as token shards, read them back, and report each document's position and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/shards"
    write_token_files(
        load_table(spark, tables_dir, "documents"), path, Vocabulary.load(spark)
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources by ``SOURCE_WEIGHTS``, with their total word count as budget, and report usage per document."""
    usage = mix_sources(
        load_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load_table(spark, tables_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings with the same label and high cosine similarity, and keep the first of each group."""
    return dedup_embeddings(load_table(spark, tables_dir, "embeddings"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences, and report each chunk's position and checksum."""
    chunks = chunk_documents(
        load_table(spark, tables_dir, "documents"), Vocabulary.load(spark)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all embeddings, and find the 20 nearest neighbours by inner product for each id divisible by 20."""
    embeddings = load_table(spark, tables_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the labelled documents, and score every document for explicit insults, implicit abuse and toxicity."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (
        fit_toxicity(docs, load_table(spark, tables_dir, "labels"))
        .score(docs)
        .drop("text")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on 6/7 of the corpus, and an add-one unigram baseline."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return PitmanYorModel.fit(
        load_table(spark, tables_dir, "documents"), held_out
    ).score()
