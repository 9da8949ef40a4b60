"""Map the words of a corpus to integer ids for language modelling.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. They are grouped
into size-bounded blocks, and only each block's distinct words are shuffled. The vocabulary is a DataFrame
that is never collected to the driver. It is hash-partitioned into stripes, and a word's id is
``position * num_stripes + stripe``. Positions within a stripe start at 1; id 0 marks out-of-vocabulary words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksieve.llm.arrays import sizes_to_offsets, split_text_batches
from sparksieve.llm.corpus import text_or_empty
from sparksieve.llm.planes import pack_arrays, unpack_arrays
from sparksieve.storage.scratch import save_with_metric

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

_DOCUMENTS_DDL = (
    "documents array<struct<doc_id: long, held_out: boolean, n_tokens: long>>"
)


def _tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    dict_encoded = pa.concat_arrays(
        [pa.array([END_TOKEN], word_lists.type.value_type), word_lists.flatten()]
    ).dictionary_encode()
    # Leading and trailing whitespace yields empty strings. Mark the real text ends with -1 before dropping them.
    marked_indices = np.insert(
        dict_encoded.indices.to_numpy()[1:], word_lists.offsets.to_numpy()[1:], -1
    )
    tokens = np.maximum(marked_indices[marked_indices != 0], 0)
    lengths = np.diff(np.flatnonzero(tokens == 0), prepend=-1)
    is_training = np.repeat(~np.asarray(batch["held_out"]), lengths)
    counts = np.bincount(tokens[is_training], minlength=len(dict_encoded.dictionary))

    def to_single_row_list(**fields: pa.Array | np.ndarray) -> pa.Array:
        values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "documents": to_single_row_list(
                doc_id=batch["doc_id"], held_out=batch["held_out"], n_tokens=lengths
            ),
            "words": to_single_row_list(word=dict_encoded.dictionary, count=counts),
            "tokens": [pack_arrays(tokens)],
            "n_tokens": [len(tokens)],
        }
    )


def tokenize_documents(
    docs: DataFrame, held_out: Column, block_bytes: int
) -> tuple[DataFrame, int]:
    """Save documents as blocks whose ``tokens`` index their own ``words``. Return the blocks and total token count."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    blocks = texts.mapInArrow(
        lambda batches: map(_tokenize_batch, split_text_batches(batches, block_bytes)),
        f"{_DOCUMENTS_DDL}, words array<struct<word: string, count: long>>, tokens binary, n_tokens long",
    )
    blocks, num_tokens = save_with_metric(
        blocks.withColumn("block", F.monotonically_increasing_id()), F.sum("n_tokens")
    )
    return blocks, num_tokens or 0


def compute_num_stripes(num_tokens: int, tokens_per_cell: int) -> int:
    """Return the number of stripes that gives each cell (a pair of stripes) about ``tokens_per_cell`` tokens."""
    return math.isqrt(num_tokens // tokens_per_cell) + 1


def build_vocabulary(blocks: DataFrame, num_stripes: int) -> DataFrame:
    """Return each ``word`` in the training documents from ``tokenize_documents``, with its training ``count`` and ``id``."""
    word_counts = (
        blocks.select(F.inline("words"))
        .filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    striped = word_counts.withColumn(
        "stripe", F.pmod(F.xxhash64("word"), F.lit(num_stripes))
    )
    # Frequent words get low positions, which take fewer bytes.
    position = F.row_number().over(
        Window.partitionBy("stripe").orderBy(F.desc("count"), "word")
    )
    return striped.select(
        "word",
        "count",
        (position.cast("long") * num_stripes + F.col("stripe")).alias("id"),
    )


def assign_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map the block-local ``tokens`` from ``tokenize_documents`` to the global ids from ``build_vocabulary``.

    For each document, ``n_known`` is the number of in-vocabulary tokens and ``log_counts`` is the sum of
    ``log10(count + 1)`` over those tokens.
    """

    def remap_tokens(block: pa.Table, block_vocab: pa.Table) -> pa.Table:
        (tokens,) = unpack_arrays(block["tokens"][0].as_py())
        ids, counts = np.zeros((2, tokens.max() + 1), np.int64)
        ids[block_vocab["number"].to_numpy()] = block_vocab["id"].to_numpy()
        counts[block_vocab["number"].to_numpy()] = block_vocab["count"].to_numpy()
        doc_starts = sizes_to_offsets(
            block["documents"][0].values.field("n_tokens").to_numpy()
        )[:-1]
        return pa.table(
            {
                "block": block["block"],
                "documents": block["documents"],
                "tokens": [pack_arrays(ids[tokens])],
                "n_known": [
                    np.add.reduceat((counts > 0)[tokens], doc_starts, dtype=np.int64)
                ],
                "log_counts": [
                    np.add.reduceat(np.log10(counts + 1)[tokens], doc_starts)
                ],
            }
        )

    block_words = blocks.select("block", F.posexplode("words.word")).toDF(
        "used_in", "number", "word"
    )
    vocab_by_block = (
        block_words.join(vocabulary, "word").drop("word").groupBy("used_in")
    )
    cogrouped = (
        blocks.select("block", "documents", "tokens")
        .groupBy("block")
        .cogroup(vocab_by_block)
    )
    schema = f"block long, {_DOCUMENTS_DDL}, tokens binary, n_known array<long>, log_counts array<double>"
    return cogrouped.applyInArrow(remap_tokens, schema)


@dataclass(frozen=True)
class Bigrams:
    """A block's bigrams, one per token: the ``cell`` and the within-stripe positions of ``context`` and ``word``."""

    cell: np.ndarray
    context: np.ndarray
    word: np.ndarray

    @classmethod
    def of_blocks(
        cls, batches: Iterator[pa.RecordBatch], num_stripes: int
    ) -> Iterator[tuple[dict, "Bigrams"]]:
        """Yield each row from ``assign_word_ids`` with its bigrams. A text's first word uses the end token as context."""
        for batch in batches:
            for index in range(len(batch)):
                block = {name: batch[name][index] for name in batch.schema.names}
                position, stripe = (
                    part.astype(np.int32)
                    for part in np.divmod(
                        *unpack_arrays(block["tokens"].as_py()), num_stripes
                    )
                )
                yield block, cls(
                    np.roll(stripe, 1) * num_stripes + stripe,
                    np.roll(position, 1),
                    position,
                )
