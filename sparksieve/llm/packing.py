"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksieve.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from sparksieve.llm.bin_completion import pack_by_bin_completion
from sparksieve.llm.corpus import select_id_and_text, make_temp_column_names
from sparksieve.llm.tokenizing import Vocabulary
from sparksieve.storage.scratch import save_with_metric
from sparksieve.storage.sizing import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 2048


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text`` in full and split it into chunks of ``capacity`` tokens. The first may be shorter.

    Returns one row per chunk: ``doc_id``, 0-based ``piece``, ``start`` offset in the document, ``length``, and ``ids``
    as little-endian 32-bit integers. Null text is treated as empty, giving one chunk with only the end token. Rows are
    chunked independently, even with null or duplicate ids. Other columns are ignored; empty input returns no rows.
    """

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in vocabulary.encode(batches):
            extra_chunks, first_lengths = np.divmod(np.diff(offsets) - 1, capacity)
            doc_idx = np.repeat(np.arange(len(doc_ids)), extra_chunks + 1)
            chunk_idx = concat_ranges(
                np.zeros(len(doc_ids), np.int64), extra_chunks + 1
            ).astype(np.int32)
            lengths = np.where(chunk_idx == 0, first_lengths[doc_idx] + 1, capacity)
            bounds = sizes_to_offsets(lengths)
            columns = [
                doc_ids.take(doc_idx),
                chunk_idx,
                bounds[:-1] - offsets[doc_idx],
                lengths,
                to_binary_array(token_ids, bounds),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(
        split_into_chunks, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_size: int = 16_384,
    steps_per_chunk: int = 50,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, keeping each sequence within ``capacity``.

    A full-length chunk gets its own sequence. The rest are hash-partitioned into groups of about ``group_size``,
    so each group reflects the corpus's length distribution, and packed by bin completion. Packing tasks receive
    lengths, not tokens. ``steps_per_chunk`` limits the search to improve on best fit; every chunk is still packed.

    Duplicate rows are packed separately, and empty input produces empty output. Other columns are preserved, but
    ``sequence_id`` and ``offset`` are overwritten. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    row_col, sequence_col, offset_col = make_temp_column_names(
        chunks, "row", "sequence", "offset"
    )
    length = F.col("length")
    counts = F.struct(
        F.count_if(length < capacity),
        F.count("*") - F.count_if(length.between(1, capacity)),
    )
    indexed, (short_count, invalid_count) = save_with_metric(
        chunks.withColumn(row_col, F.monotonically_increasing_id()), counts
    )
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        row_ids_by_length = defaultdict(list)
        for row_id, size in sorted(zip(group["row"].to_pylist(), lengths)):
            row_ids_by_length[size].append(row_id)
        row_ids, sequence_ids, offsets = [], [], []
        for sizes in pack_by_bin_completion(
            lengths, capacity, steps_per_chunk * len(lengths)
        ):
            bin_row_ids = [row_ids_by_length[size].pop() for size in sizes]
            row_ids += bin_row_ids
            sequence_ids += bin_row_ids[:1] * len(bin_row_ids)
            offsets += sizes_to_offsets(sizes)[:-1].tolist()
        return pa.table({"row": row_ids, "sequence": sequence_ids, "offset": offsets})

    short_chunks = indexed.filter(length < capacity)
    group_id = F.pmod(F.xxhash64(row_col), F.lit(short_count // group_size + 1))
    groups = short_chunks.select(group_id, row_col, length).toDF(
        "group", "row", "length"
    )
    groups = groups.repartition(get_shuffle_partitions(groups), "group").groupBy(
        "group"
    )
    assignments = groups.applyInArrow(
        pack_group, "row long, sequence long, offset long"
    ).toDF(row_col, sequence_col, offset_col)
    full_chunks = indexed.filter(length == capacity).withColumns(
        {sequence_col: F.col(row_col), offset_col: F.lit(0)}
    )
    packed = full_chunks.unionByName(short_chunks.join(assignments, row_col))
    return packed.withColumns(
        {"sequence_id": F.col(sequence_col), "offset": F.col(offset_col)}
    ).drop(row_col, sequence_col, offset_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks by ``sequence_id`` into ``n_tokens``, ``ids``, ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
