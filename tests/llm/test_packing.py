"""Test bin completion against exhaustive search, and packed sequences against the documents' token ids."""

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pytest

from sparksieve.llm import queries
from sparksieve.llm.bin_completion import best_fit, pack_by_bin_completion, lower_bound
from sparksieve.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from sparksieve.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sample_texts,
    create_texts_df,
    token_ids,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, create_df, collect_rows


def optimal_bin_count(lengths, capacity):
    @cache
    def solve_subset(subset_mask):
        candidates = []
        for index, length in enumerate(lengths):
            if subset_mask >> index & 1:
                bins, last_load = solve_subset(subset_mask ^ 1 << index)
                candidates.append(
                    (bins, last_load + length)
                    if last_load + length <= capacity
                    else (bins + 1, length)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset(2 ** len(lengths) - 1)[0]


def reference_chunks(docs, capacity):
    for doc_id, text in docs:
        ids = np.array(token_ids(text), "<u4")
        bounds = [0, *reversed(range(len(ids), 0, -capacity))]
        for chunk_index, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


def count_gapless_sequences(packed_df, capacity):
    spans_by_sequence = defaultdict(list)
    for sequence_id, *span in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        spans_by_sequence[sequence_id].append(span)
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(spans_by_sequence)


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for case in range(600):
        capacity = rng.choice([12, 30, 100])
        min_length, max_length = (
            (1, capacity) if case % 3 == 0 else (capacity // 6, capacity // 2)
        )
        lengths = [rng.randint(min_length, max_length) for _ in range(case % 12)]
        bins = pack_by_bin_completion(lengths, capacity, steps=10**6)
        assert sorted(chain(*bins)) == sorted(lengths) and all(
            sum(items) <= capacity for items in bins
        )
        assert (
            lower_bound(lengths, capacity)
            <= len(bins)
            == optimal_bin_count(lengths, capacity)
        )
        num_improved += len(bins) < len(best_fit(lengths, capacity))
    assert num_improved > 10


@pytest.mark.parametrize("steps", [0, 30, 20_000])
def test_packs_all_items_when_step_budget_is_exhausted(steps):
    lengths = [1] * 3000 + random.Random(1).choices(range(400, 900, 2), k=500)
    bins = pack_by_bin_completion(lengths, 2047, steps)
    assert sorted(chain(*bins)) == sorted(lengths) and len(bins) <= len(
        best_fit(lengths, 2047)
    )


def test_packs_and_assembles_edge_case_rows_across_multiple_groups(spark):
    docs = EDGE_CASE_ROWS + [(50 + i % 7, "word " * i) for i in range(200)]
    chunks_df = chunk_documents(
        with_conflicting_columns(create_texts_df(spark, docs)),
        Vocabulary.load(spark),
        64,
    )
    packed_df = pack_pieces(with_conflicting_columns(chunks_df), 64, group_size=50)
    assert_same_rows(
        packed_df.select(*chunks_df.columns, "_row"),
        [(*chunk, "extra") for chunk in reference_chunks(docs, 64)],
    )

    sequences = collect_rows(assemble_sequences(packed_df))
    assert len(sequences) == count_gapless_sequences(packed_df, 64)
    unpacked_chunks = [
        (doc_id, ids[4 * start : 4 * stop])
        for _, n_tokens, ids, doc_ids, offsets in sequences
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], n_tokens])
    ]
    assert_same_rows(chunks_df.select("doc_id", "ids"), unpacked_chunks)


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, [(None,), (0,), (5,), (9,)], "length long"), 8)


def test_sample_documents_pack_into_near_optimal_sequence_count(spark, sample_tables):
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(sample_texts(sample_tables), 2048)
    ]
    packed_df = queries.packed_pieces(spark, sample_tables.path)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= lower_bound([chunk[3] for chunk in expected], 2048) + 1
    )
