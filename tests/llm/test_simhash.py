"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sparksieve.llm import queries
from sparksieve.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sample_texts,
    create_texts_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import plain
from tests.support.tables import assert_same_rows, create_df, collect_rows


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_labels(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return plain.components(
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    )


def reference_groups(docs):
    hashed_docs = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    labels = reference_labels([fingerprint for _, fingerprint in hashed_docs])
    min_doc_ids = {
        labels.get(fingerprint, fingerprint): doc_id
        for doc_id, fingerprint in sorted(
            row for row in hashed_docs if None not in row
        )[::-1]
    }
    return [
        (doc_id, fingerprint, min_doc_ids.get(labels.get(fingerprint, fingerprint)))
        for doc_id, fingerprint in hashed_docs
    ]


def test_sample_document_groups_match_reference(spark, sample_tables):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(
            sample_texts(sample_tables)
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_tables.path), expected)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_finds_all_near_duplicates_with_skewed_segments(spark, max_distance):
    rng = random.Random(max_distance)

    def flip_random_bits(fingerprint, bits, max_flips):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(1, max_flips))
        )

    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(150)]]
    perturbed = [
        flip_random_bits(centre, range(64), 5) for centre in centres for _ in range(3)
    ]
    dense_cluster = [flip_random_bits(centres[2], range(30, 64), 9) for _ in range(400)]
    signed_fingerprints = (
        np.array([*centres, *perturbed, *dense_cluster], np.uint64)
        .view(np.int64)
        .tolist()
    )
    edges_df = find_near_duplicate_edges(
        create_df(
            spark, [(value,) for value in signed_fingerprints], "fingerprint long"
        ),
        max_distance,
        block_size=40,
    )
    assert plain.components(collect_rows(edges_df)) == reference_labels(
        signed_fingerprints, max_distance
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    docs = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (None, "one"),
        (21, f"{EDGE_CASE_ROWS[8][1]} and more"),
    ]
    input_df = with_conflicting_columns(create_texts_df(spark, docs))
    expected = [
        (doc_id, fingerprint - (fingerprint >> 63 << 64), group_id)
        for doc_id, fingerprint, group_id in reference_groups(docs)
    ]
    assert_same_rows(find_near_duplicate_groups(input_df), expected)
    retained_rows = [row for row in EDGE_CASE_ROWS[:-1] if row[0] not in (1, 2)]
    assert_same_rows(
        drop_near_duplicates(input_df),
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in retained_rows],
    )
