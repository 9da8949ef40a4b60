"""Near-duplicate document detection with SimHash (Charikar, STOC 2002) and deletion-variant signatures.

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance ``k`` has a segment that
differs in at most one bit (Zhang et al., SSDBM 2013). Such segments match once that bit is a wildcard, so an
equi-join on single-wildcard variants finds them. The resulting candidate fingerprint pairs are then verified.

Large duplicate groups do not cause skew. Fingerprints are deduplicated first, and variants are generated from
distinct segments, so each variant has at most one match. Fingerprints that share a segment are verified
in tiles of bounded size, which emit only a spanning forest of the matching pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparksieve.functions.columns import quoted
from sparksieve.graph.components import connected_components
from sparksieve.llm.arrays import chunk_by_size, concat_ranges, build_spanning_forest
from sparksieve.llm.corpus import row_key, text_or_empty
from sparksieve.operators.relational import (
    join_null_safe,
    first_per_key,
    with_group_aggregates,
)
from sparksieve.storage.scratch import save, compute_and_save

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_SIZE = 512

_SHINGLES_PER_BATCH = 65_535
_PAIRS_PER_BATCH = 1 << 20


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` are ASCII-only, as the fingerprint definition requires.
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of non-null text as a long: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Shorter text
    forms a single shingle, and text with no words has a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprint(text.cast("binary"))


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``segment``, a struct of its ``number`` and masked ``bits``."""
    masks = [
        np.bitwise_or.reduce(bits)
        for bits in np.array_split(1 << np.arange(64), max_distance // 2 + 1)
    ]
    segments = [
        f"struct({number} AS number, fingerprint & {mask}L AS bits)"
        for number, mask in enumerate(masks)
    ]
    return fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(segments)})) AS segment"
    )


def _match_segments(segments: DataFrame) -> DataFrame:
    """Return pairs of distinct segments that share a single-wildcard variant, with their block counts.

    The wildcard is encoded as 0, so a segment is already its own variant for each unset bit, and only
    set bits need a variant row.
    """
    set_bits = "filter(sequence(0, 63), bit -> getbit(segment.bits, bit) = 1)"
    variants = segments.selectExpr(
        "segment AS other", "blocks AS other_blocks", f"explode({set_bits}) AS wildcard"
    )
    variant = F.expr(
        "struct(other.number AS number, other.bits ^ shiftleft(1L, wildcard) AS bits)"
    )
    matches = variants.join(segments, variant == F.col("segment"))
    return matches.select("segment", "blocks", "other", "other_blocks")


def _verify_candidate_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch_slice in chunk_by_size(
        left.value_lengths().to_numpy() * right.value_lengths().to_numpy(),
        _PAIRS_PER_BATCH,
    ):
        left_batch = left[batch_slice]
        right_batch = right[batch_slice]
        tile_idx = left_batch.value_parent_indices().to_numpy()
        pair_counts = right_batch.value_lengths().to_numpy()[tile_idx]
        src = np.repeat(left_batch.flatten().to_numpy(), pair_counts)
        dst = right_batch.values.to_numpy()[
            concat_ranges(right_batch.offsets.to_numpy()[tile_idx], pair_counts)
        ]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        yield pa.record_batch(
            list(build_spanning_forest(src[is_match], dst[is_match])), ["src", "dst"]
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all near-duplicate ``fingerprint`` pairs."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    members = _explode_segments(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    sizes = members.groupBy("segment").agg(F.count("*").alias("size"))
    segments = save(sizes.selectExpr("*", f"(size - 1) div {block_size} + 1 AS blocks"))
    bucketed = join_null_safe(members, segments, ["segment"]).selectExpr(
        "*", "pmod(xxhash64(fingerprint), blocks) AS block"
    )
    blocks = save(
        bucketed.groupBy("segment", "block").agg(
            F.collect_list("fingerprint").alias("members")
        )
    )

    self_matches = segments.filter("size > 1").select(
        "segment", "blocks", "segment", "blocks"
    )
    tiles = (
        _match_segments(segments)
        .union(self_matches)
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
        .join(blocks, ["segment", "block"])
        .selectExpr(
            "*",
            "explode(sequence(if(segment = other, block, 0), other_blocks - 1)) AS other_block",
        )
        .join(
            blocks.toDF("other", "other_block", "other_members"),
            ["other", "other_block"],
        )
    )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _verify_candidate_pairs(
                batch["members"], batch["other_members"], max_distance
            )

    return tiles.select("members", "other_members").mapInArrow(
        verify_tiles, "src long, dst long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key as ``row``, its ``fingerprint``, and its group's smallest fingerprint as ``component``."""

    def label_rows() -> DataFrame:
        rows = save(
            docs.select(
                row_key().alias("row"),
                simhash(text_or_empty(), shingle_words).alias("fingerprint"),
            )
        )
        labels = connected_components(
            find_near_duplicate_edges(rows, max_distance)
        ).toDF("fingerprint", "component")
        return rows.join(labels, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )

    return compute_and_save(docs.sparkSession, label_rows)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, full-text ``fingerprint``, and its group's smallest id as ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Text that is
    null or has no words gets a fingerprint of zero, which is matched like any other. Rows with null or
    duplicate ids are preserved; a group with only null ids has a null ``component_id``. Empty input produces
    empty output, and other columns are ignored.
    """
    rows = _assign_components(docs, shingle_words, max_distance).select(
        "row.doc_id", "fingerprint", "component"
    )
    return with_group_aggregates(
        rows, ["component"], component_id=F.min("doc_id")
    ).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by row content for deterministic output.
    """
    rows = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = first_per_key(
        rows, ["component"], F.asc_nulls_last("row.doc_id"), "row.text_hash"
    ).select("row")
    metadata_json = F.to_json(
        F.struct(*[F.col(quoted(name)) for name in docs.columns if name != "text"])
    )
    keyed_docs = docs.select(
        row_key().alias("row"),
        F.xxhash64(metadata_json).alias("tie"),
        F.struct("*").alias("doc"),
    )
    return (
        first_per_key(keyed_docs, ["row"], "tie")
        .join(canonical_keys, "row", "left_semi")
        .select("doc.*")
    )
