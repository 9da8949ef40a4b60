"""Deduplicate lines across documents to remove boilerplate such as menus and licence notices.

Two Bloom filters track the line hashes seen at least once and at least twice. Each task builds partial filters
that are merged per shard, so the filters scale with the corpus and are never assembled on a single node. Only
lines that match the seen-twice filter are grouped to confirm duplicates and pick the document that keeps them.

These are blocked Bloom filters: a line sets one bit in each of the four lanes of a single 64-bit word. The
seen-twice filter therefore reduces to a small table of the words that can match, and is probed with a join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksieve.functions.columns import evaluate_once
from sparksieve.functions.conversion import all_of
from sparksieve.functions.text import ascii_lower, sha256_bytes
from sparksieve.llm.arrays import run_offsets
from sparksieve.llm.corpus import (
    WHITE_SPACE,
    row_key,
    make_temp_column_names,
    text_or_empty,
)
from sparksieve.operators.relational import with_group_aggregates
from sparksieve.storage.scratch import save_with_count, compute_and_save
from sparksieve.storage.screening import MAX_BROADCAST_KEYS

# This load factor gives a false positive rate of about 1 in 200 unique lines.
LINES_PER_WORD = 4
WORDS_PER_SHARD = 1 << 16
_LANES, _LANE_BITS = 4, 16


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``row`` key, ``line`` index and ``digest`` of each normalised line of at least ``min_chars``."""
    texts = docs.select(row_key().alias("row"), text_or_empty())
    lines = texts.select(
        "row", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    stripped = F.btrim("content", F.lit(WHITE_SPACE))
    digest = sha256_bytes(ascii_lower(stripped))
    return lines.filter(F.length(stripped) >= min_chars).select(
        "row", "line", digest.alias("digest")
    )


def _with_bloom_position(line_hashes: DataFrame, num_words: int) -> DataFrame:
    bits = [
        f"shiftleft(1L, {lane * _LANE_BITS} + pmod(hash({lane}, digest), {_LANE_BITS}))"
        for lane in range(_LANES)
    ]
    return line_hashes.selectExpr(
        "*",
        f"pmod(xxhash64(digest), {num_words}) AS word",
        f"{' | '.join(bits)} AS mask",
    )


def _merge_filter_words(
    word: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the entries for each filter word pairwise. Bits set in both ``once`` masks are also set in ``twice``."""
    order = np.argsort(word)
    word = word[order]
    once = once[order]
    twice = twice[order]
    while len(offsets := run_offsets(word)) <= len(word):
        is_second = (
            np.arange(len(word)) - np.repeat(offsets[:-1], np.diff(offsets))
        ) % 2 == 1
        first_indices = np.flatnonzero(is_second) - 1
        twice[first_indices] |= twice[is_second] | (
            once[first_indices] & once[is_second]
        )
        once[first_indices] |= once[is_second]
        word = word[~is_second]
        once = once[~is_second]
        twice = twice[~is_second]
    return word, once, twice


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build both Bloom filters for each batch of lines, emitting one row of non-zero words per shard."""
    for batch in batches:
        masks = batch["mask"].to_numpy()
        word, once, twice = _merge_filter_words(
            batch["word"].to_numpy(), masks, np.zeros_like(masks)
        )
        shard = word // WORDS_PER_SHARD
        offsets = run_offsets(shard)
        entries = pa.StructArray.from_arrays(
            [word, once, twice], ["word", "once", "twice"]
        )
        yield pa.record_batch(
            {
                "shard": shard[offsets[:-1]],
                "entries": pa.ListArray.from_arrays(offsets, entries),
            }
        )


def _merge_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_start = key[0].as_py() * WORDS_PER_SHARD
    seen_once, seen_twice = np.zeros((2, WORDS_PER_SHARD), np.int64)
    for batch in batches:
        word, once, twice = _merge_filter_words(
            *[field.to_numpy() for field in batch["entries"].flatten().flatten()]
        )
        indices = word - shard_start
        seen_twice[indices] |= twice | (seen_once[indices] & once)
        seen_once[indices] |= once
    yield pa.record_batch(
        {
            "word": shard_start + np.flatnonzero(seen_twice),
            "twice": seen_twice[seen_twice != 0],
        }
    )


def find_duplicate_candidates(
    line_hashes: DataFrame,
    num_lines: int,
    lines_per_word: int = LINES_PER_WORD,
    max_broadcast_words: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return every row with a duplicate ``digest``, plus a few Bloom filter false positives.

    ``line_hashes`` must be a materialised DataFrame of ``num_lines`` rows. The seen-twice filter is joined
    on ``word``, and is broadcast if its row count is at most ``max_broadcast_words``.
    """
    positions = _with_bloom_position(line_hashes, num_lines // lines_per_word + 1)
    partial_filters = positions.select("word", "mask").mapInArrow(
        _build_partial_filters,
        "shard long, entries array<struct<word: long, once: long, twice: long>>",
    )
    seen_twice = partial_filters.groupBy("shard").applyInArrow(
        _merge_shard, "word long, twice long"
    )
    lane_checks = [
        F.shiftright("twice", lane * _LANE_BITS).bitwiseAND(2**_LANE_BITS - 1) != 0
        for lane in range(_LANES)
    ]
    seen_twice, num_words = save_with_count(seen_twice.filter(all_of(lane_checks)))
    probed = positions.join(
        F.broadcast(seen_twice) if num_words <= max_broadcast_words else seen_twice,
        "word",
    )
    return probed.filter("twice & mask = mask").select(*line_hashes.columns)


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.array_join(F.transform(keep_indices, lambda index: lines[index]), "\n")


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 10,
    count_columns: Sequence[str] = ("n_lines", "n_dropped"),
    lines_per_word: int = LINES_PER_WORD,
    max_broadcast_words: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the document with the lowest ``doc_id``.

    Lines are split on ``\\n``, normalised by trimming ASCII whitespace and lowercasing A to Z, and compared by
    SHA-256. Normalised lines shorter than ``min_chars`` code points are preserved, as are duplicates within the
    document that keeps the line. Every row is returned with its remaining ``text``, and the two
    ``count_columns`` hold its original and dropped line counts.

    Null text counts as one empty line and stays null. Rows with the same ID are treated as one document, and
    rows with a null ID form one document that sorts last. Empty input returns an empty result. Other columns
    pass through unchanged, except that any named in ``count_columns`` are overwritten.
    """

    def find_lines_to_drop() -> DataFrame:
        line_hashes, num_lines = save_with_count(_hash_lines(docs, min_chars))
        candidates = find_duplicate_candidates(
            line_hashes, num_lines, lines_per_word, max_broadcast_words
        )
        with_min_doc_id = with_group_aggregates(
            candidates, ["digest"], keeper=F.min("row.doc_id")
        )
        return (
            with_min_doc_id.filter("row.doc_id IS DISTINCT FROM keeper")
            .groupBy("row")
            .agg(F.collect_set("line"))
        )

    key_col, dropped_col = make_temp_column_names(docs, "row", "dropped")
    lines_to_drop = compute_and_save(docs.sparkSession, find_lines_to_drop).toDF(
        key_col, dropped_col
    )
    lines = F.split(text_or_empty(), "\n")
    drop_indices = F.col(dropped_col)
    deduped_text = evaluate_once(
        lines, lambda line_array: _remove_lines(line_array, drop_indices)
    )
    updates = {
        "text": F.when(drop_indices.isNull(), F.col("text")).otherwise(deduped_text),
        count_columns[0]: F.size(lines).cast("long"),
        count_columns[1]: F.coalesce(F.array_size(drop_indices), F.lit(0)).cast("long"),
    }
    return (
        docs.withColumn(key_col, row_key())
        .join(lines_to_drop, key_col, "left")
        .withColumns(updates)
        .drop(key_col, dropped_col)
    )
