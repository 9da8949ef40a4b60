"""Encode rows of small integers as binary blobs to reduce shuffle size.

All rows for a key are shuffled as one blob of base-128 varints, taking a few bytes each where a Spark row
takes dozens. Encoding and decoding are vectorised across blobs, so small blobs add no processing overhead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparksieve.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    chunk_by_size,
    run_offsets,
)

_BATCH_BYTES = 2 << 20


def encode_blobs(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return one key and one varint-encoded blob for each run of equal ``keys``. Values must be non-negative."""
    varint_sizes = [np.ones(len(column), np.uint8) for column in columns]
    for column, size in zip(columns, varint_sizes):
        for bits in range(7, int(column.max(initial=0)).bit_length(), 7):
            size += column >= 1 << bits
    row_offsets = sizes_to_offsets(sum(varint_sizes))
    data = np.empty(row_offsets[-1], np.uint8)
    starts = row_offsets[:-1]
    for remaining, size in zip(columns, varint_sizes):
        positions, starts = starts, starts + size
        while len(positions):
            pending = np.flatnonzero(remaining > 127)
            data[positions] = remaining.astype(np.uint8)
            data[positions[pending]] |= 128
            positions = positions[pending] + 1
            remaining = remaining[pending] >> 7
    runs = run_offsets(keys)
    return keys[runs[:-1]], to_binary_array(data, row_offsets[runs])


def decode_blobs(blobs: pa.Array, num_columns: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Decode ``encode_blobs`` output in bounded batches, yielding each row's index in ``blobs``, then the columns."""
    for batch_slice in chunk_by_size(pc.binary_length(blobs).to_numpy(), _BATCH_BYTES):
        data, offsets = get_bytes_and_offsets(blobs[batch_slice])
        ends = np.flatnonzero(data < 128)
        values = data[ends].astype(np.int64)
        varint_sizes = np.diff(ends, prepend=-1)
        pending = np.flatnonzero(varint_sizes > 1)
        bytes_read = 1
        while len(pending):
            values[pending] = (
                values[pending] << 7 | data[ends[pending] - bytes_read] & 127
            )
            bytes_read += 1
            pending = pending[varint_sizes[pending] > bytes_read]
        row_counts = np.diff(np.searchsorted(ends, offsets)) // num_columns
        yield np.repeat(
            np.arange(batch_slice.start, batch_slice.stop), row_counts
        ), *values.reshape(-1, num_columns).T
