"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """``offsets_of`` the runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of these starts and sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut consecutive items into portions whose sizes sum to at most ``limit``; a larger item is alone."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``limit`` bytes of ``text``, or with a single longer text."""
    for batch in batches:
        for portion in chunk_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[portion]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of strings or binary values without nulls, and the offsets between the values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect the same vertices: from each to the least one that it reaches."""
    vertices, numbers = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = numbers[: len(src)], numbers[len(src) :]
    label = np.arange(len(vertices))
    while len(src):
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(label, shortcut := label[label]):
            label = shortcut
        apart = label[src] != label[dst]
        src, dst = label[src[apart]], label[dst[apart]]
    linked = label != np.arange(len(vertices))
    return vertices[linked], vertices[label[linked]]
