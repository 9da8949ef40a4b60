"""Shared vector utilities for the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    # NaN sorts above infinity in Spark, so this comparison also rejects NaN.
    is_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda component: component != 0), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        np.asarray(pc.list_flatten(vectors))
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors with ``to_matrix`` and L2-normalize each row."""
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
