"""Utilities for embedding tables with ``vec_id`` and ``embedding`` (numeric array) columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, transform


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a valid vector.

    Null vectors and vectors with a null, NaN or infinite component are dropped.
    """

    def is_finite(component: Column) -> Column:
        # Spark orders NaN above infinity, so this also rejects NaN.
        return F.abs(component.cast("double")) < float("inf")

    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    )
    return vectors.filter(forall("embedding", is_finite))


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Apply :func:`filter_valid_vectors`, then map each component ``x`` to ``floor(scale * x)``."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return filter_valid_vectors(embeddings).withColumn("embedding", quantized)


def max_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest dimension among the vectors, or 0 if there are none."""
    return pc.max(pc.list_value_length(vectors)).as_py() or 0


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int, dtype: type
) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to ``n_dims`` columns."""
    matrix = np.zeros((len(vectors), max(n_dims, max_dimension(vectors))), dtype)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :n_dims]


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
