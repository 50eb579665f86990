"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Fitting never forms the covariance matrix, since that squares the condition number and loses the
small components. It uses tall-skinny QR (TSQR) instead: each task reduces its centred rows, block
by block, to an upper-triangular ``R`` factor, and a tree reduction merges the factors. The final
factor has the singular values and right singular vectors of the full centred matrix, which
:mod:`waybill.llm.bidiagonal` extracts. Anything shuffled, collected or broadcast is the size of an
R factor, regardless of the row count.

Rows whose vector is null, or has a null or non-finite component, are excluded. Short or empty
vectors are zero-padded. All other rows are used, including duplicates and rows with a null id.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    posexplode_outer,
    spark_partition_id,
)

from waybill.llm.bidiagonal import principal_axes
from waybill.llm.cluster import broadcast_model, workspace
from waybill.llm.vectors import as_matrix, as_vectors, filter_valid_vectors
from waybill.sources.scratch import materialize

# Maximum number of R factors merged in one task or on the driver.
FAN_IN = 16

_BLOCK_ROWS = 2048
_R_FACTOR_DDL = "triangle array<double>"


@dataclass(frozen=True)
class Scatter:
    """Scatter statistics of ``n`` vectors, whose covariance is ``triangle.T @ triangle / n``.

    The mean is ``sums / n`` plus ``mean_error``, a small correction for rounding error. The sums
    of integer vectors are exact.
    """

    n: int
    sums: list[float]
    mean_error: np.ndarray
    triangle: np.ndarray

    def centre(self, vectors: pa.Array) -> np.ndarray:
        """Return the mean-centred vectors as a matrix. Extra dimensions are ignored."""
        matrix = as_matrix(vectors, len(self.sums), np.float64)
        return (
            matrix - np.array(self.sums, np.float64) / max(self.n, 1) - self.mean_error
        )

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix (divisor ``n``)."""
        return self.triangle.T @ self.triangle / max(self.n, 1)


@dataclass(frozen=True)
class Whitening:
    """A model fitted to ``scatter``: unit ``directions`` (columns) by descending ``variances``."""

    scatter: Scatter
    directions: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances * self.scatter.n / (np.sum(self.scatter.triangle**2) or 1)


def _compute_r_factor(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Compute the R factor of the QR decomposition of the vertically stacked blocks."""
    r_factor = np.zeros((width, width))
    for block in blocks:
        r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
    return r_factor


def _merge_r_factors(rows: pa.Table, width: int) -> np.ndarray:
    return _compute_r_factor(
        (cell.values.to_numpy().reshape(width, width) for cell in rows["triangle"]),
        width,
    )


def _tree_reduce_r_factors(r_factors: DataFrame, width: int, fan_in: int) -> np.ndarray:
    """Tree-reduce the per-partition R factors to a single factor."""

    def merge_branch(rows: pa.Table) -> pa.Table:
        merged = _merge_r_factors(rows, width).reshape(1, -1)
        return pa.table({"branch": rows["branch"][:1], "triangle": as_vectors(merged)})

    with workspace(r_factors.sparkSession):
        level = materialize(
            r_factors.withColumn("branch", spark_partition_id().cast("bigint"))
        )
        max_branch_id = level.agg(F.max("branch")).first()[0]
        while max_branch_id >= fan_in:
            rekeyed = level.withColumn("branch", floor(col("branch") / fan_in))
            level = rekeyed.groupBy("branch").applyInArrow(
                merge_branch, f"branch long, {_R_FACTOR_DDL}"
            )
            max_branch_id //= fan_in
        return _merge_r_factors(level.toArrow(), width)


def compute_scatter(embeddings: DataFrame, fan_in: int = FAN_IN) -> Scatter:
    """Compute the scatter of all valid vectors: one pass for the mean, one for the R factor."""
    if fan_in < 2:
        raise ValueError("at least two triangles must be folded at a time")
    vectors = filter_valid_vectors(embeddings).select("embedding")
    exploded = vectors.select(posexplode_outer("embedding").alias("dimension", "value"))
    totals = exploded.groupBy("dimension").agg(F.count("*"), F.sum("value")).collect()
    n = sum(count for dimension, count, _ in totals if not dimension)
    sums = [
        total
        for _, _, total in sorted(row for row in totals if row.dimension is not None)
    ]
    width = len(sums)
    initial_scatter = Scatter(n, sums, np.zeros(width), np.zeros((0, 0)))
    if width == 0:
        return initial_scatter

    # Prepend a column of ones to recover the residual mean that rounding leaves after centring.
    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.insert(
                initial_scatter.centre(
                    batch["embedding"][offset : offset + _BLOCK_ROWS]
                ),
                0,
                1,
                axis=1,
            )
            for batch in batches
            for offset in range(0, batch.num_rows, _BLOCK_ROWS)
        )
        yield pa.record_batch(
            {
                "triangle": as_vectors(
                    _compute_r_factor(blocks, width + 1).reshape(1, -1)
                )
            }
        )

    r_factor = _tree_reduce_r_factors(
        vectors.mapInArrow(factorize_partition, _R_FACTOR_DDL), width + 1, fan_in
    )
    return Scatter(n, sums, r_factor[0, 1:] / r_factor[0, 0], r_factor[1:, 1:])


def fit_whitening(
    embeddings: DataFrame, num_components: int, fan_in: int = FAN_IN
) -> Whitening:
    """Fit the top ``num_components`` principal components on all valid vectors, without sampling.

    Zero-variance directions cannot be whitened, so the model may have fewer components, or none if
    the input is empty or all vectors are identical. Components with equal variance get an arbitrary
    orthonormal basis of their shared subspace.
    """
    scatter = compute_scatter(embeddings, fan_in)
    singular_values, directions = principal_axes(scatter.triangle, num_components)
    return Whitening(scatter, directions, singular_values**2 / max(scatter.n, 1))


def whiten(embeddings: DataFrame, whitening: Whitening) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``whitened`` (one value per component) of valid rows."""
    model_broadcast = broadcast_model(embeddings.sparkSession, whitening)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        model = model_broadcast.value
        projected = model.scatter.centre(vectors) @ model.directions
        return as_vectors(projected / np.sqrt(model.variances))

    return filter_valid_vectors(embeddings).withColumn("whitened", project("embedding"))


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    vectors = whitened.select("vec_id", col("whitened").alias("embedding"))
    covariance = compute_scatter(vectors).covariance()
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
