"""Principal component analysis (PCA) of unit vectors, computed in one pass over the full table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plaintlake.functions.matrices import from_matrix, normalize_nonzero_rows, row_norms
from plaintlake.retrieval.vectors import (
    MATRIX,
    map_vectors,
    matrix_from_rows,
    matrix_to_rows,
    sum_over_batches,
)


@dataclass(frozen=True)
class Projection:
    """A PCA model: the ``mean`` of the unit vectors, and orthonormal components as the rows of ``directions``."""

    SCHEMA = MATRIX

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, width: int | None = None) -> Projection:
        """Fit the top ``width`` principal components (all by default) of the non-zero vectors.

        Tasks aggregate second moments, whose size depends only on the vector dimension.
        """

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            unit_vectors = normalize_nonzero_rows(batch["embedding"])
            augmented = np.c_[np.ones(len(unit_vectors)), unit_vectors]
            return (augmented.T @ augmented).ravel()

        totals = sum_over_batches(vectors.select("embedding"), compute_moments)
        if totals is None:
            return cls(np.zeros(0), np.zeros((0, 0)))
        moments = totals.reshape(-1, int(np.sqrt(len(totals)))) / max(totals[0], 1)
        mean = moments[0, 1:]
        _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        return cls(mean, np.ascontiguousarray(eigenvectors.T[::-1][:width]))

    def coordinates(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project chunk or query unit vectors onto the principal components."""
        return (unit_vectors - self.mean) @ self.directions.T

    def restore(self, coordinates: np.ndarray) -> np.ndarray:
        """Reconstruct vectors from their ``coordinates``, up to the projection error."""
        return coordinates @ self.directions + self.mean

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace each non-zero ``embedding`` with ``reduced`` (projection) and ``residual`` (reconstruction error)."""

        def project(unit_vectors: np.ndarray) -> list:
            reduced = self.coordinates(unit_vectors)
            return [
                from_matrix(reduced),
                row_norms(unit_vectors - self.restore(reduced)).round(9),
            ]

        return map_vectors(
            vectors, project, "reduced array<float>, residual double", skip_zero=True
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model: row 0 is the mean, followed by the components in order of decreasing variance."""
        return matrix_to_rows(spark, np.vstack([self.mean, self.directions]))

    @classmethod
    def from_rows(cls, df: DataFrame) -> Projection:
        matrix = matrix_from_rows(df)
        return cls(matrix[0], matrix[1:])
