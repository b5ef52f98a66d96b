"""K-means over unit vectors, seeded from a bounded sample and refined by passes over the full table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plaintlake.functions.matrices import (
    from_matrix,
    normalize_nonzero_rows,
    row_norms,
    to_matrix,
)
from plaintlake.retrieval.vectors import (
    map_vectors,
    sample_unit_vectors,
    sum_over_batches,
)
from plaintlake.schemas import Schema

SEED_SAMPLE_SIZE = 4096

_POINTS_PER_BATCH = 2048
# A squared distance below this is floating-point noise.
_DISTANCE_TOLERANCE = 1e-13


def proximity_scores(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score each point against each centre. A higher score means a smaller Euclidean distance."""
    return points @ centres.T - 0.5 * np.einsum("ij,ij->i", centres, centres)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    starts = range(0, max(len(points), 1), _POINTS_PER_BATCH)
    return np.concatenate(
        [
            proximity_scores(points[i : i + _POINTS_PER_BATCH], centres).argmax(axis=1)
            for i in starts
        ]
    )


def seed_centres(sample: np.ndarray, num_clusters: int, steps: int = 8) -> np.ndarray:
    """Seed up to ``num_clusters`` centres by running Lloyd iterations from the first points of a shuffled sample."""
    return _refine_centres(sample, sample[:num_clusters], steps)


def refine_codebooks(
    vectors: DataFrame,
    codebooks: list[np.ndarray],
    to_points: Callable[[np.ndarray], list[np.ndarray]],
    passes: int = 2,
) -> list[np.ndarray]:
    """Run Lloyd iterations over all non-zero vectors. ``to_points`` maps unit vectors to each codebook's points."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_nonzero_rows(batch["embedding"])
        totals = []
        for codebook, points in zip(
            codebooks,
            (
                to_points(unit_vectors)
                if len(unit_vectors)
                else [cb[:0] for cb in codebooks]
            ),
        ):
            totals += _sums_by_label(
                points, nearest_centre(points, codebook), len(codebook)
            )
        return np.column_stack(totals).ravel()

    ends = np.cumsum([codebook.shape[1] + 1 for codebook in codebooks])
    for _ in range(passes):
        all_stats = np.hsplit(
            sum_over_batches(vectors.select("embedding"), compute_batch_stats).reshape(
                -1, ends[-1]
            ),
            ends[:-1],
        )
        codebooks = [
            np.where(
                stats[:, -1:] > 0,
                stats[:, :-1] / np.maximum(stats[:, -1:], 1),
                codebook,
            ).astype(codebook.dtype)
            for codebook, stats in zip(codebooks, all_stats)
        ]
    return codebooks


def _refine_centres(sample: np.ndarray, centres: np.ndarray, steps: int) -> np.ndarray:
    centres = centres.copy()
    for _ in range(steps if len(sample) > len(centres) else 0):
        sums, sizes = _sums_by_label(
            sample, nearest_centre(sample, centres), len(centres)
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _add_kmeans_pp_centres(
    sample: np.ndarray, centres: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Extend ``centres`` to ``num_clusters`` with k-means++. Stop early if every point coincides with a centre."""
    rng = np.random.default_rng(0)
    while len(centres) < num_clusters:
        sq_distances = 1 - 2 * proximity_scores(sample, centres).max(axis=1)
        sq_distances[sq_distances < _DISTANCE_TOLERANCE] = 0
        if not sq_distances.any():
            break
        centres = np.vstack(
            [
                centres,
                sample[rng.choice(len(sample), p=sq_distances / sq_distances.sum())],
            ]
        )
    return centres


def _sums_by_label(
    points: np.ndarray, labels: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    dim = points.shape[1]
    sums = np.bincount(
        (labels[:, None] * dim + np.arange(dim)).ravel(),
        points.ravel(),
        num_clusters * dim,
    )
    return sums.reshape(num_clusters, dim), np.bincount(labels, minlength=num_clusters)


@dataclass(frozen=True)
class Clusters:
    """A k-means model. Vectors are assigned to the nearest of ``anchors``; ``centres`` are the exact cluster means."""

    SCHEMA = Schema(
        {
            "cluster_id": "bigint",
            "cluster_size": "bigint",
            "anchor": "array<double>",
            "centre": "array<double>",
        }
    )

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, num_clusters: int, tolerance: float = 0.01
    ) -> Clusters:
        """Group non-zero vectors into ``num_clusters`` non-empty clusters, or one per distinct direction if fewer.

        Iterates until the fraction of rows that would be reassigned to another cluster is at most ``tolerance``.
        """
        sample = sample_unit_vectors(vectors, max(SEED_SAMPLE_SIZE, 16 * num_clusters))
        if not len(sample):
            return cls(sample, sample, np.zeros(0, np.int64))
        anchors = _refine_centres(
            sample, _add_kmeans_pp_centres(sample, sample[:1], num_clusters), steps=20
        )
        sums, sizes, _ = _lloyd_pass(vectors, anchors, anchors)
        while True:
            centres = _add_kmeans_pp_centres(
                sample, sums[sizes > 0] / sizes[sizes > 0, None], len(sizes)
            )
            next_sums, next_sizes, num_reassigned = _lloyd_pass(
                vectors, centres, anchors
            )
            if sizes.all() and num_reassigned <= tolerance * sizes.sum():
                return cls(anchors, centres, sizes)
            anchors = centres
            sums = next_sums
            sizes = next_sizes

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Replace each non-zero ``embedding`` with ``cluster_id``, ``cluster_size`` and ``distance`` to the centre."""

        def predict(unit_vectors: np.ndarray) -> list:
            labels = nearest_centre(unit_vectors, self.anchors)
            return [
                labels,
                self.sizes[labels],
                row_norms(unit_vectors - self.centres[labels]),
            ]

        return map_vectors(
            vectors,
            predict,
            "cluster_id bigint, cluster_size bigint, distance double",
            skip_zero=True,
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        vector_columns = [
            from_matrix(points, np.float64) for points in (self.anchors, self.centres)
        ]
        columns = [np.arange(len(self.sizes)), self.sizes, *vector_columns]
        return spark.createDataFrame(pa.table(columns, self.SCHEMA.columns))

    @classmethod
    def from_rows(cls, df: DataFrame) -> Clusters:
        table = df.toArrow().sort_by("cluster_id")
        return cls(
            to_matrix(table["anchor"]),
            to_matrix(table["centre"]),
            table["cluster_size"].to_numpy(),
        )


def _lloyd_pass(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's vector sum and size, and the number of rows reassigned relative to ``prev_centres``."""
    k = len(centres)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = normalize_nonzero_rows(batch["embedding"])
        labels = nearest_centre(unit_vectors, centres)
        sums, sizes = _sums_by_label(unit_vectors, labels, k)
        return np.r_[
            (labels != nearest_centre(unit_vectors, prev_centres)).sum(),
            sizes,
            sums.ravel(),
        ]

    totals = sum_over_batches(vectors.select("embedding"), compute_batch_stats)
    return (
        totals[1 + k :].reshape(centres.shape),
        totals[1 : 1 + k].astype(np.int64),
        totals[0],
    )
