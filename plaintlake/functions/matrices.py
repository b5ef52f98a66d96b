"""Executor-side helpers for converting vector batches between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

# About 3 MB for 384-dimensional float64 vectors.
SLICE_ROWS = 1024


def slice_batches(
    batches: Iterable[Batch], max_rows: int = SLICE_ROWS
) -> Iterator[Batch]:
    """Split batches into zero-copy slices, since the matrices built from a batch use many times its memory."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if not len(vectors):
        return np.zeros((0, 0), dtype)
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    if vectors.null_count or (lengths != lengths[0]).any():
        raise ValueError("vectors must be present and of one width")
    return vectors.flatten().to_numpy().reshape(len(vectors), lengths[0]).astype(dtype)


def from_matrix(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    offsets = pa.array(np.arange(num_rows + 1, dtype=np.int64) * num_cols, pa.int32())
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype).ravel()
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def normalize_nonzero_rows(vectors: pa.Array) -> np.ndarray:
    """Drop all-zero vectors and L2-normalize the rest."""
    matrix = to_matrix(vectors)
    return unit_rows(matrix[matrix.any(axis=1)])


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to six decimals, half away from zero, so summation order can't affect a ranking."""
    return np.trunc(scores * 1e6 + np.copysign(0.5, scores)) / 1e6 + 0.0


def find_run_starts(keys: pa.Array) -> np.ndarray:
    """Return the start index of each run of equal values."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.diff(codes, prepend=-1))


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's ``k`` highest finite scores. Ties go to the leftmost column."""
    if scores.shape[1] <= k:
        return np.isfinite(scores)
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    mask = scores >= kth_score
    tied_rows = np.flatnonzero(mask.sum(axis=1) > k)
    is_above = scores[tied_rows] > kth_score[tied_rows]
    is_tied = scores[tied_rows] == kth_score[tied_rows]
    mask[tied_rows] = is_above | (
        is_tied & (is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True))
    )
    return mask & np.isfinite(scores)
