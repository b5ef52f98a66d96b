"""Sliding-window entropy and minimizers over the bytes of a slice of texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from plaintlake.llm.batches import run_start_mask, sorted_unique

# Windows are processed in blocks that fit in the CPU cache and whose positions fit in the low 16 bits of a value.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = 0xFFFF
# Entropy terms are summed in fixed point so that rounding error does not accumulate along a text.
_FIXED_POINT_SCALE = 1 << 24

MAX_WINDOW_BYTES = _POSITION_MASK - _BLOCK_SIZE


def window_entropy(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits per byte, of every window of ``window_size`` bytes (at most 256).

    The entropy is log(window_size) - sum(c * log(c)) / window_size over a window's byte counts c. Sliding the window
    only changes the counts of the incoming and outgoing bytes, so the sum is updated incrementally from those terms.
    """
    if len(data) < window_size:
        return np.zeros(0)
    entry_counts, exit_counts = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, window_size):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        entry_counts[lag:] += matches
        exit_counts[:-lag] += matches
    counts = np.arange(1, window_size + 1)
    increments = np.diff(
        np.rint(counts * np.log2(counts) * _FIXED_POINT_SCALE).astype(np.int64),
        prepend=0,
    )
    deltas = increments.take(entry_counts)
    deltas[window_size:] -= increments.take(exit_counts[:-window_size])
    return (increments.sum() - np.cumsum(deltas)[window_size - 1 :]) / (
        window_size * _FIXED_POINT_SCALE
    )


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows within a text that share a minimizer. Positions are relative to the whole slice."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    picked: np.ndarray
    value: np.ndarray


def find_minimizer_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    gram_size: int,
    hash_fn: Callable[[np.ndarray], np.ndarray],
) -> MinimizerRuns:
    """Find runs of windows within a text that share a minimizer: the lowest-hash n-gram, leftmost on ties.

    ``window_size`` and ``gram_size`` are in bytes. ``hash_fn`` returns an unsigned value for every n-gram of its
    input, and the low 16 bits are ignored in comparisons. The minimizer thus depends only on the window's own bytes.
    """
    block_runs = [
        _find_block_runs(
            hash_fn(data[offset : offset + _BLOCK_SIZE + window_size - 1]),
            window_size - gram_size + 1,
            offset,
        )
        for offset in range(0, len(data) - window_size + 1, _BLOCK_SIZE)
    ]
    if not block_runs:
        return MinimizerRuns(*np.zeros((4, 0), np.int64), np.zeros(0, np.uint64))
    starts, positions, hashes = map(np.concatenate, zip(*block_runs))
    stops = offsets[1:] - window_size + 1
    has_window = stops > offsets[:-1]
    splits = sorted_unique(
        np.concatenate(
            [
                starts[run_start_mask(positions)],
                offsets[:-1][has_window],
                stops[has_window],
            ]
        )
    )
    text_ids = np.searchsorted(offsets, splits[:-1], "right") - 1
    valid = splits[:-1] < stops[text_ids]
    run_ids = np.searchsorted(starts, splits[:-1][valid], "right") - 1
    return MinimizerRuns(
        text_ids[valid],
        splits[:-1][valid],
        np.diff(splits)[valid],
        positions[run_ids],
        hashes[run_ids],
    )


def _find_block_runs(
    hashes: np.ndarray, span: int, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    minima = hashes & ~hashes.dtype.type(_POSITION_MASK) | np.arange(
        len(hashes), dtype=hashes.dtype
    )
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    starts = np.flatnonzero(run_start_mask(minima))
    positions = (minima[starts] & _POSITION_MASK).astype(np.int64)
    return starts + offset, positions + offset, hashes[positions]
