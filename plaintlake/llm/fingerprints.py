"""Similarity digests from statistically improbable features (Roussev, "Data Fingerprinting", 2010).

Each sliding window of bytes has a quantized entropy level, and levels that are rarer in the corpus are more
informative. Each run of consecutive windows votes for the window with the rarest level. Windows with enough votes
become the text's features and are inserted, in text order, into a sequence of small Bloom filters. Two digests are
compared by the bit overlap of their filters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake.llm.batches import (
    sanitize_text,
    slice_by_bytes,
    sizes_to_offsets,
    byte_view,
    eight_byte_grams,
    hash_strings,
    index_within_run,
    splitmix64,
)
from plaintlake.llm.tables import aggregate_arrays
from plaintlake.llm.windows import find_minimizer_runs, window_entropy

FEATURE_BYTES = 32
ENTROPY_LEVELS = 1001
VOTERS, VOTES_NEEDED = 32, 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5

# An overlap within this many standard deviations of the expected random overlap scores zero.
_NOISE = 4
_COUNT_BATCH_SIZE = 1 << 16
_FILTER_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Fingerprinter:
    """Builds digests. ``rarity`` ranks entropy levels, rarest first; digests are comparable only if ranks match."""

    rarity: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> Fingerprinter:
        """Rank entropy levels by frequency across all windows of the ``text`` column, including duplicate rows.

        Ties go to the lower level, so empty input ranks the levels in ascending order. Other columns are ignored.
        """

        def count_levels(level_counts: np.ndarray, batch: pa.RecordBatch) -> None:
            data, offsets = byte_view(batch["text"])
            valid_mask = np.ones(len(data) + FEATURE_BYTES, bool)
            valid_mask[(offsets[1:, None] - np.arange(1, FEATURE_BYTES)).ravel()] = (
                False
            )
            for start in range(0, len(data), _COUNT_BATCH_SIZE):
                levels = _entropy_levels(
                    data[start : start + _COUNT_BATCH_SIZE + FEATURE_BYTES - 1]
                )
                level_counts += np.bincount(
                    levels[valid_mask[start : start + len(levels)]],
                    minlength=ENTROPY_LEVELS,
                )

        level_counts = aggregate_arrays(
            docs.select(sanitize_text("text").alias("text")),
            count_levels,
            (ENTROPY_LEVELS,),
            np.int64,
        )
        return cls(
            np.argsort(np.argsort(level_counts, kind="stable")).astype(np.uint32)
        )

    def digest(self, text: Column | str) -> Column:
        """Return each text's Bloom filters as a Base64 digest, about 1/15 of its size. Equal texts get equal digests.

        A text too short to yield a feature is hashed whole as a single feature. Null text is treated as empty.
        """

        # Unlike iterator UDFs, multiple calls to this scalar UDF share a Python worker.
        @F.arrow_udf("string")
        def make_digests(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._digests(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )

        return make_digests.asNondeterministic()(sanitize_text(text))

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each feature, in order and deduplicated within each text."""
        data, offsets = byte_view(texts)
        ranks = self.rarity << 16
        span_bytes = FEATURE_BYTES + VOTERS - 1
        runs = find_minimizer_runs(
            data,
            offsets,
            span_bytes,
            FEATURE_BYTES,
            lambda chunk: ranks[_entropy_levels(chunk)],
        )
        is_feature = runs.windows >= VOTES_NEEDED
        text_ids = runs.text[is_feature]
        grams = eight_byte_grams(data)
        hashes = np.uint64(0)
        for byte_offset in range(0, FEATURE_BYTES, 8):
            hashes = splitmix64(hashes + grams[runs.picked[is_feature] + byte_offset])

        featureless_ids = np.setdiff1d(np.arange(len(texts)), text_ids)
        text_ids = np.append(text_ids, featureless_ids)
        hashes = np.append(hashes, hash_strings(texts.take(featureless_ids)))
        unique_indices = np.sort(
            np.unique(
                hashes + splitmix64(text_ids.astype(np.uint64)), return_index=True
            )[1]
        )
        unique_indices = unique_indices[
            np.argsort(text_ids[unique_indices], kind="stable")
        ]
        return text_ids[unique_indices], hashes[unique_indices]

    def _digests(self, texts: pa.Array) -> pa.Array:
        text_ids, hashes = self._features(texts)
        is_filter_start = index_within_run(text_ids) % FILTER_FEATURES == 0
        bits = np.zeros((is_filter_start.sum(), FILTER_BITS), bool)
        filter_ids = np.cumsum(is_filter_start) - 1
        for probe in range(BITS_PER_FEATURE):
            bits[filter_ids, hashes // FILTER_BITS**probe % FILTER_BITS] = True
        filters = np.packbits(bits, axis=1)
        filter_offsets = sizes_to_offsets(np.bincount(text_ids[is_filter_start]))
        return pa.array(
            [
                base64.b64encode(filters[start:end])
                for start, end in pairwise(filter_offsets)
            ],
            pa.string(),
        )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two digests, from 0 for unrelated texts to 1 for equal ones; null if either is null.

    A pair of filters is scored by its bit overlap above chance, as a fraction of the maximum possible. The result is
    the mean, over the filters of both digests, of each filter's best score in the other digest, weighted by popcount.
    """

    @F.arrow_udf("double")
    def compare_digests(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [
                None if None in pair else _compare_filters(*map(_decode_filters, pair))
                for pair in pairs
            ],
            pa.float64(),
        )

    return compare_digests(left, right)


def _entropy_levels(data: np.ndarray) -> np.ndarray:
    return (
        window_entropy(data, FEATURE_BYTES)
        * ((ENTROPY_LEVELS - 1) / np.log2(FEATURE_BYTES))
    ).astype(np.int64)


def _decode_filters(digest: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.float64)


def _compare_filters(left: np.ndarray, right: np.ndarray) -> float:
    best_left_scores, best_right_scores = [], 0
    for scores in _filter_scores(left, right):
        best_left_scores.append(scores.max(axis=1))
        best_right_scores = np.maximum(best_right_scores, scores.max(axis=0))
    weights = _popcount(np.concatenate([left, right]))
    return float(
        np.concatenate([*best_left_scores, best_right_scores]) @ weights / weights.sum()
    )


def _filter_scores(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the scores of all filter pairs, one batch of ``left`` at a time."""
    right_popcounts = _popcount(right)
    batch_size = max(1, _FILTER_PAIRS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        left_batch = left[start : start + batch_size, None]
        left_popcounts = _popcount(left_batch)
        expected = left_popcounts * right_popcounts / FILTER_BITS
        excess = _popcount(left_batch & right) - expected
        noise_floor = _NOISE * np.sqrt(
            expected
            * (1 - left_popcounts / FILTER_BITS)
            * (1 - right_popcounts / FILTER_BITS)
        )
        yield np.where(
            excess > np.maximum(noise_floor, 1),
            excess / (np.minimum(left_popcounts, right_popcounts) - expected),
            0,
        )
