"""A quality classifier that feeds mean-pooled random-indexing word vectors into a small, calibrated network.

In random indexing (Sahlgren, 2005) every word has a fixed sparse random *index vector*, and its embedding is the sum
of the index vectors of its neighbours throughout the corpus. This needs one pass and no vocabulary: words are hashed
into a fixed-size table. Hash collisions would obscure rare words, so each word's shape has a vector too.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from plaintlake.functions.matrices import from_matrix, to_matrix, unit_rows
from plaintlake.llm.batches import (
    sanitize_text,
    slice_by_bytes,
    byte_view,
    hash_strings,
    run_start_mask,
    offsets_to_segment_ids,
    splitmix64,
    sorted_unique,
    split_words,
    apply_text_udf,
)
from plaintlake.llm.network import TwoLayerNetwork
from plaintlake.llm.tables import aggregate_arrays, stratified_sample

EMBEDDING_DIM = 32
WORD_SLOTS, SHAPE_SLOTS = 1 << 15, 1 << 12
# The mean word vector, the mean shape vector, the log word count and three measures of repetition.
NUM_FEATURES = 2 * EMBEDDING_DIM + 4

# Maps each byte to its character class for word shapes. Punctuation maps to itself.
_BYTE_CLASS = np.minimum(np.arange(256), 128).astype(np.uint64)
for _members in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
    _BYTE_CLASS[list(_members.encode())] = ord(_members[0])


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector per word slot and shape slot from every pair of adjacent words in the ``text`` column.

    An index vector has one +1 and one -1, at positions that depend on the word and on whether it is the left or
    right neighbour.
    """

    def accumulate_contexts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in slice_by_bytes(batch["text"]):
            unique_words, word_ids, offsets = split_words(batch["text"][chunk])
            hashes, slots = _hash_to_slots(unique_words)
            bigram_ends = np.flatnonzero(
                ~run_start_mask(offsets_to_segment_ids(offsets))
            )
            bigrams = word_ids[bigram_ends - 1], word_ids[bigram_ends]
            for side, (target_ids, context_ids) in enumerate([bigrams, bigrams[::-1]]):
                hash_bits = (hashes >> (32 + 16 * side) & 0xFFFF).astype(np.int64)
                positive_dims = (hash_bits % EMBEDDING_DIM)[context_ids]
                negative_dims = (
                    (hash_bits + 1 + hash_bits // EMBEDDING_DIM % (EMBEDDING_DIM - 1))
                    % EMBEDDING_DIM
                )[context_ids]
                for row_offsets in (slots * EMBEDDING_DIM)[:, target_ids]:
                    np.add.at(table.ravel(), row_offsets + positive_dims, 1)
                    np.add.at(table.ravel(), row_offsets + negative_dims, -1)

    texts = docs.select(sanitize_text("text").alias("text"))
    return unit_rows(
        aggregate_arrays(
            texts,
            accumulate_contexts,
            (WORD_SLOTS + SHAPE_SLOTS, EMBEDDING_DIM),
            np.int64,
        ).astype(np.float64)
    )


def pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return a row of ``NUM_FEATURES`` values per text, or zeros for a text without words.

    Mean pooling can't capture repetition, so the features also include the fractions of distinct words, distinct
    bigrams and consecutive duplicate words.
    """
    unique_words, word_ids, offsets = split_words(texts)
    slots = _hash_to_slots(unique_words)[1]
    features = np.zeros((len(texts), NUM_FEATURES))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if num_words := end - start:
            doc_word_ids = word_ids[start:end].astype(np.int64)
            unique_ids, counts = np.unique(doc_word_ids, return_counts=True)
            num_unique_bigrams = (
                len(sorted_unique(doc_word_ids[:-1] << 32 | doc_word_ids[1:])) + 1
            )
            features[row, :-4] = (
                counts / num_words @ vectors[slots[:, unique_ids]]
            ).ravel()
            features[row, -4:] = (
                np.log1p(num_words),
                len(unique_ids) / num_words,
                num_unique_bigrams / num_words,
                (doc_word_ids[:-1] == doc_word_ids[1:]).sum() / num_words,
            )
    return features


def _hash_to_slots(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and its word and shape slots. A shape is the length and first and last byte classes."""
    hashes, (data, offsets) = hash_strings(words), byte_view(words)
    first_class, last_class = _BYTE_CLASS[
        np.append(data, np.uint8(0))[np.stack([offsets[:-1], offsets[1:] - 1])]
    ]
    shape_hashes = splitmix64(
        first_class << 16
        | last_class << 8
        | np.minimum(np.diff(offsets), 16).astype(np.uint64)
    )
    return hashes, np.stack(
        [hashes % WORD_SLOTS, WORD_SLOTS + shape_hashes % SHAPE_SLOTS]
    ).astype(np.int64)


@dataclass(frozen=True)
class QualityClassifier:
    """A table of word vectors, and the network that classifies their mean-pooled features."""

    vectors: np.ndarray
    network: TwoLayerNetwork

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, rows_per_label: int = 20_000
    ) -> QualityClassifier:
        """Learn word vectors from all of ``docs``, and train the network on the documents in ``labels``.

        The network is trained on at most ``rows_per_label`` documents per label (see ``stratified_sample``).
        With no labelled documents, every score is 0.5. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        vectors = fit_word_vectors(docs)
        sample, prior = stratified_sample(docs, labels, rows_per_label)
        features_col = _apply_to_features(
            "text", vectors, "array<float>", from_matrix
        ).alias("features")
        sample = sample.select("draw", "label", features_col).toArrow().sort_by("draw")
        features = to_matrix(sample["features"]).reshape(-1, NUM_FEATURES)
        return cls(
            vectors, TwoLayerNetwork.fit(features, sample["label"].to_numpy(), prior)
        )

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability of label 1 for a whole text. Null and blank texts get the same score."""
        network = self.network
        return _apply_to_features(
            text,
            self.vectors,
            "double",
            lambda features: pa.array(network.probabilities(features)),
        )


def _apply_to_features(
    text: Column | str,
    vectors: np.ndarray,
    return_type: str,
    transform: Callable[[np.ndarray], pa.Array],
) -> Column:
    broadcast_vectors = SparkSession.active().sparkContext.broadcast(vectors)
    return apply_text_udf(
        text,
        return_type,
        lambda: lambda texts: transform(pool_features(broadcast_vectors.value, texts)),
    )
