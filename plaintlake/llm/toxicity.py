"""A toxicity classifier over bags of subwords (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016).

Each text is represented by the mean embedding of its words' character n-grams, which feeds a linear softmax layer.
An unseen misspelling still shares most n-grams with the original word, so it gets a similar vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.llm.batches import (
    slice_by_bytes,
    byte_view,
    eight_byte_grams,
    offsets_to_segment_ids,
    sorted_unique,
    split_words,
    apply_text_udf,
)
from plaintlake.llm.network import sigmoid
from plaintlake.llm.tables import stratified_sample, workspace

# N-gram lengths in UTF-8 bytes, including the padding space at each end of the word.
GRAM_BYTES = (3, 4, 5)

_MINIBATCH_SIZE = 32
_MAX_EPOCHS = 20
_EMBEDDING_RATE, _SOFTMAX_RATE = 0.3, 1.0
# Additive smoothing: a label-neutral pseudocount that shrinks the log odds of rare subwords.
_SMOOTHING_COUNT = 20


class _SubwordBags(NamedTuple):
    """Subword bags for a batch of texts, as two sparse mappings: subwords to distinct words, and words to texts."""

    subword: np.ndarray
    word_of_subword: np.ndarray
    word: np.ndarray
    text_of_word: np.ndarray
    words: int
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, bucket_bits: int) -> _SubwordBags:
        vocab, codes, offsets = split_words(texts)
        empty, space = (pa.scalar(text, vocab.type) for text in ("", " "))
        data, word_offsets = byte_view(
            pc.binary_join_element_wise(empty, pc.utf8_lower(vocab), empty, space)
        )
        grams, word_ids = eight_byte_grams(data), offsets_to_segment_ids(word_offsets)
        bytes_left = word_offsets[1:][word_ids] - np.arange(len(data))
        hashes = [
            ((grams[bytes_left >= n] & (1 << 8 * n) - 1) * 8 + n) * 0x9E3779B97F4A7C15
            for n in GRAM_BYTES
        ]
        bucket_ids = (np.concatenate(hashes) >> (64 - bucket_bits)).view(np.int64)
        word_ids, text_ids = np.concatenate(
            [word_ids[bytes_left >= n] for n in GRAM_BYTES]
        ), offsets_to_segment_ids(offsets)
        sizes = np.bincount(
            text_ids, np.bincount(word_ids, minlength=len(vocab))[codes], len(texts)
        )
        return cls(
            bucket_ids, word_ids, codes, text_ids, len(vocab), np.maximum(sizes, 1)
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text's subwords."""
        word_sums = np.bincount(
            self.word_of_subword, bucket_values[self.subword], self.words
        )
        return (
            np.bincount(self.text_of_word, word_sums[self.word], len(self.sizes))
            / self.sizes
        )

    def spread(self, text_grads: np.ndarray, num_buckets: int) -> np.ndarray:
        """Backpropagate per-text gradients to the buckets (the transpose of ``average``)."""
        word_grads = np.bincount(
            self.word, (text_grads / self.sizes)[self.text_of_word], self.words
        )
        return np.bincount(self.subword, word_grads[self.word_of_subword], num_buckets)


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary classifier with an ``embeddings`` row per hash bucket and a softmax layer (``weights``, ``bias``)."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_label: int = 4000,
        sample_bytes: int = 64 << 20,
        steps: int = 400,
        bucket_bits: int = 19,
        width: int = 8,
    ) -> SubwordClassifier:
        """Jointly train the embeddings and softmax layer on the labelled ``docs`` (see ``stratified_sample``).

        Training uses untruncated texts: at most ``rows_per_label`` per label and ``sample_bytes`` in total. With no
        labelled text, every score is 0.5. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        sample, prior_correction = stratified_sample(docs, labels, rows_per_label)
        sample = _collect_sample(sample, sample_bytes)
        rng = np.random.default_rng(0)
        model = cls(
            np.zeros((1 << bucket_bits, width), np.float32),
            rng.normal(size=(width, 2)),
            np.zeros(2),
        )
        if len(sample):
            model._train(
                sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, rng
            )
        return cls(model.embeddings, model.weights, model.bias + prior_correction)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null or blank text is scored by the bias alone."""
        bucket_bits = self._bucket_bits
        bias = np.diff(self.bias)[0]
        # Mean pooling and the logits are both linear, so only one scalar per bucket needs to be broadcast.
        margins = SparkSession.active().sparkContext.broadcast(
            self.embeddings @ self._direction
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _SubwordBags.of(texts, bucket_bits).average(margins.value) + bias
                )
            )

        return apply_text_udf(text, "double", lambda: predict_proba)

    @property
    def _bucket_bits(self) -> int:
        return len(self.embeddings).bit_length() - 1

    @property
    def _direction(self) -> np.ndarray:
        return (self.weights[:, 1] - self.weights[:, 0]).astype(np.float32)

    def _train(
        self, texts: pa.Array, labels: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        """Minimise the cross-entropy with AdaGrad.

        Only a few percent of a text's words make it toxic. With a uniform learning rate, the thousands of other
        subwords would overfit the sample first, so a bucket's rate rises steeply with its absolute log odds ratio.
        """
        num_buckets = len(self.embeddings)
        margins, bucket_sq_sum = np.zeros((2, num_buckets), np.float32)
        weight_sq_sum, bias_sq_sum = 0.0, 0.0
        learning_rates = (
            _EMBEDDING_RATE * _bucket_log_odds(texts, labels, self._bucket_bits) ** 4
        )
        order = np.concatenate(
            [rng.permutation(len(texts)) for _ in range(_MAX_EPOCHS)]
        )
        for batch_indices in np.array_split(order, -(-len(order) // _MINIBATCH_SIZE))[
            :steps
        ]:
            bags = _SubwordBags.of(texts.take(batch_indices), self._bucket_bits)
            active_buckets = np.flatnonzero(
                np.bincount(bags.subword, minlength=num_buckets)
            )
            vectors = self.embeddings[active_buckets]
            direction = self._direction
            margins[active_buckets] = vectors @ direction
            error = (
                sigmoid(bags.average(margins) + np.diff(self.bias))
                - labels[batch_indices]
            )
            bucket_grad = bags.spread(error, num_buckets)[active_buckets].astype(
                np.float32
            )

            bucket_sq_sum[active_buckets] += bucket_grad**2 * np.mean(direction**2)
            update = (
                learning_rates[active_buckets]
                * bucket_grad
                / np.sqrt(bucket_sq_sum[active_buckets] + 1e-8)
            )
            self.embeddings[active_buckets] = vectors - np.outer(update, direction)
            weight_grad = np.outer(bucket_grad @ vectors, [-1, 1])
            bias_grad = error.sum() * np.array([-1, 1])
            weight_sq_sum = weight_sq_sum + weight_grad**2
            bias_sq_sum = bias_sq_sum + bias_grad**2
            self.weights[:] -= (
                _SOFTMAX_RATE * weight_grad / np.sqrt(weight_sq_sum + 1e-12)
            )
            self.bias[:] -= _SOFTMAX_RATE * bias_grad / np.sqrt(bias_sq_sum + 1e-12)


def _bucket_log_odds(
    texts: pa.Array, labels: np.ndarray, bucket_bits: int
) -> np.ndarray:
    """Compute each bucket's absolute label log odds ratio relative to all buckets. Words count once per text."""
    counts = np.zeros((2, 1 << bucket_bits))
    for chunk in slice_by_bytes(texts):
        bags = _SubwordBags.of(texts[chunk], bucket_bits)
        text_ids, word_ids = np.divmod(
            sorted_unique(bags.text_of_word * bags.words + bags.word),
            max(bags.words, 1),
        )
        for label, bucket_counts in enumerate(counts):
            doc_freqs = np.bincount(
                word_ids[labels[chunk][text_ids] == label], minlength=bags.words
            )
            bucket_counts += np.bincount(
                bags.subword, doc_freqs[bags.word_of_subword], len(bucket_counts)
            )
    label_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    return np.abs(
        np.diff(np.log(counts / label_priors + _SMOOTHING_COUNT), axis=0)[0]
    ).astype(np.float32)


def _collect_sample(sample: DataFrame, limit: int) -> pa.Table:
    """Collect the first rows of the sample, ordered by ``draw``, up to ``limit`` bytes of text in total."""
    with workspace(sample.sparkSession) as materialize:
        sample = materialize(
            sample.withColumn("bytes", F.octet_length("text")).filter(
                F.col("bytes") <= limit
            )
        )
        sizes = sample.select("draw", "bytes").toArrow().sort_by("draw")
        overflow_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy(), dtype=np.int64) > limit
        ]
        capped_sample = (
            sample.filter(F.col("draw") < int(overflow_keys[0]))
            if len(overflow_keys)
            else sample
        )
        return capped_sample.toArrow().sort_by("draw")
