"""A text encoder trained on the narratives themselves, for deployments without pretrained weights.

Implements latent semantic analysis (Deerwester et al., 1990): TF-IDF vectors are projected onto their top
singular vectors, so co-occurring words get similar embeddings. The singular vectors are computed by
randomised subspace iteration (Halko et al., 2011), with one pass over all texts per iteration.
Words are hashed to a fixed number of features, so none are dropped regardless of vocabulary size.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plaintlake.functions.matrices import from_matrix, to_matrix, unit_rows
from plaintlake.retrieval.encoders import EncodeBatch, tokenize
from plaintlake.retrieval.vectors import sum_over_batches
from plaintlake.schemas import Schema

NUM_FEATURES = 1 << 16

_TEXTS_PER_BATCH = 256
_OVERSAMPLING_DIMS = 16
# Scale of the noise added to every feature vector, so words not captured by the top components still contribute.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LatentEncoder:
    """An LSA encoder. ``weights`` (IDF) and the rows of ``vectors`` align with the sorted, observed ``features``."""

    KIND = "latent-semantic"
    SCHEMA = Schema({"feature": "bigint", "weight": "double", "vector": "array<float>"})

    features: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    @property
    def name(self) -> str:
        return f"{self.KIND}:{hashlib.sha256(self.vectors.tobytes()).hexdigest()[:12]}"

    @classmethod
    def fit(cls, texts: DataFrame, width: int = 64, passes: int = 3) -> LatentEncoder:
        """Fit on the ``text`` column. The model size is bounded by ``NUM_FEATURES`` and ``width`` alone."""
        texts = texts.select("text").dropna()
        doc_freqs = sum_over_batches(texts, _document_frequencies)
        features = np.flatnonzero(doc_freqs)
        vectors = np.zeros((len(features), width), np.float32)
        weights = np.zeros(0)
        if len(features):
            weights = np.log((1 + texts.count()) / doc_freqs[features])
            subspace = np.random.default_rng(0).standard_normal(
                (len(features), width + _OVERSAMPLING_DIMS)
            )
            vectors += _TOLERANCE * subspace[:, :width]
            for _ in range(passes):
                subspace = cls(
                    features, weights, np.linalg.qr(subspace)[0]
                )._times_gram(texts)
            components = np.linalg.svd(subspace, full_matrices=False)[0][:, :width]
            vectors[:, : components.shape[1]] += components
        return cls(features, weights, vectors)

    def load(self) -> EncodeBatch:
        def encode(texts: list[str]) -> np.ndarray:
            indices, tf_idf = self._tf_idf(texts)
            # Round away summation-order error so that identical texts get identical vectors in any batch.
            return (tf_idf @ self.vectors[indices]).round(9)

        return encode

    def to_rows(self, spark: SparkSession) -> DataFrame:
        columns = [self.features, self.weights, from_matrix(self.vectors)]
        return spark.createDataFrame(pa.table(columns, self.SCHEMA.columns))

    @classmethod
    def from_rows(cls, df: DataFrame) -> LatentEncoder:
        table = df.toArrow().sort_by("feature")
        return cls(
            table["feature"].to_numpy(),
            table["weight"].to_numpy(),
            to_matrix(table["vector"], np.float32),
        )

    def _tf_idf(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the known features in ``texts``, and L2-normalized TF-IDF rows over those features."""
        text_ids, feature_ids = _hashed_words(texts)
        is_known = np.isin(feature_ids, self.features)
        indices, col_ids = np.unique(
            np.searchsorted(self.features, feature_ids[is_known]), return_inverse=True
        )
        counts = np.bincount(
            text_ids[is_known] * len(indices) + col_ids,
            minlength=len(texts) * len(indices),
        )
        return indices, unit_rows(
            np.sqrt(counts.reshape(len(texts), len(indices))) * self.weights[indices]
        )

    def _times_gram(self, texts: DataFrame) -> np.ndarray:
        """Compute ``X.T @ X @ vectors``, where X is the TF-IDF matrix of all texts."""

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            product = np.zeros(self.vectors.shape)
            for start in range(0, batch.num_rows, _TEXTS_PER_BATCH):
                indices, tf_idf = self._tf_idf(
                    batch["text"][start : start + _TEXTS_PER_BATCH].to_pylist()
                )
                product[indices] += tf_idf.T @ (tf_idf @ self.vectors[indices])
            return product.ravel()

        return sum_over_batches(texts, multiply_batch).reshape(self.vectors.shape)


def _hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hashed feature id of each word occurrence."""
    text_ids, word_ids, words = tokenize(texts)
    return (
        text_ids,
        np.array(
            [zlib.crc32(word.encode()) % NUM_FEATURES for word in words], np.int64
        )[word_ids],
    )


def _document_frequencies(batch: pa.RecordBatch) -> np.ndarray:
    text_ids, feature_ids = _hashed_words(batch["text"].to_pylist())
    return np.bincount(
        np.unique(text_ids * NUM_FEATURES + feature_ids) % NUM_FEATURES,
        minlength=NUM_FEATURES,
    )
