"""Compress vectors to one byte per four dimensions, and search using only the compressed codes.

This is product quantisation (Jégou et al., 2011) after a rotation to principal axes. The axes are assigned to
subspaces round-robin, so that every byte encodes a similar share of the variance (Ge et al., 2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plaintlake.models.kmeans import (
    SEED_SAMPLE_SIZE,
    nearest_centre,
    seed_centres,
    refine_codebooks,
)
from plaintlake.models.projection import Projection
from plaintlake.retrieval.scoring import Scorer, keep_top_k, rank_hits
from plaintlake.retrieval.vectors import (
    MATRIX,
    map_vectors,
    matrix_from_rows,
    matrix_to_rows,
    sample_unit_vectors,
)
from plaintlake.schemas import Schema
from plaintlake.sources.lake import Lake

CODES = Schema({"doc_id": "string", "chunk_id": "bigint", "code": "binary"})

_NUM_CODEWORDS = 256


@dataclass(frozen=True)
class Quantizer:
    """Row w of ``codebook`` holds codeword w of every subspace. Byte b encodes axes b, b + ``code_bytes``, etc."""

    rotation: Projection
    codebook: np.ndarray
    code_bytes: int

    @classmethod
    def fit(cls, vectors: DataFrame, code_bytes: int) -> Quantizer:
        """Fit the rotation and codewords on all vectors. A sample is used only to seed the codewords."""
        rotation = Projection.fit(vectors)
        sample = sample_unit_vectors(vectors, SEED_SAMPLE_SIZE)
        width = len(rotation.mean)
        code_bytes = min(code_bytes, width)

        def split_subspaces(unit_vectors: np.ndarray) -> list[np.ndarray]:
            rotated = rotation.coordinates(unit_vectors).astype(np.float32)
            return [rotated[:, byte::code_bytes].copy() for byte in range(code_bytes)]

        seeds = sample if len(sample) else np.zeros((1, width))
        codewords = [
            seed_centres(subvectors, _NUM_CODEWORDS, steps=3)
            for subvectors in split_subspaces(seeds)
        ]
        codebook = np.zeros((min(len(seeds), _NUM_CODEWORDS), width), np.float32)
        for byte, centres in enumerate(
            refine_codebooks(vectors, codewords, split_subspaces)
            if len(sample)
            else codewords
        ):
            codebook[:, byte::code_bytes] = centres
        return cls(rotation, codebook, code_bytes)

    def encode(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return one binary code per unit vector, or null for a zero vector."""
        rotated = self.rotation.coordinates(unit_vectors).astype(np.float32)
        subspaces = [
            slice(byte, None, self.code_bytes) for byte in range(self.code_bytes)
        ]
        indices = [
            nearest_centre(rotated[:, axes].copy(), self.codebook[:, axes].copy())
            for axes in subspaces
        ]
        codes = np.stack(indices, axis=1).astype(np.uint8)
        return pa.array(
            [code.tobytes() for code in codes],
            pa.binary(),
            mask=~unit_vectors.any(axis=1),
        )

    def decode(self, codes: pa.Array) -> np.ndarray:
        axes = np.arange(self.codebook.shape[1])
        indices = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, self.code_bytes)
        decoded = np.zeros((len(codes), len(axes)))
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        decoded[is_valid] = self.rotation.restore(
            self.codebook[indices[:, axes % self.code_bytes], axes]
        )
        return decoded


class QuantizedIndex:
    """Compressed chunk vectors in a lake, committed atomically with the quantizer that decodes them."""

    def __init__(self, lake: Lake, name: str = "quantized_index") -> None:
        self.codes = lake.artifact(name, CODES)

    def build(self, vectors: DataFrame, code_bytes: int = 96) -> None:
        """Fit a quantizer, encode all ``vectors`` and overwrite the stored codes."""
        spark = vectors.sparkSession
        vectors = vectors.select("doc_id", "chunk_id", "embedding")
        quantizer = Quantizer.fit(vectors, code_bytes)
        metadata = {
            "rotation": self.codes.attach(quantizer.rotation.to_rows(spark)),
            "codebook": self.codes.attach(matrix_to_rows(spark, quantizer.codebook)),
            "code_bytes": quantizer.code_bytes,
        }
        self.codes.replace(
            map_vectors(
                vectors, lambda batch: [quantizer.encode(batch)], "code binary"
            ),
            metadata,
        )

    def search(self, requests: DataFrame, k: int = 10) -> DataFrame:
        """Return each request's top ``k`` chunks by ``estimated_score``, cosine similarity to the decoded vector."""
        snapshot = self.codes.snapshot()
        rotation, codebook = (
            self.codes.attachment(snapshot.notes[name], MATRIX)
            for name in ("rotation", "codebook")
        )
        quantizer = Quantizer(
            Projection.from_rows(rotation),
            matrix_from_rows(codebook),
            snapshot.notes["code_bytes"],
        )
        codes = self.codes.read(snapshot.folders).withColumnRenamed("code", "embedding")
        pairs = Scorer(keep_top_k(k), decode=quantizer.decode).pairs(
            codes, requests.select("request_id", "embedding")
        )
        return rank_hits(pairs, k).withColumnRenamed("score", "estimated_score")
