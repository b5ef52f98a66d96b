"""Partition unit vectors into cells using a few small codebooks (residual quantisation; Chen et al., 2010).

A cell's centroid is the sum of one codeword from each codebook, and each codebook clusters the residuals of the
previous ones. The number of cells is the product of the codebook sizes, so the memory needed per task grows only
logarithmically with it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from plaintlake.models.kmeans import (
    SEED_SAMPLE_SIZE,
    proximity_scores,
    seed_centres,
    refine_codebooks,
)
from plaintlake.retrieval.vectors import sample_unit_vectors

MAX_FANOUT = 256

_MIN_BEAM_WIDTH = 8
_MAX_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CellTree:
    """A residual quantizer that maps unit vectors to cells. With no codebooks, the only cell is 0."""

    codebooks: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(
        cls, vectors: DataFrame, num_cells: int, fanout: int = MAX_FANOUT
    ) -> CellTree:
        """Fit about ``num_cells`` cells, up to ``fanout`` codewords per level. Seed on a sample, refine on all rows."""
        levels = math.ceil(math.log(max(num_cells, 1), fanout))
        sample = (
            sample_unit_vectors(vectors, max(SEED_SAMPLE_SIZE, 16 * fanout))
            if levels
            else []
        )
        tree = cls()
        for _ in range(levels if len(sample) else 0):
            seeds = seed_centres(
                *tree._residuals(sample), math.ceil(num_cells ** (1 / levels))
            )
            tree = cls(
                (*tree.codebooks, *refine_codebooks(vectors, [seeds], tree._residuals))
            )
        return tree

    @property
    def size(self) -> int:
        return math.prod(map(len, self.codebooks))

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return self.nearest(vectors, 1)[:, 0]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Find up to ``k`` nearest cells for each vector using beam search, nearest first."""
        if not self.codebooks:
            return np.zeros((len(vectors), 1), np.int64)
        beam_width = max(k, _MIN_BEAM_WIDTH)
        shape = [len(codebook) for codebook in self.codebooks]
        batches = np.array_split(
            vectors,
            min(
                len(vectors),
                len(vectors) * beam_width * max(shape) // _MAX_SCORES_PER_BATCH + 1,
            ),
        )
        return np.concatenate(
            [
                np.ravel_multi_index(self._search(batch, beam_width), shape)[:, :k]
                for batch in batches
            ]
        )

    def _search(self, vectors: np.ndarray, beam_width: int) -> list[np.ndarray]:
        """Return the codeword indices of each vector's top ``beam_width`` cells, one array per codebook."""
        codes, beam_scores = [], np.zeros((len(vectors), 1))
        for codebook in self.codebooks:
            cross_terms = sum(
                (prev @ codebook.T)[code] for prev, code in zip(self.codebooks, codes)
            )
            scores = (
                beam_scores[:, :, None]
                + proximity_scores(vectors, codebook)[:, None]
                - cross_terms
            ).reshape(len(vectors), -1)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
            beam_scores, (parent, code) = np.take_along_axis(
                scores, best, 1
            ), np.divmod(best, len(codebook))
            codes = [*(np.take_along_axis(prev, parent, 1) for prev in codes), code]
        return codes

    def _residuals(self, vectors: np.ndarray) -> list[np.ndarray]:
        codes = (
            np.unravel_index(
                self.home(vectors), [len(codebook) for codebook in self.codebooks]
            )
            if self.codebooks
            else ()
        )
        return [
            (
                vectors
                - sum(codebook[code] for codebook, code in zip(self.codebooks, codes))
            ).astype(np.float32)
        ]
