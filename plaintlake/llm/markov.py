"""The scaled forward-backward algorithm for a hidden Markov model, vectorized over all sequences in a block."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from plaintlake.llm.batches import sizes_to_offsets, offsets_to_segment_ids


class TimeMajorSequences(NamedTuple):
    """Sequences packed in time-major order: symbols are grouped by time step, longest sequence first."""

    symbols: np.ndarray
    sequence: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> TimeMajorSequences:
        lengths = np.diff(offsets)
        step_offsets = sizes_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        time_steps = offsets_to_segment_ids(step_offsets)
        sequence_ids = np.argsort(-lengths, kind="stable")[
            np.arange(len(time_steps)) - step_offsets[time_steps]
        ]
        return cls(
            symbols[offsets[sequence_ids] + time_steps], sequence_ids, step_offsets
        )

    def steps(self) -> Iterator[slice]:
        return (slice(*span) for span in pairwise(self.edges))


class HiddenMarkovModel(NamedTuple):
    """The initial-state, transition and emission probabilities of a hidden Markov model."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(cls, symbol_probs: np.ndarray, num_states: int) -> HiddenMarkovModel:
        """Initialize a model with strong self-transitions and emissions randomly perturbed from ``symbol_probs``."""
        noise = np.random.default_rng(0).lognormal(size=(num_states, len(symbol_probs)))
        return cls(
            _normalize_weights(np.ones(num_states)),
            _normalize_weights(1 + 20 * num_states * np.eye(num_states)),
            _normalize_weights(symbol_probs * noise),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_probs: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step, adding pseudo-counts to each state to avoid zero probabilities."""
        start, transition, emission = _split_counts(counts)
        return cls(
            _normalize_weights(start + 1),
            _normalize_weights(transition + 1),
            _normalize_weights(emission + symbol_probs * len(symbol_probs) / 4),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """The shape of the count matrix: one row per state, holding its start, transition and emission counts."""
        num_states, num_symbols = self.emission.shape
        return num_states, 1 + num_states + num_symbols

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence: the sum of the logs of its forward scaling factors."""
        packed = TimeMajorSequences.of(symbols, offsets)
        scales = np.empty(len(packed.symbols))
        for step, _, scale, _ in self._forward(packed):
            scales[step] = scale
        return np.bincount(packed.sequence, np.log10(scales), len(offsets) - 1)

    def add_expected_counts(
        self, counts: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run the Baum-Welch E-step, adding the expected counts to ``counts`` in place."""
        start_counts, transition_counts, emission_counts = _split_counts(counts)
        packed = TimeMajorSequences.of(symbols, offsets)
        occupancy = np.empty(
            (len(self.start), len(packed.symbols)), self.emission.dtype
        )
        next_weighted_backward = occupancy[:, :0]
        for step, forward, scale, emission_probs in reversed(
            list(self._forward(packed))
        ):
            num_continuing = next_weighted_backward.shape[1]
            backward = np.ones_like(forward)
            backward[:, :num_continuing] = self.transition @ next_weighted_backward
            transition_counts += self.transition * (
                forward[:, :num_continuing] @ next_weighted_backward.T
            )
            occupancy[:, step] = forward * backward
            next_weighted_backward = backward * emission_probs / scale
        start_counts += occupancy[:, : packed.edges[1]].sum(axis=1)
        for state_counts, weights in zip(emission_counts, occupancy):
            state_counts += np.bincount(packed.symbols, weights, len(state_counts))

    def _forward(
        self, packed: TimeMajorSequences
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each time step's slice, normalized forward probabilities, scaling factors and emission probabilities."""
        prior = self.start[:, None]
        for step in packed.steps():
            emission_probs = self.emission.take(packed.symbols[step], axis=1)
            forward = prior[:, : emission_probs.shape[1]] * emission_probs
            scale = forward.sum(axis=0)
            forward /= scale
            yield step, forward, scale, emission_probs
            prior = self.transition.T @ forward


def _split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return counts[:, 0], counts[:, 1 : 1 + len(counts)], counts[:, 1 + len(counts) :]


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
