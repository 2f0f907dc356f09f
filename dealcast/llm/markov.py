"""Discrete hidden Markov models, vectorised over batches of sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from dealcast.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

# A high initial self-transition probability lets each state specialise in a language or register.
_INITIAL_SELF_TRANSITION_PROB = 0.98
_INITIAL_SPREAD = 1.5

# Pseudocount per symbol, distributed across states in proportion to overall state occupancy.
_EMISSION_PRIOR = 1.0
_TRANSITION_PRIOR = 0.01


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM initial, transition (state, next state) and emission (state, symbol) probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, n_states: int, seed: int) -> "HiddenMarkov":
        """Initialise a model whose emissions are random perturbations of the symbol ``masses``."""
        noise = np.random.default_rng(seed).lognormal(
            0, _INITIAL_SPREAD, (n_states, len(masses))
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            _normalise_rows(masses * noise),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, masses: np.ndarray) -> "HiddenMarkov":
        """Run the M-step on summed ``expected_counts``, splitting symbol masses across states."""
        emission_counts = counts[: len(masses)]
        transition_counts = counts[len(masses) :] + _TRANSITION_PRIOR
        state_probs = _normalise_rows(
            emission_counts
            + _EMISSION_PRIOR * _normalise_rows(transition_counts.sum(axis=0))
        )
        emissions = np.ascontiguousarray(_normalise_rows(state_probs.T * masses))
        return cls(
            _normalise_rows(transition_counts[-1]),
            _normalise_rows(transition_counts[:-1]),
            emissions,
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence concatenated in ``symbols``."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for _, _, scales in self._forward(
            symbols, sizes_to_offsets(lengths)[order], lengths[order]
        ):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, segment_length: int
    ) -> np.ndarray:
        """Return Baum-Welch expected counts (E-step) over segments of at most ``segment_length``.

        The result has one column per state. Its rows hold the emission counts per symbol, then the
        transition counts per source state, and finally the initial-state counts.
        """
        n_segments = -(-lengths // segment_length)
        offsets = concat_ranges(np.zeros_like(n_segments), n_segments) * segment_length
        starts = (
            sizes_to_offsets(lengths)[sizes_to_parent_indices(n_segments)] + offsets
        )
        sizes = np.minimum(
            lengths[sizes_to_parent_indices(n_segments)] - offsets, segment_length
        )
        order = np.argsort(-sizes, kind="stable")
        model = HiddenMarkov(
            *(values.astype(np.float32) for values in vars(self).values())
        )
        observations, alpha, scales = zip(
            *model._forward(symbols, starts[order], sizes[order])
        )

        # The backward pass converts each step's forward probabilities to posteriors in place.
        transition_weights = np.zeros(self.transitions.shape)
        beta = np.ones_like(alpha[0])
        for step in range(len(observations) - 1, 0, -1):
            n_active = len(observations[step])
            weighted_beta = (
                model.emissions.take(observations[step], axis=1)
                * beta[:, :n_active]
                / scales[step]
            )
            transition_weights += alpha[step - 1][:, :n_active] @ weighted_beta.T
            beta[:, :n_active] = model.transitions @ weighted_beta
            alpha[step - 1][:, :n_active] *= beta[:, :n_active]
        observations = np.concatenate(observations)
        emission_counts = [
            np.bincount(observations, row, self.emissions.shape[1])
            for row in np.hstack(alpha)
        ]
        return np.vstack(
            [
                np.transpose(emission_counts),
                transition_weights * self.transitions,
                alpha[0].sum(axis=1),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the observations, forward probabilities and scaling factors for each step.

        Sequences must be sorted by descending length. Forward probabilities are normalised to sum
        to one to avoid underflow; the likelihood is the product of the scaling factors.
        """
        predicted = self.initial[:, None]
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            observations = symbols[starts[:n_active] + step].astype(np.intp)
            alpha = self.emissions.take(observations, axis=1)
            alpha *= predicted[:, :n_active]
            scales = alpha.sum(axis=0)
            alpha /= scales
            predicted = self.transitions.T @ alpha
            yield observations, alpha, scales
