"""Batched inference and training for a linear-chain conditional random field (CRF).

Arrays have one row per label and one column per position, with sequences concatenated along the position axis.
"""

from dataclasses import dataclass

import numpy as np

from tallyfolio.llm.arrays import concat_ranges

# AdaGrad learning rates for the feature weights and the transition weights.
_LEARNING_RATES = (0.2, 1.0)

# Spacing between parallel scans. A pass takes slightly more than this many iterations regardless of input length.
# The value does not affect the result.
_STRIDE = 100


@dataclass(frozen=True)
class SparseFeatures:
    """A binary feature matrix in COO format with ``count`` rows: item ``items[i]`` has feature ``slots[i]``."""

    count: int
    items: np.ndarray
    slots: np.ndarray

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return exp(sum of feature weights) per label and item, scaled so that each item's maximum is 1."""
        scores = np.array(
            [
                np.bincount(self.items, row.take(self.slots), self.count)
                for row in weights
            ]
        )
        return np.exp(scores - scores.max(axis=0)).astype(np.float32)


def _messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message into each position from the earlier positions in its sequence.

    Parallel scans start every ``_STRIDE`` positions from a uniform message. Each continues into the next block and
    overwrites its messages until old and new values agree within rounding error, after which the rest of that block
    needs no correction (Maleki, Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming through Rank
    Convergence", 2014).
    """
    n_labels, n_positions = potentials.shape
    tolerance = 16 * np.finfo(potentials.dtype).eps
    messages = np.zeros_like(potentials)
    positions = np.arange(0, n_positions, _STRIDE)
    messages[:, positions] = 1 / n_labels
    while len(positions := positions[positions < n_positions - 1]):
        new_messages = exp_transitions @ (
            messages.take(positions, axis=1) * potentials.take(positions, axis=1)
        )
        positions = positions + 1
        new_messages = np.where(
            is_first[positions], 1 / n_labels, new_messages / new_messages.sum(axis=0)
        )
        has_changed = (
            abs(new_messages - messages.take(positions, axis=1))
            > tolerance * new_messages
        ).any(axis=0)
        messages[:, positions] = new_messages
        positions = positions[has_changed]
    return messages


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts."""
    exp_transitions = np.exp(transitions).astype(potentials.dtype)
    is_first = concat_ranges(0, lengths) == 0
    forward = potentials * _messages(potentials, exp_transitions.T, is_first)
    backward = _messages(
        potentials[:, ::-1].copy(), exp_transitions, np.roll(is_first, -1)[::-1]
    )[:, ::-1]
    marginals = forward * backward

    left = forward[:, :-1]
    right = (potentials * backward)[:, 1:]
    scale_factors = ~is_first[1:] / (left * (exp_transitions @ right)).sum(axis=0)
    return (
        marginals / marginals.sum(axis=0),
        (left * scale_factors) @ right.T * exp_transitions,
    )


def fit(
    features: SparseFeatures,
    items: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights of ``shape`` (labels, features) and transition weights to labelled sequences of ``items``.

    Maximises the conditional log likelihood with AdaGrad, under a standard normal prior on the feature weights.
    """
    n_labels, _ = shape
    active_slots, slots = np.unique(features.slots, return_inverse=True)
    features = SparseFeatures(features.count, features.items, slots)
    one_hot_labels = np.eye(n_labels, dtype=np.float32)[:, labels]
    non_initial_idx = np.flatnonzero(concat_ranges(0, lengths) > 0)
    observed = (
        one_hot_labels[:, non_initial_idx - 1] @ one_hot_labels[:, non_initial_idx].T
    )

    weights = np.zeros((n_labels, len(active_slots)))
    transitions = np.zeros((n_labels, n_labels))
    accumulators = np.ones_like(weights), np.ones_like(transitions)
    for _ in range(steps):
        marginals, expected = forward_backward(
            features.potentials(weights).take(items, axis=1), transitions, lengths
        )
        residuals = (
            np.bincount(items, row, features.count)
            for row in one_hot_labels - marginals
        )
        weight_gradient = (
            np.array(
                [np.bincount(slots, row.take(features.items)) for row in residuals]
            )
            - weights
        )
        gradients = weight_gradient, observed - expected
        for params, gradient, accumulator, lr in zip(
            (weights, transitions), gradients, accumulators, _LEARNING_RATES
        ):
            accumulator += gradient**2
            params += lr * gradient / np.sqrt(accumulator)

    all_weights = np.zeros(shape, np.float32)
    all_weights[:, active_slots] = weights
    return all_weights, transitions
