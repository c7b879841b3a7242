"""A linear-chain conditional random field (CRF) over items with named binary features.

Computation is vectorized across sequences, so loops iterate over time steps rather than items.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, parent_indices

# A sequence of items, each a list of feature names.
Chain = Sequence[Sequence[str]]


class _Batch:
    """Concatenated chains. `steps[t]` holds the item indices at position t, longest chain first."""

    def __init__(self, chains: Sequence[Chain], columns: dict[str, int]):
        items = [item for chain in chains for item in chain]
        unknown_id = len(columns)
        self.features = np.array(
            [columns.get(name, unknown_id) for item in items for name in item], int
        )
        self.owners = parent_indices(np.array([len(item) for item in items], int))
        self.size = len(items)
        lengths = np.array([len(chain) for chain in chains], int)
        self.offsets = lengths_to_offsets(lengths)
        starts = self.offsets[np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.steps = [
            starts[:count] + position for position, count in enumerate(active_counts)
        ]

    def thinned(self, mask: np.ndarray) -> "_Batch":
        """Return a copy of the batch with only the feature occurrences selected by `mask`."""
        masked = copy(self)
        masked.features, masked.owners = self.features[mask], self.owners[mask]
        return masked

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each item and label."""
        sums = [
            np.bincount(self.owners, column[self.features], self.size)
            for column in weights.T
        ]
        return np.stack(sums, axis=1)

    def feature_sums(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """For each feature and label, sum `values` over the items that have the feature."""
        sums = [
            np.bincount(self.features, column[self.owners], n_features)
            for column in values.T
        ]
        return np.stack(sums, axis=1)


def _marginals(
    batch: _Batch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-item label marginals and expected transition counts with forward-backward."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    forward = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    backward = np.ones_like(exp_scores)
    scales = np.ones((batch.size, 1))
    expected = np.zeros_like(exp_trans)
    for items in batch.steps[1:]:
        unnormalized = forward[items - 1] @ exp_trans * exp_scores[items]
        scales[items] = unnormalized.sum(axis=1, keepdims=True)
        forward[items] = unnormalized / scales[items]
    for items in reversed(batch.steps[1:]):
        message = exp_scores[items] * backward[items] / scales[items]
        backward[items - 1] = message @ exp_trans.T
        expected += forward[items - 1].T @ message
    return forward * backward, expected * exp_trans


@dataclass(frozen=True)
class ChainModel:
    """A fitted CRF. `weights` is indexed by [feature, label]; unknown features use a zero row."""

    columns: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[int]],
        label_count: int,
        *,
        ridge: float = 0.3,
        dropout: float = 0.3,
        steps: int = 120,
        rate: float = 0.15,
    ) -> "ChainModel":
        """Maximize the L2-regularized conditional likelihood of the labels with Adam.

        Each step drops a `dropout` fraction of the items' features, so that the model does not rely
        on any single feature.
        """
        names = sorted({name for chain in chains for item in chain for name in item})
        columns = {name: column for column, name in enumerate(names)}
        parameters = np.zeros((len(names) + 1 + label_count, label_count))
        weights = parameters[:-label_count]
        transitions = parameters[-label_count:]
        batch = _Batch(chains, columns)
        one_hot = np.eye(label_count)[[label for chain in labels for label in chain]]
        observed_counts = sum(
            one_hot[items - 1].T @ one_hot[items] for items in batch.steps[1:]
        )
        rng = np.random.default_rng(0)
        first_moment, second_moment = np.zeros((2, *parameters.shape))
        for step in range(1, steps + 1):
            masked = batch.thinned(rng.random(len(batch.features)) >= dropout)
            probs, expected_counts = _marginals(
                masked, masked.scores(weights) / (1 - dropout), transitions
            )
            grad_weights = masked.feature_sums(one_hot - probs, len(weights)) / (
                1 - dropout
            )
            gradient = (
                np.vstack([grad_weights, observed_counts - expected_counts])
                - ridge * parameters
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient**2 - second_moment)
            step_size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step) ** 0.5
            parameters += step_size * first_moment / np.sqrt(second_moment + 1e-8)
        return cls(columns, weights, transitions)

    def decode(self, chains: Sequence[Chain]) -> list[np.ndarray]:
        """Return each chain's most likely labels using Viterbi. Ties go to the lowest label."""
        batch = _Batch(chains, self.columns)
        best_scores = batch.scores(self.weights)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for items in batch.steps[1:]:
            path_scores = best_scores[items - 1][:, :, None] + self.transitions
            backpointers[items] = path_scores.argmax(axis=1)
            best_scores[items] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for items in reversed(batch.steps[1:]):
            labels[items - 1] = backpointers[items, labels[items]]
        return np.split(labels, batch.offsets[1:])[:-1]
