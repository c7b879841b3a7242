"""A single-layer causal self-attention language model, small enough to score a whole corpus.

Each text is split into rows of `STRIDE` tokens. A context window consists of a row and the previous
row, so adjacent windows overlap by half. Only the second half of a window is predicted: every token
is scored once, with at least `STRIDE` tokens of context except at the start of a text. Training
predicts full windows, so it needs no overlap.

The output layer is a hierarchical softmax over frequency classes and the tokens within each class,
which needs only a few dozen logits per token and still sums to one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from forecourt.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

STRIDE = 16
WIDTH = 16

_NUM_CLASSES = 16
_TOKENS_PER_BATCH = 8192
# Weights and attention scores are clipped, so exponentials stay finite without subtracting the max.
_MAX_WEIGHT = 4.0
_MAX_SCORE = 57.0
# Logits are converted to base 2 because exp2 is twice as fast as exp.
_BITS_PER_NAT = math.log2(math.e)
# Relative positions within a window (query position minus key position), indexed by [key, query].
_DISTANCES = np.arange(2 * STRIDE) - np.arange(2 * STRIDE)[:, None]


@dataclass(frozen=True)
class Windows:
    """Texts split into rows of `targets`, with each row's context in `inputs`. Padding is -1.

    Text `i` occupies rows `offsets[i]` to `offsets[i + 1]`.
    """

    inputs: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, lengths: np.ndarray, end: int) -> "Windows":
        """Build windows from texts of `lengths` tokens. `end` is both the EOS and BOS token."""
        offsets = lengths_to_offsets(lengths // STRIDE + 1)
        targets = np.full(offsets[-1] * STRIDE, -1, np.int32)
        run_lengths = np.column_stack([lengths, STRIDE - lengths % STRIDE]).ravel()
        targets[np.tile([True, False], len(lengths)).repeat(run_lengths)] = token_ids
        targets[offsets[:-1] * STRIDE + lengths] = end
        current = np.roll(targets, 1).reshape(-1, STRIDE)
        current[offsets[:-1], 0] = end
        previous = np.roll(current, 1, axis=0)
        previous[offsets[:-1]] = -1
        return cls(np.hstack([previous, current]), targets.reshape(-1, STRIDE), offsets)

    def end_to_end(self) -> tuple[np.ndarray, np.ndarray]:
        """Return inputs and targets for non-overlapping windows that are predicted in full."""
        padding = np.full((len(self.targets) % 2, STRIDE), -1, np.int32)
        halves = self.inputs[:, STRIDE:], self.targets
        return tuple(
            np.vstack([rows, padding]).reshape(-1, 2 * STRIDE) for rows in halves
        )


class _HierarchicalSoftmax:
    """Computes each target's probability as P(class) * P(target | class).

    Targets are batched by class. A batch's outputs (`options`) are all classes, followed by the
    tokens in its class. An output's unnormalized probability is `prior * exp(weights @ hidden)`.
    """

    def __init__(
        self,
        network: "Attention",
        weights: np.ndarray,
        hidden: np.ndarray,
        targets: np.ndarray,
    ):
        self.network = network
        self.runs = []
        n_classes = len(network.class_priors)
        classes = network.class_of.take(targets)
        self.order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(
            classes.take(self.order), np.arange(n_classes + 1, dtype=np.uint8)
        )
        valid_idx = self.order[: bounds[-1]]
        targets = targets.take(valid_idx).astype(np.intp)
        rows = network.row_of.take(targets)
        columns = np.arange(len(valid_idx))
        self.weights = weights.take(network.options, axis=0)
        weights_base2 = self.weights * _BITS_PER_NAT
        self.own, self.totals = np.empty((2, 2, len(valid_idx)), hidden.dtype)
        for class_id, (tokens, outputs) in enumerate(
            zip(_slices(bounds), network.option_runs)
        ):
            states = hidden.take(valid_idx[tokens], axis=0)
            scores = weights_base2[outputs] @ states.T.copy()
            np.exp2(scores, out=scores)
            target_idx = rows[tokens] * len(states) + columns[: len(states)]
            self.totals[:, tokens] = network.priors[:, outputs] @ scores
            self.own[0, tokens], self.own[1, tokens] = scores[class_id], scores.take(
                target_idx
            )
            self.runs.append((tokens, outputs, states, scores, target_idx))
        self.whole = self.totals / network.own_priors.take(targets, axis=1)
        self.probabilities = np.ones(len(hidden), hidden.dtype)
        self.probabilities[valid_idx] = np.multiply(*self.own / self.whole)

    def add_slope(self, grad: np.ndarray) -> np.ndarray:
        """Add the log-likelihood's weight gradient to `grad` and return its `hidden` gradient."""
        network, n_classes = self.network, len(self.runs)
        residuals = self.own - self.whole
        factors = -1 / self.totals
        scaled_weights = self.weights * network.prior_rows
        grad_output = np.empty_like(self.weights)
        grad_hidden = np.zeros((len(self.order), WIDTH), grad.dtype)
        for class_id, (tokens, outputs, states, scores, target_idx) in enumerate(
            self.runs
        ):
            scores[class_id], scores.ravel()[target_idx] = (
                residuals[0, tokens],
                residuals[1, tokens],
            )
            scores[:n_classes] *= factors[0, tokens]
            scores[n_classes:] *= factors[1, tokens]
            np.matmul(scores, states, out=grad_output[outputs])
            np.matmul(scores.T, scaled_weights[outputs], out=grad_hidden[tokens])
        _scatter_add_rows(grad, network.options, grad_output * network.prior_rows)
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return grad_hidden.take(inverse_order, axis=0)


def _split_row_blocks(matrix: np.ndarray) -> np.ndarray:
    """Reshape a tall matrix into row blocks small enough to multiply without repacking."""
    return matrix.reshape(-1, math.gcd(len(matrix), 1024), WIDTH)


def _times(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (_split_row_blocks(matrix) @ np.ascontiguousarray(weights)).reshape(
        matrix.shape
    )


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_row_blocks(left).mT @ _split_row_blocks(right)).sum(axis=0)


def _slices(offsets: np.ndarray) -> Iterator[slice]:
    return starmap(slice, pairwise(offsets.tolist()))


def _scatter_add_rows(
    table: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add `updates` to `table[indices]` in place. A complex view adds two columns at a time."""
    complex_dtype = np.dtype(f"c{2 * table.itemsize}")
    flat_idx = np.arange(table.size // 2).reshape(len(table), -1).take(indices, axis=0)
    np.add.at(
        table.ravel().view(complex_dtype),
        flat_idx.ravel(),
        updates.ravel().view(complex_dtype),
    )


class _AttentionLayer:
    """Forward pass that computes `hidden` states for the last `predicted` tokens of each window."""

    def __init__(
        self, weights: dict[str, np.ndarray], inputs: np.ndarray, predicted: int
    ):
        self.weights = weights
        distances = _DISTANCES[:, -predicted:]
        self.context = weights["embedding"].take(inputs, axis=0)
        self.current = self.context[:, -predicted:].reshape(-1, WIDTH)
        self.queries = _times(self.current, weights["query_key"]).reshape(
            -1, predicted, WIDTH
        )
        # Attention is indexed by [key, query] and left unnormalized; its output is scaled instead.
        queries_base2 = self.queries.mT.copy()
        queries_base2 *= _BITS_PER_NAT
        scores = self.context @ queries_base2
        scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
        self.attention = np.exp2(scores, out=scores)
        self.attention *= np.exp(weights["by_distance"])[distances] * (distances >= 0)
        self.attention[inputs[:, 0] < 0, :-predicted] = 0
        totals = np.ones(2 * STRIDE, scores.dtype) @ self.attention
        self.scale = (1 / totals).repeat(WIDTH).reshape(-1, WIDTH)
        self.attended = (self.attention.mT @ self.context).reshape(-1, WIDTH)
        self.attended *= self.scale
        self.hidden = _times(self.attended, weights["value"])
        self.hidden += self.current
        np.tanh(self.hidden, out=self.hidden)

    def add_slopes(
        self, grad_hidden: np.ndarray, grads: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Backpropagate `grad_hidden` and return the embedding gradient. Requires full windows.

        Also accumulates the gradients of the layer's own weights into `grads`.
        """
        grad_residual = np.square(self.hidden)
        np.subtract(1, grad_residual, out=grad_residual)
        grad_residual *= grad_hidden
        grads["value"] += _outer_sum(self.attended, grad_residual)
        grad_attended = _times(grad_residual, self.weights["value"].T)
        grad_attended *= self.scale
        mean = np.einsum("ij,ij->i", grad_attended, self.attended).reshape(
            -1, 1, 2 * STRIDE
        )
        grad_attended = grad_attended.reshape(self.queries.shape)
        grad_scores = self.context @ grad_attended.mT.copy()
        grad_scores -= mean
        grad_scores *= self.attention
        grads["by_distance"] += np.bincount(
            _DISTANCES.clip(0).ravel(), grad_scores.sum(axis=0).ravel()
        )
        grad_queries = (grad_scores.mT @ self.context).reshape(-1, WIDTH)
        grads["query_key"] += _outer_sum(self.current, grad_queries)
        grad_residual += _times(grad_queries, self.weights["query_key"].T)
        grad_context = self.attention @ grad_attended
        grad_context += grad_scores @ self.queries
        grad_residual += grad_context.reshape(-1, WIDTH)
        return grad_residual


class Attention:
    """The language model network. Token ids must be in descending order of frequency.

    Parameters are stored in one flat vector. They reweight the token `frequencies`, so an untrained
    network is close to the unigram model.
    """

    def __init__(self, frequencies: np.ndarray):
        probs = frequencies / frequencies.sum()
        roots = np.sqrt(probs)
        bounds = run_offsets(
            (_NUM_CLASSES * (np.cumsum(roots) - roots) / roots.sum()).astype(int)
        )
        sizes = np.diff(bounds)
        self.class_priors = list_sums(probs, bounds)
        n_classes = len(sizes)
        classes = parent_indices(sizes)
        # The last entry is for padding, which sorts after all classes.
        self.class_of = np.append(classes, n_classes).astype(np.uint8)
        self.row_of = concat_ranges(n_classes, sizes)
        class_probs = self.class_priors[classes]
        self.own_priors = np.array([class_probs, probs / class_probs], np.float32)
        self.options = np.concatenate(
            [np.r_[:n_classes, run] for run in _slices(n_classes + bounds)]
        )
        self.option_runs = list(_slices(lengths_to_offsets(n_classes + sizes)))
        priors = np.append(self.class_priors, probs / class_probs)[self.options].astype(
            np.float32
        )
        self.priors = priors * [self.options < n_classes, self.options >= n_classes]
        self.prior_rows = priors.repeat(WIDTH).reshape(-1, WIDTH)
        self.shapes = {
            "embedding": (len(probs) + 1, WIDTH),
            "query_key": (WIDTH, WIDTH),
            "by_distance": (2 * STRIDE,),
            "value": (WIDTH, WIDTH),
            "output": (n_classes + len(probs), WIDTH),
        }

    def _parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        offsets = lengths_to_offsets(
            [math.prod(shape) for shape in self.shapes.values()]
        )
        layout = zip(self.shapes.items(), pairwise(offsets))
        return {
            name: vector[start:stop].reshape(shape)
            for (name, shape), (start, stop) in layout
        }

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Return small random weights, with an attention bias that decays with distance."""
        size = sum(math.prod(shape) for shape in self.shapes.values())
        vector = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        self._parts(vector)["by_distance"][:] = -np.log(
            np.maximum(np.arange(2 * STRIDE), 1)
        )
        return vector

    def log_likelihoods(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's natural log-probability. Targets align with the end of their window.

        If `gradient` is given, the gradient of the sum is added to it. This requires full windows.
        """
        weights = self._parts(parameters)
        grads = None if gradient is None else self._parts(gradient)
        layer = _AttentionLayer(weights, inputs, predicted=targets.shape[1])
        softmax = _HierarchicalSoftmax(
            self, weights["output"], layer.hidden, targets.ravel()
        )
        if grads:
            grad_hidden = softmax.add_slope(grads["output"])
            _scatter_add_rows(
                grads["embedding"], inputs, layer.add_slopes(grad_hidden, grads)
            )
        return np.log(softmax.probabilities.clip(1e-38)).reshape(targets.shape)

    def score(self, parameters: np.ndarray, windows: Windows) -> np.ndarray:
        """Return the natural log-probability of each text."""
        n_batches = math.ceil(windows.targets.size / _TOKENS_PER_BATCH)
        batches = zip(
            np.array_split(windows.inputs, n_batches),
            np.array_split(windows.targets, n_batches),
        )
        row_log_probs = [
            self.log_likelihoods(parameters, *batch).sum(axis=1, dtype=float)
            for batch in batches
        ]
        return list_sums(np.concatenate(row_log_probs), windows.offsets)


class Trainer:
    """Maximizes the likelihood of the training windows with Adam.

    `seen` is the number of windows that the parameters have already been trained on.
    """

    def __init__(
        self, network: Attention, parameters: np.ndarray, rate: float, seen: int = 0
    ):
        self.network = network
        self.parameters = parameters.copy()
        self.rate = rate
        self.seen, self.steps, self.rows = seen, 0, 0
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(parameters)), np.float32
        )

    def learn(self, windows: Windows) -> None:
        """Train for one epoch over the windows, in shuffled order."""
        inputs, targets = windows.end_to_end()
        remaining = np.random.default_rng(self.steps).permutation(len(targets))
        while len(remaining):
            # Ramp up the batch size so that even a small corpus yields many optimizer steps.
            size = min(
                8 + 2 * math.isqrt(self.seen + self.rows),
                _TOKENS_PER_BATCH // (2 * STRIDE),
            )
            batch_idx = remaining[:size]
            remaining = remaining[size:]
            self._gradient.fill(0)
            self.network.log_likelihoods(
                self.parameters, inputs[batch_idx], targets[batch_idx], self._gradient
            )
            self.steps, self.rows = self.steps + 1, self.rows + len(batch_idx)
            self._step(self._gradient)

    def _step(self, gradient: np.ndarray) -> None:
        """Apply one Adam update, overwriting `gradient`. Epsilon terms prevent underflow."""
        gradient += 1e-15
        self._mean *= 0.9
        self._mean += gradient
        gradient *= gradient
        gradient += 1e-4
        self._square *= 0.99
        self._square += gradient
        update = np.divide(
            self._mean, np.sqrt(self._square, out=gradient), out=gradient
        )
        update *= self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.parameters += update
        self.parameters.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=self.parameters)
