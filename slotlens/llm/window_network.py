"""A small feed-forward network that predicts a masked symbol from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. `reach` context symbols on each side are embedded and fed into one hidden layer.

    The output is a two-level softmax that predicts a class and then a member of it. This gives a normalized
    distribution over `classes * members` symbols while computing only `classes + members` logits.
    """

    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    classes: int = 16
    members: int = 32

    @property
    def symbols(self) -> int:
        """The number of symbols, which is also the id of the padding symbol at text boundaries."""
        return self.classes * self.members

    @property
    def window(self) -> np.ndarray:
        """The offsets of the context symbols relative to the masked position."""
        return np.delete(np.arange(-self.reach, self.reach + 1), self.reach)

    def layers(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        """Split the flat weights into views: embeddings, hidden weights, hidden bias, class layer and member layer.

        The hidden state ends in a constant 1, so the last weight of each output unit is its bias.
        """
        ends = np.cumsum([math.prod(shape) for shape in self._layer_shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(
                np.split(flat_weights, ends[:-1]), self._layer_shapes
            )
        ]

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the smoothed unigram distribution of `counts` for any context."""
        flat_weights = np.zeros(
            sum(math.prod(shape) for shape in self._layer_shapes), np.float32
        )
        embeddings, hidden_weights, _, class_weights, member_weights = self.layers(
            flat_weights
        )
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        smoothed = counts.reshape(self.classes, self.members) + 0.5
        class_weights[..., -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        member_weights[..., -1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        return flat_weights

    @property
    def _layer_shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols + 1, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden + 1),
            (self.classes, self.members, self.hidden + 1),
        ]


class WindowNetwork:
    """A task-local copy of the network, with its Adam optimizer state.

    Scoring and training take a `stream` of symbols and the `positions` to predict, each masked independently.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights.copy()
        self._gradient, self._momentum, self._energy = np.zeros(
            (3, len(weights)), np.float32
        )
        self._layers, self._slopes = shape.layers(self.weights), shape.layers(
            self._gradient
        )
        self._window = shape.window
        self._steps = 0

    def log_probabilities(
        self, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        order, class_slices, targets = self._by_class(stream[positions])
        _, _, state, outputs = self._forward(stream, positions[order], class_slices)
        log_probs = self._log_within_symbol(stream[positions[order]], state)
        for logits, target in zip(outputs, targets):
            logits -= logits.max(axis=0)
            log_probs = (
                log_probs
                + logits.take(_cells(target))
                - np.log(np.exp(logits, out=logits).sum(axis=0))
            )
        result = np.empty(len(positions))
        result[order] = log_probs
        return result

    def learn(
        self, stream: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Take one Adam step on the mean cross-entropy loss."""
        gradient = self.gradient(stream, positions)
        self._steps += 1
        self._momentum += 0.1 * (gradient - self._momentum)
        self._energy += 0.01 * (gradient * gradient - self._energy)
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self.weights -= (
            learning_rate
            * bias_correction
            * self._momentum
            / (np.sqrt(self._energy) + 1e-6)
        )

    def gradient(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order, class_slices, targets = self._by_class(stream[positions])
        context, inputs, state, outputs = self._forward(
            stream, positions[order], class_slices
        )
        d_class_logits, d_member_logits = map(_cross_entropy_gradient, outputs, targets)

        _, hidden_weights, _, class_weights, member_weights = self._layers
        _, d_hidden_weights, d_hidden_bias, d_class_weights, d_member_weights = (
            self._slopes
        )
        self._gradient[:] = 0
        d_class_weights[:], d_state = d_class_logits @ state.T, np.empty_like(
            state[:-1]
        )
        for class_id, cols in class_slices:
            d_member_weights[class_id] = d_member_logits[:, cols] @ state[:, cols].T
            np.matmul(
                member_weights[class_id, :, :-1].T,
                d_member_logits[:, cols],
                out=d_state[:, cols],
            )
        d_state += class_weights[:, :-1].T @ d_class_logits
        d_state += self._back_within_symbol(stream[positions[order]], state)
        d_state *= state[:-1] > 0
        d_hidden_weights[:], d_hidden_bias[:, 0] = d_state @ inputs, d_state.sum(axis=1)
        weights_by_dim = hidden_weights.T.reshape(
            len(self._window), self.shape.embedding, -1
        ).swapaxes(0, 1)
        d_inputs = weights_by_dim.reshape(-1, self.shape.hidden) @ d_state
        self._back_to_embeddings(
            context.T.ravel(), d_inputs.reshape(self.shape.embedding, -1)
        )
        return self._gradient / len(positions)

    def read(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of embedded inputs and a column of hidden state for each row of `context`."""
        _, hidden_weights, hidden_bias, *_ = self._layers
        inputs = self._embed(np.ascontiguousarray(context, np.intp)).reshape(
            len(context), -1
        )
        state = np.ones((self.shape.hidden + 1, len(context)), inputs.dtype)
        np.matmul(hidden_weights, inputs.T, out=state[:-1])
        state[:-1] += hidden_bias
        state *= state > 0
        return inputs, state

    def _embed(self, context: np.ndarray) -> np.ndarray:
        return self._layers[0].take(context, axis=0)

    def _back_to_embeddings(self, context: np.ndarray, d_inputs: np.ndarray) -> None:
        for d_embedding, d_input in zip(self._slopes[0].T, d_inputs):
            d_embedding[:] = np.bincount(context, d_input, len(d_embedding))

    def _log_within_symbol(
        self, target_ids: np.ndarray, state: np.ndarray
    ) -> np.ndarray | float:
        """Return each target's log probability given its symbol. Override when several targets share a symbol."""
        return 0.0

    def _back_within_symbol(
        self, target_ids: np.ndarray, state: np.ndarray
    ) -> np.ndarray | float:
        """Return the gradient of the negative within-symbol log probability with respect to `state`."""
        return 0.0

    def _by_class(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, slice]], tuple[np.ndarray, ...]]:
        """Group examples by class. Return the sort order, each class's slice of it, and the (class, member) targets."""
        order = np.argsort(
            symbols.astype(np.min_scalar_type(self.shape.symbols)), kind="stable"
        )
        targets = np.divmod(symbols[order], self.shape.members)
        bounds = np.searchsorted(targets[0], np.arange(self.shape.classes + 1)).tolist()
        return (
            order,
            [
                (class_id, slice(*span))
                for class_id, span in enumerate(pairwise(bounds))
                if span[0] < span[1]
            ],
            targets,
        )

    def _forward(
        self,
        stream: np.ndarray,
        positions: np.ndarray,
        class_slices: list[tuple[int, slice]],
    ) -> tuple:
        """Run the forward pass. Activations have one column per example, so softmax sums add whole rows at a time."""
        *_, class_weights, member_weights = self._layers
        context = stream.take(positions + self._window[:, None]).astype(np.intp).T
        inputs, state = self.read(context)
        member_logits = np.empty((self.shape.members, len(positions)), state.dtype)
        for class_id, cols in class_slices:
            np.matmul(
                member_weights[class_id], state[:, cols], out=member_logits[:, cols]
            )
        return context, inputs, state, (class_weights @ state, member_logits)


def _cells(targets: np.ndarray) -> np.ndarray:
    """Return the index of each example's target in the flattened logits."""
    return targets.astype(np.intp) * len(targets) + np.arange(len(targets))


def _cross_entropy_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Overwrite `logits` in place with the gradient of the cross-entropy loss with respect to them."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    logits.reshape(-1)[_cells(targets)] -= 1
    return logits
