"""A bidirectional gated recurrent unit (GRU) network for byte-level labeling (Cho et al., 2014).

Given hidden state `h` and byte embedding `x`, each direction computes

    reset, update = sigmoid(gates @ [h, x])
    candidate     = tanh(proposal @ [x, reset * h])
    h             = h + update * (candidate - h)

and the logits are `output @ h` summed over both directions. The embeddings also act as biases.
Inputs have shape (position, window), so each time step is one matrix product batched over windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol that fills a window past the end of its text.
PAD = 256

_FLOAT = np.float32


class Weights(NamedTuple):
    """The network's parameters, or their gradients. The first axis is the direction."""

    embedding: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    output: np.ndarray

    @classmethod
    def random(
        cls, num_labels: int, hidden_dim: int, embed_dim: int, rng: np.random.Generator
    ) -> "Weights":
        """Return randomly initialized weights."""

        def init_normal(rows: int, columns: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (2, rows, columns)).astype(_FLOAT)

        concat_dim = hidden_dim + embed_dim
        return cls(
            init_normal(PAD + 1, embed_dim, 1),
            init_normal(2 * hidden_dim, concat_dim, concat_dim),
            init_normal(hidden_dim, concat_dim, concat_dim),
            init_normal(num_labels, hidden_dim, hidden_dim),
        )


class _Step(NamedTuple):
    """Activations for one time step. `inputs` stacks the previous `h`, `x` and `reset * h`."""

    inputs: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def predict_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape (position, label, window)."""
    return _softmax(
        np.stack([weights.output @ step.state for step in _forward(weights, symbols)])
    )


def compute_loss_and_gradient(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
) -> tuple[float, Weights]:
    """Compute the weighted cross-entropy loss and its gradient by backpropagation through time."""
    steps = [_Step(*map(np.copy, step)) for step in _forward(weights, symbols)]
    inputs, gates, candidates, states = map(np.stack, zip(*steps))
    hidden_dim = states.shape[2]
    prev_states = inputs[:, :, :hidden_dim]
    reset = gates[:, :, :hidden_dim]
    update = gates[:, :, hidden_dim:]

    probabilities = _softmax(weights.output @ states)
    one_hot = labels[:, None] == np.arange(probabilities.shape[1])[:, None]
    loss = -(loss_weights * np.log((probabilities * one_hot).sum(axis=1) + 1e-30)).sum()
    d_logits = _stack_bidirectional((probabilities - one_hot) * loss_weights[:, None])
    d_states = weights.output.mT @ d_logits

    d_gates = gates * (1 - gates)
    d_candidates = update * (1 - candidates**2)
    d_gates[:, :, :hidden_dim] *= prev_states
    d_gates[:, :, hidden_dim:] *= candidates - prev_states
    w_candidate_t = weights.proposal[:, :, -hidden_dim:].mT
    w_gates_t = weights.gates[:, :, :hidden_dim].mT
    d_recurrent = np.zeros_like(states[0])
    for t in reversed(range(len(symbols))):
        d_state = d_states[t] + d_recurrent
        d_candidates[t] *= d_state
        d_reset_state = w_candidate_t @ d_candidates[t]
        d_gates[t, :, :hidden_dim] *= d_reset_state
        d_gates[t, :, hidden_dim:] *= d_state
        d_recurrent = (
            d_state * (1 - update[t])
            + d_reset_state * reset[t]
            + w_gates_t @ d_gates[t]
        )

    d_embedded = weights.gates[:, :, hidden_dim:].mT @ d_gates
    d_embedded += weights.proposal[:, :, :-hidden_dim].mT @ d_candidates
    embedding_rows = (
        _stack_bidirectional(symbols) + np.array([[0], [PAD + 1]])
    ).ravel()
    d_embedding_cols = [
        np.bincount(embedding_rows, column.ravel(), 2 * (PAD + 1))
        for column in np.moveaxis(d_embedded, 2, 0)
    ]
    return float(loss), Weights(
        np.stack(d_embedding_cols, axis=1)
        .reshape(weights.embedding.shape)
        .astype(states.dtype),
        (d_gates @ inputs[:, :, :-hidden_dim].mT).sum(axis=0),
        (d_candidates @ inputs[:, :, hidden_dim:].mT).sum(axis=0),
        (d_logits @ states.mT).sum(axis=0),
    )


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) that clips gradients to a global norm of 1."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]

    def step(self, gradient: Weights, learning_rate: float) -> None:
        """Perform one optimization step."""
        self._steps += 1
        clip_divisor = max(float(sum((grad**2).sum() for grad in gradient)) ** 0.5, 1.0)
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, grad, mean, mean_sq in zip(
            self._weights, gradient, self._means, self._squares
        ):
            mean += 0.1 * (grad / clip_divisor - mean)
            mean_sq += 0.01 * ((grad / clip_divisor) ** 2 - mean_sq)
            param -= learning_rate * mean / (np.sqrt(mean_sq) + 1e-8)


def _forward(weights: Weights, symbols: np.ndarray) -> Iterator[_Step]:
    """Run the forward pass in both directions. Each step overwrites the previous step's arrays."""
    hidden_dim = weights.proposal.shape[1]
    embed_dim = weights.embedding.shape[2]
    inputs, gates, candidate, state = (
        np.zeros((2, rows, symbols.shape[1]), weights.gates.dtype)
        for rows in (2 * hidden_dim + embed_dim, 2 * hidden_dim, hidden_dim, hidden_dim)
    )
    prev_state = inputs[:, :hidden_dim]
    half_gate_weights = weights.gates / 2
    for step_symbols in _stack_bidirectional(symbols):
        prev_state[:] = state
        for direction, ids in enumerate(step_symbols):
            inputs[direction, hidden_dim:-hidden_dim] = (
                weights.embedding[direction].take(ids, axis=0).T
            )
        # Compute the sigmoid via tanh, which is faster than exp in NumPy.
        np.tanh(
            np.matmul(half_gate_weights, inputs[:, :-hidden_dim], out=gates), out=gates
        )
        gates += 1
        gates *= 0.5
        np.multiply(gates[:, :hidden_dim], prev_state, out=inputs[:, -hidden_dim:])
        np.tanh(
            np.matmul(weights.proposal, inputs[:, hidden_dim:], out=candidate),
            out=candidate,
        )
        np.subtract(candidate, prev_state, out=state)
        state *= gates[:, hidden_dim:]
        state += prev_state
        yield _Step(inputs, gates, candidate, state)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _softmax(logits_by_step: np.ndarray) -> np.ndarray:
    scores = logits_by_step[:, 0] + logits_by_step[::-1, 1]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores
