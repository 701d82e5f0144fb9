"""A bidirectional LSTM that predicts the log-odds of a binary label for each row of a sequence.

Sequences are concatenated, and `lengths` gives the number of rows in each. They are processed as
one batch, one row per timestep, without padding. The input gate is one minus the forget gate
(Greff et al., 2017), which keeps the cell state bounded on sequences far longer than those seen
in training.
"""

from typing import NamedTuple

import numpy as np

from tremorgrid.llm.fitting import Weights, sigmoid

_DIRECTIONS = {"forward": 1, "backward": -1}


class _ForwardCache(NamedTuple):
    """One direction's activations for every row, and the row indices of each timestep."""

    steps: list[np.ndarray]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    weights = {"bias": np.zeros(1, np.float32)}
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = sample_normal(input_size, 3 * hidden_size)
        weights[f"{direction}_state"] = sample_normal(hidden_size, 3 * hidden_size)
        weights[f"{direction}_bias"] = np.zeros(3 * hidden_size, np.float32)
        weights[f"{direction}_output"] = sample_normal(hidden_size)
    return weights


def predict_log_odds(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return _output_layer(
        weights,
        {
            direction: _forward_pass(weights, direction, inputs, lengths)
            for direction in _DIRECTIONS
        },
    )


def loss_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    caches = {
        direction: _forward_pass(weights, direction, inputs, lengths)
        for direction in _DIRECTIONS
    }
    logit_grads = (sigmoid(_output_layer(weights, caches)) - labels) / len(labels)
    gradients = {"bias": logit_grads.sum(keepdims=True)}
    for direction, cache in caches.items():
        gate_grads, prev_states = _backward_pass(weights, direction, cache, logit_grads)
        gradients[f"{direction}_input"] = inputs.T @ gate_grads
        gradients[f"{direction}_state"] = prev_states.T @ gate_grads
        gradients[f"{direction}_bias"] = gate_grads.sum(axis=0)
        gradients[f"{direction}_output"] = logit_grads @ cache.states
    return gradients


def _output_layer(weights: Weights, caches: dict[str, _ForwardCache]) -> np.ndarray:
    return weights["bias"] + sum(
        cache.states @ weights[f"{direction}_output"]
        for direction, cache in caches.items()
    )


def _timestep_indices(lengths: np.ndarray, stride: int) -> list[np.ndarray]:
    """Return each timestep's row indices, longest sequence first so active ones form a prefix."""
    order = np.argsort(-lengths)
    ends = np.cumsum(lengths)
    first_rows = (ends - lengths if stride > 0 else ends - 1)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        first_rows[:batch_size] + stride * step
        for step, batch_size in enumerate(batch_sizes)
    ]


def _forward_pass(
    weights: Weights, direction: str, inputs: np.ndarray, lengths: np.ndarray
) -> _ForwardCache:
    recurrent_weights = weights[f"{direction}_state"]
    steps = _timestep_indices(lengths, _DIRECTIONS[direction])
    hidden_size = len(recurrent_weights)
    gates = inputs @ weights[f"{direction}_input"] + weights[f"{direction}_bias"]
    cells, states = np.zeros((2, len(inputs), hidden_size), gates.dtype)
    cell = state = np.zeros((len(lengths), hidden_size), gates.dtype)
    for rows in steps:
        gates[rows] = activations = sigmoid(
            gates[rows] + state[: len(rows)] @ recurrent_weights
        )
        forget_gate, output_gate, candidate = activations.reshape(
            len(rows), 3, hidden_size
        ).swapaxes(0, 1)
        cells[rows] = cell = forget_gate * cell[: len(rows)] + (1 - forget_gate) * (
            2 * candidate - 1
        )
        states[rows] = state = output_gate * np.tanh(cell)
    return _ForwardCache(steps, gates, cells, states)


def _backward_pass(
    weights: Weights, direction: str, cache: _ForwardCache, logit_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's gate pre-activation gradients and its previous hidden state."""
    prev_cells, prev_states = np.roll(
        [cache.cells, cache.states], _DIRECTIONS[direction], axis=1
    )
    prev_cells[cache.steps[0]] = prev_states[cache.steps[0]] = 0
    forget_gate, output_gate, candidate = np.split(cache.gates, 3, axis=1)
    tanh_cells = np.tanh(cache.cells)
    dstate_dcell = output_gate * (1 - np.square(tanh_cells))
    gate_partials = np.hstack(
        [prev_cells - (2 * candidate - 1), tanh_cells, 2 * (1 - forget_gate)]
    )
    gate_grads = gate_partials * cache.gates * (1 - cache.gates)
    state_grads = np.outer(logit_grads, weights[f"{direction}_output"])
    next_state_grad = next_cell_grad = state_grads[:0]
    for rows in reversed(cache.steps):
        state_grad = state_grads[rows]
        state_grad[: len(next_state_grad)] += next_state_grad
        cell_grad = state_grad * dstate_dcell[rows]
        cell_grad[: len(next_cell_grad)] += next_cell_grad
        gate_grads[rows] = gate_grad = gate_grads[rows] * np.concatenate(
            [cell_grad, state_grad, cell_grad], axis=1
        )
        next_state_grad = gate_grad @ weights[f"{direction}_state"].T
        next_cell_grad = cell_grad * forget_gate[rows]
    return gate_grads, prev_states
