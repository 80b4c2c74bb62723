"""A bidirectional GRU (Cho et al., 2014) that labels every position of byte windows.

Input symbols have shape (positions, windows), so each time step is a few matrix operations
vectorised across windows. With ``z`` the update gate and ``r`` the reset gate::

    z, r = sigmoid(inputs[symbol] + state @ recurrent)
    candidate = tanh(inputs[symbol] + r * (state @ recurrent))
    state = z * state + (1 - z) * candidate
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. It saturates the update gate, so the hidden state is unchanged.
PADDING = 256

_SATURATION_LIMIT = 50.0
_DIRECTIONS = (slice(None), slice(None, None, -1))
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.03
_ADAM_DECAYS = (0.9, 0.99)


class Weights(NamedTuple):
    """GRU parameters. The first axis is the direction; gates are update, reset and candidate."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


class _Step(NamedTuple):
    state: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    carried: np.ndarray


def init_weights(num_labels: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialise small random weights, biasing update gates towards keeping the previous state."""
    inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, units))
    inputs[:, 0] += 1
    inputs[:, 0, PADDING] = _SATURATION_LIMIT
    recurrent = rng.normal(0, 0.5 / units**0.5, (2, 3, units, units))
    outputs = rng.normal(0, 0.5 / units**0.5, (2, num_labels, units))
    params = (inputs, recurrent, outputs, np.zeros((num_labels, 1)))
    return Weights(*(param.astype(np.float32) for param in params))


def position_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (labels, positions, windows), with 0 at padded positions."""
    logits = np.zeros((len(weights.bias), *symbols.shape), weights.bias.dtype)
    for direction, order in enumerate(_DIRECTIONS):
        logits_view = logits[:, order]
        for position, step in enumerate(_unroll(weights, direction, symbols[order])):
            logits_view[:, position] += weights.outputs[direction] @ step.state.T
    return _softmax(logits + weights.bias[:, :, None]) * (symbols != PADDING)


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute mean per-position cross-entropy and its gradients by backpropagation through time.

    Each window's label is the target for all of its positions.
    """
    caches = [
        list(_unroll(weights, n, symbols[order])) for n, order in enumerate(_DIRECTIONS)
    ]
    states = np.stack(
        [
            np.stack([step.state for step in cache])[order]
            for cache, order in zip(caches, _DIRECTIONS)
        ]
    )
    logits = np.einsum("dlu,dpwu->lpw", weights.outputs, states, optimize=True)
    probabilities = _softmax(logits + weights.bias[:, :, None])
    one_hot = np.arange(len(weights.bias))[:, None, None] == labels
    loss_weights = ((symbols != PADDING) / np.count_nonzero(symbols != PADDING)).astype(
        logits.dtype
    )
    loss = -(np.log(probabilities + 1e-30) * one_hot * loss_weights).sum()

    d_logits = (probabilities - one_hot) * loss_weights
    d_states = np.einsum("dlu,lpw->dpwu", weights.outputs, d_logits, optimize=True)
    d_inputs, d_recurrent = zip(
        *(
            _backprop_through_time(
                weights.recurrent[n], symbols[order], caches[n], d_states[n, order]
            )
            for n, order in enumerate(_DIRECTIONS)
        )
    )
    d_outputs = np.einsum("lpw,dpwu->dlu", d_logits, states, optimize=True)
    d_bias = d_logits.sum(axis=(1, 2))[:, None]
    return float(loss), Weights(
        np.stack(d_inputs), np.stack(d_recurrent), d_outputs, d_bias
    )


def train(
    symbols: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> Weights:
    """Fit weights with Adam, using class-balanced sampling for each mini-batch."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    sample_probs = 1 / label_counts[labels] / len(label_counts)
    weights = init_weights(len(label_counts), units, rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), _BATCH_WINDOWS, p=sample_probs)
        _, gradients = loss_and_gradients(weights, symbols[:, batch], labels[batch])
        lr_decay = min(1, 2 * (1 - step / (steps + 1)))
        step_size = (
            _LEARNING_RATE * lr_decay * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return weights


def _unroll(weights: Weights, direction: int, symbols: np.ndarray) -> Iterator[_Step]:
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    state = np.zeros((symbols.shape[1], inputs.shape[-1]), inputs.dtype)
    for step_symbols in symbols:
        input_proj = inputs.take(step_symbols, axis=1)
        hidden_proj = state @ recurrent
        # Update in place, because this loop runs for every byte of the corpus.
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = state - candidate
        state *= gates[0]
        state += candidate
        yield _Step(state, gates, candidate, hidden_proj[2])


def _backprop_through_time(
    recurrent: np.ndarray, symbols: np.ndarray, cache: list[_Step], d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients of ``inputs`` and ``recurrent`` for one direction."""
    prev_states = np.stack(
        [np.zeros_like(cache[0].state), *(step.state for step in cache[:-1])]
    )
    d_input_proj, d_hidden_proj = np.empty(
        (2, 3, *prev_states.shape), prev_states.dtype
    )
    recurrent_t = recurrent.transpose(0, 2, 1).copy()
    d_state = 0
    for position in reversed(range(len(cache))):
        _, (update, reset), candidate, hidden_proj = cache[position]
        d_state = d_state + d_states[position]
        d_candidate_out = d_state * (1 - update)
        d_update = d_candidate_out * update * (prev_states[position] - candidate)
        d_candidate = d_candidate_out * (1 - candidate**2)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_input_proj[:, position] = d_update, d_reset, d_candidate
        d_hidden_proj[:, position] = d_update, d_reset, d_candidate * reset
        d_state = d_state * update + (d_hidden_proj[:, position] @ recurrent_t).sum(
            axis=0
        )
    units = prev_states.shape[-1]
    unique_symbols = np.unique(symbols)
    one_hot = (unique_symbols[:, None] == symbols.ravel()).astype(prev_states.dtype)
    d_inputs = np.zeros((3, PADDING + 1, units), prev_states.dtype)
    d_inputs[:, unique_symbols] = one_hot @ d_input_proj.reshape(3, -1, units)
    return d_inputs, prev_states.reshape(-1, units).T @ d_hidden_proj.reshape(
        3, -1, units
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
