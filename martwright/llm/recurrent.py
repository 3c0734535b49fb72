"""A bidirectional GRU for byte-level sequence labelling, and its training loop.

Gates and candidate states use the softsign activation, which is much cheaper to compute than tanh.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pads the shorter segments in a batch. It leaves the hidden state unchanged.
PADDING_SYMBOL = 256
_VOCAB_SIZE = 257
_KEEP, _RESET, _CANDIDATE = range(3)
_SATURATED = 2.0**60


class Network(NamedTuple):
    """The GRU weights. Input segments are symbol arrays with shape (positions, segments)."""

    inputs: np.ndarray  # shape: (gates, directions * symbols, units)
    recurrent: np.ndarray  # shape: (gates, directions, input units, output units)
    outputs: np.ndarray  # shape: (directions, labels, units)
    bias: np.ndarray  # shape: (labels,)

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, hidden_size))
        # Vary the update gate bias: short-memory units model syllables, long-memory units accumulate evidence.
        inputs[_KEEP] += np.linspace(-1, 3, hidden_size)
        inputs[_KEEP, PADDING_SYMBOL::_VOCAB_SIZE] = _SATURATED
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    def pass_over(self, symbols: np.ndarray) -> None:
        """Saturate the update gate for these symbols so that they leave the hidden state unchanged."""
        self.inputs[_KEEP, np.concatenate([symbols, symbols + _VOCAB_SIZE])] = (
            _SATURATED
        )

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (labels, positions, segments). Padded positions are zero."""
        return self._labelled(self._states(_stack_bidirectional(segments))[1:]) * (
            segments != PADDING_SYMBOL
        )

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> Network:
        """Compute gradients of the mean cross-entropy over all bytes using backpropagation through time.

        `labels` holds either one label per segment or one per position in each segment.
        """
        symbols = _stack_bidirectional(segments)
        gate_cache = []
        states = self._states(symbols, gate_cache)
        grad_logits = self._labelled(states[1:])
        grad_logits -= np.arange(len(grad_logits))[:, None, None] == labels
        grad_logits *= segments != PADDING_SYMBOL
        grad_logits /= np.count_nonzero(segments != PADDING_SYMBOL)
        grad_logits_by_step = np.stack([grad_logits, grad_logits[:, ::-1]]).transpose(
            2, 0, 3, 1
        )
        grad_from_outputs = grad_logits_by_step @ self.outputs

        grad_input_proj = np.empty(
            (len(gate_cache), 3, *states.shape[1:]), states.dtype
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        recurrent_transposed = self.recurrent.swapaxes(-1, -2).copy()
        grad_from_next = 0
        for step, (update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(gate_cache))
        ):
            grad_state = grad_from_next + grad_from_outputs[step]
            grad_gates = grad_input_proj[step]
            grad_candidate = grad_state * (1 - update)
            grad_gates[_CANDIDATE] = grad_candidate * np.square(1 - np.abs(candidate))
            grad_gates[_KEEP] = (
                grad_state * (states[step] - candidate) * _gate_derivative(update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * _gate_derivative(reset)
            )
            grad_hidden_proj[step] = grad_gates
            grad_hidden_proj[step, _CANDIDATE] *= reset
            grad_from_next = grad_state * update + (
                grad_hidden_proj[step] @ recurrent_transposed
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_idx = (symbols[..., None] * hidden_size + np.arange(hidden_size)).ravel()
        grad_input_weights = [
            np.bincount(
                flat_idx, grad_input_proj[:, gate].ravel(), self.inputs[gate].size
            )
            for gate in range(3)
        ]
        return Network(
            np.reshape(grad_input_weights, self.inputs.shape),
            (states[:-1, None].swapaxes(-1, -2) @ grad_hidden_proj).sum(axis=0),
            (grad_logits_by_step.swapaxes(-1, -2) @ states[1:]).sum(axis=0),
            grad_logits.sum(axis=(1, 2)),
        )

    def _states(
        self, symbols: np.ndarray, gate_cache: list | None = None
    ) -> np.ndarray:
        """Return hidden states with shape (steps + 1, directions, segments, units), including the initial zero state.

        If `gate_cache` is given, each step's activations are appended to it for backpropagation.
        """
        states = np.zeros(
            (len(symbols) + 1, *symbols.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        for step, step_symbols in enumerate(symbols):
            gates = self.inputs.take(step_symbols, axis=1)
            hidden_proj = states[step] @ self.recurrent
            update, reset, candidate = gates
            gates[:_CANDIDATE] += hidden_proj[:_CANDIDATE]
            _gate_activation(gates[:_CANDIDATE])
            candidate += reset * hidden_proj[_CANDIDATE]
            _softsign(candidate, 1)
            state = np.subtract(states[step], candidate, out=states[step + 1])
            state *= update
            state += candidate
            if gate_cache is not None:
                gate_cache.append((update, reset, candidate, hidden_proj[_CANDIDATE]))
        return states

    def _labelled(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states.swapaxes(-1, -2)
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores.swapaxes(0, 1)


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Take one Adam step for each batch of segments and labels, at the matching learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        gradients = network.gradients(*batch)
        clip_divisor = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(gradient / clip_divisor) - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )


def _stack_bidirectional(segments: np.ndarray) -> np.ndarray:
    return np.stack([segments, segments[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _softsign(values: np.ndarray, scale: float) -> None:
    """Apply softsign in place, mapping values to between -1 and 1. An input equal to `scale` maps to 0.5."""
    divisors = np.abs(values)
    divisors += scale
    values /= divisors


def _gate_activation(values: np.ndarray) -> None:
    """Apply a rescaled softsign in place, mapping values to gate activations between 0 and 1."""
    _softsign(values, 2)
    values *= 0.5
    values += 0.5


def _gate_derivative(gates: np.ndarray) -> np.ndarray:
    """Compute the derivative of `_gate_activation` from its output, `gates`."""
    return np.square(np.minimum(gates, 1 - gates))
