"""A bidirectional GRU with attention pooling and backpropagation, in NumPy.

Windows are passed as an array of shape (steps, windows) holding row indices into an embedding
table, or -1 for trailing padding. The input projections are therefore computed only once per
distinct word. Gates are stacked in the order update, reset, candidate.
"""

from __future__ import annotations

import numpy as np

PADDING = -1

type Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize each direction's gate `input`, `state`, `bias` and `readout` (attention, logit)."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3, input_size, hidden_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3, 1, hidden_size)),
        "readout": rng.normal(0, 0.1, (2, hidden_size, 2)),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """One forward pass. `logits` holds one value per window; set `learning` to allow backprop."""

    def __init__(
        self,
        weights: Weights,
        vectors: np.ndarray,
        windows: np.ndarray,
        learning: bool = False,
    ) -> None:
        self._weights = weights
        self._vectors = vectors
        self._windows = windows
        self._tapes: list[list] | None = [[], []] if learning else None
        outputs = self._run(0) + self._run(1)
        attention = np.where(windows == PADDING, -np.inf, outputs[..., 0])
        attention = np.exp(attention - attention.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._votes = outputs[..., 1]
        # The readout is linear, so pooling its outputs equals applying it to the pooled states.
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the weights and input vectors, given the logit gradients."""
        gradients = {
            name: np.zeros_like(values) for name, values in self._weights.items()
        }
        gradients["offset"] += d_logits.sum()
        d_step_logits = self._attention * d_logits
        d_outputs = np.stack(
            [d_step_logits * (self._votes - self._pooled), d_step_logits], axis=-1
        )
        d_inputs = self._unwind(0, d_outputs, gradients) + self._unwind(
            1, d_outputs, gradients
        )
        d_vectors = np.zeros_like(self._vectors)
        token_mask = self._windows != PADDING
        np.add.at(d_vectors, self._windows[token_mask], d_inputs[token_mask])
        return gradients, d_vectors

    def _run(self, direction: int) -> np.ndarray:
        w_input, w_state, bias, readout = (
            self._weights[name][direction]
            for name in ("input", "state", "bias", "readout")
        )
        # The last row is for padding: it zeroes the update gate, leaving the state unchanged.
        projected = np.concatenate(
            [self._vectors @ w_input + bias, np.full_like(bias, -1e4)], 1
        )
        n_steps, n_windows = self._windows.shape
        state = np.zeros((n_windows, w_state.shape[1]), projected.dtype)
        outputs = np.empty((n_steps, n_windows, 2), projected.dtype)
        for step in reversed(range(n_steps)) if direction else range(n_steps):
            gates = projected.take(self._windows[step], axis=1)
            state_proj = state @ w_state
            gates[:2] += state_proj[:2]
            update, reset = sigmoid(gates[:2])
            candidate = np.tanh(gates[2] + reset * state_proj[2])
            if self._tapes:
                self._tapes[direction].append(
                    (step, state, update, reset, candidate, state_proj[2])
                )
            state = state + update * (candidate - state)
            np.matmul(state, readout, out=outputs[step])
        return outputs

    def _unwind(
        self, direction: int, d_outputs: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        """Backpropagate through time and return the gradient of each step's input."""
        w_input, w_state, readout = (
            self._weights[name][direction] for name in ("input", "state", "readout")
        )
        inputs = self._vectors[self._windows]
        d_inputs, d_state = np.empty_like(inputs), 0.0
        for step, prev_state, update, reset, candidate, state_proj in reversed(
            self._tapes[direction]
        ):
            delta = candidate - prev_state
            gradients["readout"][direction] += (
                prev_state + update * delta
            ).T @ d_outputs[step]
            d_state = d_state + d_outputs[step] @ readout.T
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * delta * update * (1 - update)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_gates = np.stack([d_update, d_reset, d_candidate])
            gradients["input"][direction] += inputs[step].T @ d_gates
            gradients["bias"][direction] += d_gates.sum(axis=1, keepdims=True)
            d_inputs[step] = (d_gates @ w_input.mT).sum(axis=0)
            d_gates[2] *= reset
            gradients["state"][direction] += prev_state.T @ d_gates
            d_state = d_state * (1 - update) + (d_gates @ w_state.mT).sum(axis=0)
        return d_inputs


class AdamOptimizer:
    """Adam (Kingma and Ba, 2015). Updates an array in place, optionally only selected rows."""

    def __init__(self, values: np.ndarray, epsilon: float = 1e-8) -> None:
        self._values = values
        self._floor = epsilon
        self._steps = 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(
        self,
        gradient: np.ndarray,
        learning_rate: float,
        rows: np.ndarray | slice = slice(None),
    ) -> None:
        self._steps += 1
        self._mean[rows] = first_moment = 0.9 * self._mean[rows] + 0.1 * gradient
        self._square[rows] = second_moment = (
            0.99 * self._square[rows] + 0.01 * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + self._floor
        self._values[rows] -= (
            learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result
