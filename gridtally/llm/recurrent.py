"""NumPy implementation of a bidirectional GRU that labels every byte in a window.

Batches are time-major: `symbols[t, n]` is byte `t` of window `n`, or `PADDING` past its end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
# Saturates the update gate at exactly zero, so padding leaves the hidden state unchanged.
_CLOSED_GATE_LOGIT = -1e4


@dataclass(frozen=True)
class ByteTagger:
    """Bidirectional GRU weights. The first axis of every array except `bias` is the direction.

    `inputs` holds each byte's contribution to the update gate, reset gate and candidate state.
    `recurrent` holds the corresponding weights for the previous hidden state.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def draw(
        cls,
        hidden_size: int,
        n_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> ByteTagger:
        """Randomly initialise a network with `hidden_size` units in each direction."""

        def normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(dtype)

        std = hidden_size**-0.5
        inputs = normal(0.1, 2, 3, PADDING + 1, hidden_size)
        inputs[:, 0] -= 1
        inputs[:, 0, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = normal(std, 2, 3, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            normal(std, 2, n_classes, hidden_size),
            normal(0, n_classes),
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities indexed by [class, t, window], with 0 at padded positions."""
        states = [
            self._run(i, symbols[order])[order] for i, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states, symbols)

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean cross-entropy loss over non-padding positions and its gradients."""
        caches: tuple[list, list] = ([], [])
        states = [
            self._run(direction, symbols[order], caches[direction])[order]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        logit_grads = self._softmax(states, symbols)
        steps, windows = np.nonzero(symbols != PADDING)
        target_indices = labels[steps, windows], steps, windows
        loss = -np.log(logit_grads[target_indices] + 1e-30).mean()
        logit_grads[target_indices] -= 1
        logit_grads /= len(steps)

        grads = {name: np.zeros_like(weights) for name, weights in vars(self).items()}
        grads["bias"] = logit_grads.sum(axis=(1, 2))
        for direction, order in enumerate(_DIRECTIONS):
            grads["outputs"][direction] = np.tensordot(
                logit_grads, states[direction], 2
            )
            state_grads = np.tensordot(logit_grads, self.outputs[direction], (0, 0))
            grads["inputs"][direction], grads["recurrent"][direction] = (
                self._back_through_time(
                    direction, symbols[order], caches[direction], state_grads[order]
                )
            )
        return float(loss), grads

    def _run(
        self, direction: int, symbols: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return one direction's hidden states. `cache` collects activations for backpropagation."""
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, with the inner division folded into the weights.
        scale = np.array([0.5, 0.5, 1], self.bias.dtype)[:, None, None]
        inputs = self.inputs[direction] * scale
        recurrent = self.recurrent[direction] * scale
        states = np.empty((*symbols.shape, recurrent.shape[-1]), self.bias.dtype)
        state = np.zeros_like(states[0])
        for step, step_symbols in enumerate(symbols):
            gates = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            update, reset, candidate = gates
            sigmoid_gates = gates[:2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append((state, gates, hidden_proj[2]))
            delta = candidate - state
            delta *= update
            state = np.add(state, delta, out=states[step])
        return states

    def _softmax(self, states: list[np.ndarray], symbols: np.ndarray) -> np.ndarray:
        logits = sum(self.outputs[i] @ states[i].transpose(0, 2, 1) for i in (0, 1))
        logits += self.bias[:, None]
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits *= (symbols != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
        return logits.transpose(1, 0, 2)

    def _back_through_time(
        self, direction: int, symbols: np.ndarray, cache: list, state_grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        recurrent_grads = np.zeros_like(self.recurrent[direction])
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1)
        gate_grads = np.empty((3, *state_grads.shape), state_grads.dtype)
        hidden_grad = np.zeros_like(state_grads[0])
        for step in reversed(range(len(symbols))):
            prev_state, (update, reset, candidate), hidden_proj = cache[step]
            hidden_grad = hidden_grad + state_grads[step]
            update_grad = hidden_grad * (candidate - prev_state) * update * (1 - update)
            candidate_grad = hidden_grad * update * (1 - candidate * candidate)
            reset_grad = candidate_grad * hidden_proj * reset * (1 - reset)
            gate_grads[:, step] = update_grad, reset_grad, candidate_grad
            proj_grads = np.array([update_grad, reset_grad, candidate_grad * reset])
            recurrent_grads += prev_state.T @ proj_grads
            hidden_grad = hidden_grad * (1 - update) + (proj_grads @ recurrent_t).sum(
                axis=0
            )
        unique_symbols, inverse = np.unique(symbols, return_inverse=True)
        one_hot = (np.arange(len(unique_symbols))[:, None] == inverse.ravel()).astype(
            hidden_grad.dtype
        )
        input_grads = np.zeros_like(self.inputs[direction])
        input_grads[:, unique_symbols] = one_hot @ gate_grads.reshape(
            3, symbols.size, -1
        )
        return input_grads, recurrent_grads
