"""One LSTM layer (Hochreiter and Schmidhuber, 1997) with ReLU activation and a linear output, trained by Adam."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MOMENTUM_DECAY = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-7
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class LstmSettings:
    """Network and training hyperparameters."""

    units: int = 50
    epochs: int = 50
    batch_rows: int = 16
    learning_rate: float = 0.001
    seed: int = 42


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype | type) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so the widest SIMD loads and stores do not span two lines."""
    n_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )


class _BatchWorkspace:
    """Preallocated buffers for one batch shape. Per-step views are created once and reused across batches."""

    def __init__(self, rows: int, steps: int, units: int, dtype: np.dtype):
        self.reads = _aligned_zeros((steps + 1, rows, units + 2), dtype)
        self.reads[:, :, units + 1] = 1
        self.gates = _aligned_zeros((steps, 4, rows, units), dtype)
        # Derivatives are computed for all steps at once, so they use a gate-major layout.
        self.by_gate, self.d_gates = _aligned_zeros((2, 4, steps, rows, units), dtype)
        self.cells = _aligned_zeros((steps + 1, rows, units), dtype)
        self.shares, self.d_state = np.split(
            _aligned_zeros((6, rows, units), dtype), [4]
        )
        states = zip(
            self.reads,
            self.gates,
            self.cells,
            self.cells[1:],
            self.reads[1:, :, :units],
        )
        self.forward = [
            (inputs, gates, gates[:3], *gates, *state)
            for inputs, gates, *state in states
        ]
        by_step = zip(self.gates, self.d_gates.swapaxes(0, 1))
        self.backward = [
            (gates[1], gates[2], d_gates, *d_gates) for gates, d_gates in by_step
        ]


class LstmNetwork:
    """Maps a (rows, steps) matrix of sequences to one value per row."""

    def __init__(self, settings: LstmSettings, dtype: type = np.float32):
        self.settings, self._tapes = settings, {}
        self.random = np.random.default_rng(settings.seed)
        units = settings.units
        self.weights = _aligned_zeros((4 * (units + 2) * units + units + 1,), dtype)
        # Gate order is input, forget, output, candidate; each has hidden-state weights, input weights and a bias.
        self.gates = self.weights[: -units - 1].reshape(4, units + 2, units)
        self.head = self.weights[-units - 1 :]
        # Pad the copies of the gate weights used at every step so that each row is cache-line aligned.
        padded_units = units + -units % (_CACHE_LINE_BYTES // self.weights.itemsize)
        self._halved = _aligned_zeros((4, units + 2, padded_units), dtype)[..., :units]
        self._backward = _aligned_zeros((4, units, padded_units), dtype)[..., :units]
        orthogonal = np.linalg.qr(self.random.standard_normal((4 * units, units)))[0]
        self.gates[:, :units] = orthogonal.reshape(4, units, units).transpose(0, 2, 1)
        self.gates[:, units] = self.random.uniform(-1, 1, (4, units)) * np.sqrt(
            6 / (1 + 4 * units)
        )
        self.gates[1, units + 1] = 1
        self.head[:units] = self.random.uniform(-1, 1, units) * np.sqrt(6 / (1 + units))

    def predict(self, sequences: np.ndarray) -> np.ndarray:
        """Return the prediction for each sequence."""
        return self._forward(sequences)[0]

    def loss(self, sequences: np.ndarray, targets: np.ndarray) -> float:
        """Return the mean squared error of the predictions."""
        return float(np.square(self.predict(sequences) - targets).mean())

    def train(self, sequences: np.ndarray, targets: np.ndarray) -> Iterator[float]:
        """Train on shuffled mini-batches, yielding each epoch's mean squared training error."""
        momentum, variance, delta, denom = (
            _aligned_zeros(self.weights.shape, self.weights.dtype) for _ in range(4)
        )
        n_updates = 0
        for _ in range(self.settings.epochs):
            order = self.random.permutation(len(targets))
            squared_error = 0.0
            for start in range(0, len(order), self.settings.batch_rows):
                batch = order[start : start + self.settings.batch_rows]
                loss, gradient = self.loss_and_gradient(
                    sequences[batch], targets[batch]
                )
                squared_error += loss * len(batch)
                n_updates += 1
                momentum += np.multiply(
                    np.subtract(gradient, momentum, delta), 1 - _MOMENTUM_DECAY, delta
                )
                np.subtract(np.square(gradient, delta), variance, delta)
                variance += np.multiply(delta, 1 - _VARIANCE_DECAY, delta)
                bias_correction = (1 - _VARIANCE_DECAY**n_updates) ** 0.5 / (
                    1 - _MOMENTUM_DECAY**n_updates
                )
                step_size = self.settings.learning_rate * bias_correction
                np.add(np.sqrt(variance, denom), _EPSILON, denom)
                self.weights -= np.divide(
                    np.multiply(momentum, step_size, delta), denom, delta
                )
            # The momentum of inactive units decays into subnormal floats, which are very slow on CPUs.
            momentum[np.abs(momentum) < 1e-25] = 0
            yield squared_error / len(targets)

    def _forward(self, sequences: np.ndarray) -> tuple[np.ndarray, _BatchWorkspace]:
        units = self.settings.units
        half = np.array(0.5, self.weights.dtype)
        if sequences.shape not in self._tapes:
            self._tapes[sequences.shape] = _BatchWorkspace(
                *sequences.shape, units, self.weights.dtype
            )
        workspace = self._tapes[sequences.shape]
        workspace.reads[:-1, :, units], zeros, product = (
            sequences.T,
            workspace.cells[0],
            workspace.shares[0],
        )
        # sigmoid(x) = (1 + tanh(x / 2)) / 2; halving the weights once avoids halving x at every step.
        scaled_weights = self._halved
        scaled_weights[:3], scaled_weights[3] = self.gates[:3] * half, self.gates[3]
        for (
            inputs,
            gates,
            sigmoids,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            prev_cell,
            cell,
            hidden,
        ) in workspace.forward:
            np.matmul(inputs, scaled_weights, gates)
            np.tanh(sigmoids, sigmoids)
            sigmoids *= half
            sigmoids += half
            np.maximum(candidate, zeros, out=candidate)
            # Cell states are sums of non-negative terms, so their ReLU is the identity.
            np.multiply(forget_gate, prev_cell, cell)
            cell += np.multiply(in_gate, candidate, product)
            hidden[:] = np.multiply(out_gate, cell, product)
        return (
            workspace.reads[-1, :, :units] @ self.head[:units] + self.head[units],
            workspace,
        )

    def loss_and_gradient(
        self, sequences: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the MSE and its gradient with respect to ``weights`` by backpropagation through time."""
        units = self.settings.units
        outputs, workspace = self._forward(sequences)
        inputs = workspace.reads
        gates = workspace.by_gate
        cells = workspace.cells
        gates[:] = workspace.gates.swapaxes(0, 1)
        errors = (outputs - targets).astype(self.weights.dtype)
        d_output = 2 * errors / len(errors)

        d_gates = np.subtract(1, gates, workspace.d_gates)
        d_gates *= gates
        d_gates[0] *= gates[3]
        d_gates[1] *= cells[:-1]
        d_gates[2] *= cells[1:]
        np.multiply(gates[0], gates[3] > 0, d_gates[3])
        recurrent_weights, (d_hidden, d_cell) = self._backward, workspace.d_state
        recurrent_weights[:], d_cell[:] = self.gates[:, :units].transpose(0, 2, 1), 0
        np.multiply(d_output[:, None], self.head[:units], d_hidden)
        in_term, forget_term, out_term, candidate_term = workspace.shares
        for step in reversed(range(len(workspace.backward))):
            (
                forget_gate,
                out_gate,
                d_step_gates,
                d_in_gate,
                d_forget_gate,
                d_out_gate,
                d_candidate,
            ) = workspace.backward[step]
            d_cell += np.multiply(d_hidden, out_gate, in_term)
            d_in_gate *= d_cell
            d_forget_gate *= d_cell
            d_out_gate *= d_hidden
            d_candidate *= d_cell
            if step:
                np.matmul(d_step_gates, recurrent_weights, workspace.shares)
                np.add(in_term, forget_term, d_hidden)
                d_hidden += out_term
                d_hidden += candidate_term
                d_cell *= forget_gate

        d_weights = inputs[:-1].reshape(-1, units + 2).T @ d_gates.reshape(4, -1, units)
        gradient = np.concatenate(
            [
                d_weights.ravel(),
                d_output @ inputs[-1, :, :units],
                d_output.sum(keepdims=True),
            ]
        )
        return float(errors @ errors) / len(errors), gradient
