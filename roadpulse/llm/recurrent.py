"""A bidirectional LSTM for sequence labelling, implemented in NumPy and trained by backpropagation through time.

Variable-length sequences are concatenated into one byte matrix, with one row per timestep and features from 0 to 255.
They are processed as a batch, longest first, so no padding or truncation is needed. Both directions are computed in
one batched matrix multiplication.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from roadpulse.llm.learning import Adam, Weights, init_weights, sigmoid
from roadpulse.llm.words import lengths_to_offsets

_EMBEDDING_UNITS = 48
_STATE_UNITS = 24
_MAX_BATCH_ROWS = 4096
_BATCH_SEQUENCES = 24


@dataclass(frozen=True)
class BiLstm:
    """A ReLU embedding layer, forward and backward LSTMs, and a sigmoid output layer over all three."""

    weights: Weights

    @classmethod
    def untrained(cls, n_features: int, rng: np.random.Generator) -> "BiLstm":
        """Initialise random weights with a forget gate bias of 1. Gate order is input, forget, output, candidate."""
        gate_bias = np.zeros((2, 1, 4 * _STATE_UNITS), np.float32)
        gate_bias[..., _STATE_UNITS : 2 * _STATE_UNITS] = 1
        weights = {
            "embedding": init_weights(rng, n_features, _EMBEDDING_UNITS),
            "embedding_bias": np.zeros(_EMBEDDING_UNITS, np.float32),
            "gates": init_weights(
                rng, 2, _EMBEDDING_UNITS + _STATE_UNITS, 4 * _STATE_UNITS
            ),
            "gate_bias": gate_bias,
            "output": init_weights(rng, _EMBEDDING_UNITS + 2 * _STATE_UNITS, 1),
            "output_bias": np.zeros(1, np.float32),
        }
        return cls(weights)

    @classmethod
    def fit(
        cls,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        n_steps: int,
        seed: int,
    ) -> "BiLstm":
        """Train a model by minimising cross-entropy. Labels are 0, 1, or NaN for unknown."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(sequences[0].shape[1], rng)
        optimiser = Adam(model.weights, n_steps, rate=0.012, decay=0.05)
        lengths = np.array([len(sequence) for sequence in sequences])
        for _ in range(n_steps):
            batch_indices = rng.integers(len(sequences), size=_BATCH_SEQUENCES)
            features, targets = (
                np.concatenate([arrays[i] for i in batch_indices])
                for arrays in (sequences, labels)
            )
            optimiser.step(model.gradients(features, lengths[batch_indices], targets))
        return model

    def chances(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._output(self._read(features, lengths, None))

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the cross-entropy loss, averaged over rows."""
        weights, cache = self.weights, []
        encoded = self._read(features, lengths, cache)
        d_logits = (np.nan_to_num(self._output(encoded) - labels) / len(labels)).astype(
            encoded.dtype
        )[:, None]
        d_embedded, *d_hidden_states = np.hsplit(
            d_logits @ weights["output"].T, [_EMBEDDING_UNITS, -_STATE_UNITS]
        )
        d_gate_weights = np.zeros_like(weights["gates"])
        d_gate_bias = np.zeros_like(weights["gate_bias"])
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), _STATE_UNITS), encoded.dtype
        )
        for (
            indices,
            inputs,
            (input_gate, forget_gate, output_gate),
            candidate,
            prev_cell,
            tanh_cell,
        ) in reversed(cache):
            n_active = indices.shape[1]
            d_hidden = d_hidden_next[:, :n_active] + np.stack(
                [d_hidden_states[0][indices[0]], d_hidden_states[1][indices[1]]]
            )
            d_cell = d_cell_next[:, :n_active] + d_hidden * output_gate * (
                1 - tanh_cell**2
            )
            gate_gradients = (
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            )
            d_preactivations = np.concatenate(gate_gradients, axis=2)
            d_gate_weights += inputs.swapaxes(1, 2) @ d_preactivations
            d_gate_bias += d_preactivations.sum(axis=1, keepdims=True)
            d_inputs = d_preactivations @ weights["gates"].swapaxes(1, 2)
            for direction in (0, 1):
                d_embedded[indices[direction]] += d_inputs[
                    direction, :, :_EMBEDDING_UNITS
                ]
            d_hidden_next[:, :n_active], d_cell_next[:, :n_active] = (
                d_inputs[..., _EMBEDDING_UNITS:],
                d_cell * forget_gate,
            )
        d_embedded = d_embedded * (encoded[:, :_EMBEDDING_UNITS] > 0)
        return {
            "embedding": features.T.astype(encoded.dtype) @ d_embedded / 255,
            "embedding_bias": d_embedded.sum(axis=0),
            "gates": d_gate_weights,
            "gate_bias": d_gate_bias,
            "output": encoded.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _output(self, encoded: np.ndarray) -> np.ndarray:
        return sigmoid(encoded @ self.weights["output"] + self.weights["output_bias"])[
            :, 0
        ]

    def _read(
        self, features: np.ndarray, lengths: np.ndarray, cache: list | None
    ) -> np.ndarray:
        """Run the forward pass and return each row's embedding and hidden states for both directions.

        If ``cache`` is given, append the activations needed for backpropagation to it.
        """
        weights = self.weights
        chunks = np.split(
            features, range(_MAX_BATCH_ROWS, len(features), _MAX_BATCH_ROWS)
        )
        preactivations = np.concatenate(
            [chunk.astype(np.float32) @ weights["embedding"] for chunk in chunks]
        )
        embedded = np.maximum(preactivations / 255 + weights["embedding_bias"], 0)
        hidden_states = np.empty((2, len(features), _STATE_UNITS), embedded.dtype)
        hidden = cell = np.zeros((2, len(lengths), _STATE_UNITS), embedded.dtype)
        for indices in _iter_timestep_indices(lengths):
            prev_cell = cell[:, : indices.shape[1]]
            inputs = np.concatenate(
                [embedded[indices], hidden[:, : indices.shape[1]]], axis=2
            )
            preactivations = (inputs @ weights["gates"] + weights["gate_bias"]).reshape(
                2, -1, 4, _STATE_UNITS
            )
            input_gate, forget_gate, output_gate = gates = sigmoid(
                preactivations[:, :, :3]
            ).transpose(2, 0, 1, 3)
            candidate = np.tanh(preactivations[:, :, 3])
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden_states[[[0], [1]], indices] = hidden = output_gate * tanh_cell
            if cache is not None:
                cache.append((indices, inputs, gates, candidate, prev_cell, tanh_cell))
        return np.hstack([embedded, *hidden_states])


def _iter_timestep_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the sequences still active at each timestep."""
    offsets = lengths_to_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([offsets[order], offsets[order + 1] - 1])
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield endpoints[:, :n_active] + [[step], [-step]]
