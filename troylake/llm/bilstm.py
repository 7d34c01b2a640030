"""A NumPy bidirectional LSTM for binary sequence labeling.

Sequences are ragged: rows of a single matrix, delimited by offsets. Each time step processes all
sequences that are still active, so no padding or truncation is needed.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]

_DIRECTIONS = np.array([[0], [1]])
# Decay the cell state at every step. Otherwise, on sequences much longer than the training
# examples, it would drift into states never seen in training.
_RETENTION_RATE = 0.97


class ExampleBatch(NamedTuple):
    inputs: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation. The first axis is the direction."""

    rows: np.ndarray
    hidden_before: np.ndarray
    cell_before: np.ndarray
    gates: tuple[np.ndarray, ...]
    squashed_cell: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class BiLstm:
    parameters: Parameters

    @classmethod
    def untrained(
        cls, n_inputs: int, n_hidden: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Create a randomly initialized model.

        Input weights start near zero so that features unseen in training have little effect.
        """
        parameters = {
            "input": rng.normal(0, 0.01, (2, n_inputs, 4 * n_hidden)),
            "recurrent": rng.normal(
                0, 0.5 * n_hidden**-0.5, (2, n_hidden, 4 * n_hidden)
            ),
            "bias": np.zeros((2, 1, 4 * n_hidden)),
            "output": rng.normal(0, n_hidden**-0.5, (2, n_hidden, 1)),
            "intercept": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in parameters.items()}
        )

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._read_out(self._states(inputs, offsets))

    def fit(
        self, batches: Iterable[ExampleBatch], n_steps: int, learning_rate: float = 0.02
    ) -> None:
        """Run one Adam step per batch, linearly decaying the learning rate over ``n_steps``."""
        first_moments = dict.fromkeys(self.parameters, 0.0)
        second_moments = dict.fromkeys(self.parameters, 0.0)
        for step, batch in zip(range(1, n_steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - (step - 1) / n_steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(batch).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.parameters[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-4)
                )

    def gradients(self, batch: ExampleBatch) -> Parameters:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        cache: list[_StepCache] = []
        states = self._states(batch.inputs, batch.offsets, cache)
        d_logits = (_sigmoid(self._read_out(states)) - batch.labels)[:, None] / len(
            batch.labels
        )
        d_states = d_logits * self.parameters["output"].mT
        d_preacts = np.zeros((*states.shape[:2], 4 * states.shape[2]), states.dtype)
        d_recurrent = np.zeros_like(self.parameters["recurrent"])
        d_hidden, d_cell = np.zeros(
            (2, 2, len(batch.offsets) - 1, states.shape[2]), states.dtype
        )

        for rows, prev_hidden, prev_cell, gates, tanh_cell in reversed(cache):
            (input_gate, forget_gate, output_gate, candidate), n_active = (
                gates,
                rows.shape[1],
            )
            d_hidden_total = d_hidden[:, :n_active] + d_states[_DIRECTIONS, rows]
            d_cell_total = d_cell[:, :n_active] + d_hidden_total * output_gate * (
                1 - tanh_cell**2
            )
            d_gates = [
                d_cell_total * candidate * input_gate * (1 - input_gate),
                d_cell_total
                * _RETENTION_RATE
                * prev_cell
                * forget_gate
                * (1 - forget_gate),
                d_hidden_total * tanh_cell * output_gate * (1 - output_gate),
                d_cell_total * input_gate * (1 - candidate**2),
            ]
            d_preacts[_DIRECTIONS, rows] = d_preact = np.concatenate(d_gates, axis=2)
            d_recurrent += prev_hidden.mT @ d_preact
            d_hidden[:, :n_active] = d_preact @ self.parameters["recurrent"].mT
            d_cell[:, :n_active] = d_cell_total * _RETENTION_RATE * forget_gate
        return {
            "input": batch.inputs.T @ d_preacts,
            "recurrent": d_recurrent,
            "bias": d_preacts.sum(axis=1, keepdims=True),
            "output": states.mT @ d_logits,
            "intercept": d_logits.sum(axis=0),
        }

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return (states @ self.parameters["output"]).sum(axis=(0, 2)) + self.parameters[
            "intercept"
        ]

    def _states(
        self,
        inputs: np.ndarray,
        offsets: np.ndarray,
        cache: list[_StepCache] | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return the hidden states of both directions for every row.

        If ``cache`` is given, each time step's activations are appended to it.
        """
        weights = self.parameters
        lengths = np.diff(offsets)
        n_hidden = weights["recurrent"].shape[1]
        longest_first = np.argsort(-lengths)
        start_rows = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
        input_proj = inputs @ weights["input"] + weights["bias"]
        states = np.empty((2, len(inputs), n_hidden), input_proj.dtype)
        hidden = cell = np.zeros((2, len(lengths), n_hidden), input_proj.dtype)

        for t in range(lengths.max(initial=0)):
            n_active = np.count_nonzero(lengths > t)
            rows = start_rows[:, :n_active] + [[t], [-t]]
            prev_hidden = hidden[:, :n_active]
            prev_cell = cell[:, :n_active]
            preact = input_proj[_DIRECTIONS, rows] + prev_hidden @ weights["recurrent"]
            input_gate, forget_gate, output_gate = np.split(
                _sigmoid(preact[..., :-n_hidden]), 3, axis=2
            )
            candidate = np.tanh(preact[..., -n_hidden:])
            cell = _RETENTION_RATE * forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[_DIRECTIONS, rows] = hidden = output_gate * tanh_cell
            if cache is not None:
                gates = input_gate, forget_gate, output_gate, candidate
                cache.append(_StepCache(rows, prev_hidden, prev_cell, gates, tanh_cell))
        return states
