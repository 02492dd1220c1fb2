"""A factorisation machine over sparse rows (Rendle, ICDM 2010), with a logistic output."""

from typing import NamedTuple, Self

import numpy as np

_INIT_SCALE = 0.01
_BATCH_ROWS = 64
_LEARNING_RATE = 0.15


class SparseRows(NamedTuple):
    """Non-empty rows in CSR format. Row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> Self:
        row_lengths = np.diff(self.offsets)[row_indices]
        offsets = np.append(0, np.cumsum(row_lengths))
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], row_lengths
        )
        return SparseRows(
            offsets, self.features[entry_indices], self.values[entry_indices]
        )

    def sum_per_row(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


class FactorisationMachine(NamedTuple):
    """Second-order model. Row 0 of ``parameters`` holds the linear weights and the other rows the latent factors.

    The interaction weight of two features is the dot product of their factors. The sum over all pairs in a row is
    half of "square of the sum minus sum of the squares" per factor, which takes time linear in the row length.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, num_factors: int) -> Self:
        initial_factors = np.random.default_rng(0).normal(
            0, _INIT_SCALE, (num_factors, num_features)
        )
        return cls(
            np.vstack([np.zeros(num_features), initial_factors]).astype(np.float32)
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def trained(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        l2_penalties: np.ndarray,
        steps: int,
        seed: int,
    ) -> Self:
        """Return a copy trained for ``steps`` mini-batches with AdaGrad on log loss and per-feature L2 penalties."""
        model = FactorisationMachine(self.parameters.copy())
        rng = np.random.default_rng(seed)
        squared_grad_sum = np.full_like(model.parameters, 0.01)
        for _ in range(steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            batch = rows.take(batch_indices)
            probabilities, terms, sums = model._forward(batch)
            row_lengths = np.diff(batch.offsets)
            entry_gradients = np.repeat(sums, row_lengths, axis=1) - terms
            entry_gradients[0] = 1
            entry_gradients *= (
                np.repeat(
                    (probabilities - labels[batch_indices]) / _BATCH_ROWS, row_lengths
                )
                * batch.values
            )
            active_features, inverse_indices = np.unique(
                batch.features, return_inverse=True
            )
            gradient = np.array(
                [np.bincount(inverse_indices, row) for row in entry_gradients]
            )
            gradient += (
                l2_penalties[active_features] * model.parameters[:, active_features]
            )
            squared_grad_sum[:, active_features] += np.square(gradient)
            model.parameters[:, active_features] -= (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_grad_sum[:, active_features])
            )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        sums = rows.sum_per_row(terms)
        interactions = (
            np.square(sums[1:]).sum(axis=0)
            - rows.sum_per_row(np.square(terms[1:]).sum(axis=0))
        ) / 2
        return (
            (1 + np.tanh((sums[0] + interactions).astype(np.float64) / 2)) / 2,
            terms,
            sums,
        )
