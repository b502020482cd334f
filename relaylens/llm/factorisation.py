"""A second-order factorisation machine (Rendle, 2010) over sparse rows, with a logistic loss."""

from dataclasses import dataclass

import numpy as np

from relaylens.llm.blocks import sizes_to_offsets, offsets_to_parent_indices


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix of non-empty rows. Row ``i`` starts at ``offsets[i]`` in the other arrays."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = sizes_to_offsets(sizes)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], sizes
        )
        return SparseRows(
            self.features[entry_indices], self.values[entry_indices], offsets
        )

    def totals(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row along the last axis."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam on random mini-batches."""

    rank: int = 8
    steps: int = 500
    batch_rows: int = 128
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    factor_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Models each feature interaction as the dot product of two columns of ``factors``."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig = TrainingConfig(),
    ) -> "FactorisationMachine":
        """Train a model. With no training rows, it predicts a probability of 0.5 for every row."""
        rng = np.random.default_rng(config.seed)
        parameters = np.zeros((1 + config.rank, n_features))
        model = cls(parameters[0], parameters[1:])
        if not len(labels):
            return model
        parameters[1:] = rng.normal(0, 0.01, model.factors.shape)
        decay = np.array(
            [[config.weight_decay]] + [[config.factor_decay]] * config.rank
        )
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, config.steps + 1):
            batch_indices = rng.integers(len(labels), size=config.batch_rows)
            gradient = (
                model._gradient(rows.take(batch_indices), labels[batch_indices])
                + decay * parameters
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step_size = (
                config.learning_rate * (1 - step / (config.steps + 1)) / (1 - 0.9**step)
            )
            # The large epsilon damps updates to rare features.
            parameters -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, per-entry factor terms and their per-row sums.

        Pairwise interactions are computed in linear time as (squared sum - sum of squares) / 2.
        """
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.totals(terms)
        interactions = ((sums**2).sum(axis=0) - rows.totals((terms**2).sum(axis=0))) / 2
        log_odds = rows.totals(self.weights[rows.features] * rows.values) + interactions
        return (1 + np.tanh(log_odds / 2)) / 2, terms, sums

    def _gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        probabilities, terms, sums = self._forward(rows)
        row_indices = offsets_to_parent_indices(rows.offsets)
        weight_grad = ((probabilities - labels) / len(labels))[
            row_indices
        ] * rows.values
        factor_grads = weight_grad * (sums.take(row_indices, axis=1) - terms)
        n_features = len(self.weights)
        return np.array(
            [
                np.bincount(rows.features, grad, n_features)
                for grad in (weight_grad, *factor_grads)
            ]
        )
