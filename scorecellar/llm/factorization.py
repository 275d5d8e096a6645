"""Second-order factorization machine (Rendle, 2010) for binary classification, trained on Spark."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecellar.llm.arrays import offsets, parent_indices, concat_ranges, sigmoid
from scorecellar.runtime import ship_package

ROWS_PER_SHARD = 2_500


@dataclass(frozen=True)
class SparseRows:
    """CSR-style sparse matrix: row lengths plus flattened feature indices and values."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def side_by_side(cls, *blocks: Self) -> Self:
        """Concatenate the features of all blocks row by row."""
        order = np.argsort(
            np.concatenate([parent_indices(b.lengths) for b in blocks]), kind="stable"
        )
        features = np.concatenate([block.features for block in blocks])
        values = np.concatenate([block.values for block in blocks])
        return cls(
            sum(block.lengths for block in blocks), features[order], values[order]
        )

    def take(self, row_idx: np.ndarray) -> Self:
        entry_idx = concat_ranges(offsets(self.lengths)[row_idx], self.lengths[row_idx])
        return type(self)(
            self.lengths[row_idx], self.features[entry_idx], self.values[entry_idx]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Each round runs ``steps`` AdaGrad steps per shard, then averages shards."""

    rank: int = 8
    rounds: int = 3
    steps: int = 80
    batch_rows: int = 64
    learning_rate: float = 0.2
    ridge: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model whose ``parameters`` column i holds feature i's linear weight, then its latent factors.

    The interaction weight of two features is the dot product of their factors. A constant feature
    serves as the bias.
    """

    parameters: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the parameters."""
        logits, factor_sums = self._forward(rows)
        row_idx = parent_indices(rows.lengths)
        n_features = self.parameters.shape[1]
        error = ((sigmoid(logits) - labels) / len(labels))[row_idx] * rows.values
        self_terms = (
            np.bincount(rows.features, error * rows.values, n_features)
            * self.parameters[1:]
        )
        sum_terms = [
            np.bincount(rows.features, error * total[row_idx], n_features)
            for total in factor_sums
        ]
        return np.vstack(
            [np.bincount(rows.features, error, n_features), sum_terms - self_terms]
        )

    def descend(
        self, rows: SparseRows, labels: np.ndarray, config: TrainingConfig, seed: list
    ) -> Self:
        """Run one round of mini-batch AdaGrad on in-memory rows and return the new model."""
        rng = np.random.default_rng(seed)
        model = type(self)(self.parameters.copy())
        # A nonzero initial accumulator keeps a rare word's first update as small as its gradient.
        accumulator = np.full_like(model.parameters, 0.1)
        for _ in range(config.steps):
            batch_idx = rng.integers(len(labels), size=config.batch_rows)
            gradient = model.gradient(rows.take(batch_idx), labels[batch_idx]).astype(
                np.float32
            )
            gradient += config.ridge * model.parameters
            accumulator += gradient**2
            model.parameters[...] -= (
                config.learning_rate * gradient / np.sqrt(accumulator)
            )
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and the per-row factor sums.

        Pairwise interactions are computed as (square of sum - sum of squares) / 2, which takes time
        linear in the number of features.
        """
        row_idx = parent_indices(rows.lengths)
        n_rows = len(rows.lengths)
        sums = np.array(
            [
                np.bincount(row_idx, weights[rows.features] * rows.values, n_rows)
                for weights in self.parameters
            ]
        )
        squared_norms = np.square(self.parameters[1:]).sum(axis=0)
        sum_of_squares = np.bincount(
            row_idx, squared_norms[rows.features] * rows.values**2, n_rows
        )
        return (
            sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2,
            sums[1:],
        )


def fit_factorization_machine(
    examples: DataFrame,
    n_rows: int,
    n_features: int,
    encode: Callable[[pa.RecordBatch], SparseRows],
    config: TrainingConfig,
) -> FactorizationMachine:
    """Train on the ``n_rows`` rows of ``examples`` using iterative parameter mixing.

    ``examples`` must have a 0/1 ``label``, a bigint ``draw`` for deterministic ordering and
    sharding, and any columns that ``encode`` needs. Each task holds about ``ROWS_PER_SHARD`` rows;
    only parameters are collected to the driver.
    """
    ship_package(examples.sparkSession)
    shape = 1 + config.rank, n_features
    parameters = (
        np.random.default_rng(config.seed).normal(0, 0.01, shape).astype(np.float32)
    )
    n_shards = max(1, math.ceil(n_rows / ROWS_PER_SHARD))
    sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)).cast("int"))
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")

    def train_round(round_idx: int, initial_parameters: np.ndarray) -> np.ndarray:
        broadcast_model = examples.sparkSession.sparkContext.broadcast(
            FactorizationMachine(initial_parameters)
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            (batch,) = shard.sort_by("draw").combine_chunks().to_batches()
            seed = [config.seed, round_idx, batch["shard"][0].as_py()]
            model = broadcast_model.value.descend(
                encode(batch), batch["label"].to_numpy(), config, seed
            )
            return pa.table({"parameters": [model.parameters.tobytes()]})

        shard_results = sorted(
            by_shard.applyInArrow(train_shard, "parameters binary").collect()
        )
        mean = np.mean(
            [np.frombuffer(row.parameters, np.float32) for row in shard_results], axis=0
        )
        return mean.reshape(shape)

    for round_idx in range(config.rounds if n_rows else 0):
        parameters = train_round(round_idx, parameters)
    return FactorizationMachine(parameters if n_rows else np.zeros(shape, np.float32))
