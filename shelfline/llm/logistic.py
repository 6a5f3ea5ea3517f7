"""Logistic regression on sparse rows, trained with follow-the-regularised-leader updates.

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Shards of the examples are trained in parallel, and their updates averaged after each pass.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, pmod


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The state holds per-feature sums of gradients and squared gradients."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    n_passes: int = 3
    shard_examples: int = 2000

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss so far. L1 zeroes weak features."""
        gradients, squares = state
        thresholded = np.sign(gradients) * np.maximum(np.abs(gradients) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(squares)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ):
        """Update ``state`` in place with one example. Feature ``indices`` must be distinct."""
        active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        squares = active_state[1] + gradient**2
        rate_change = (np.sqrt(squares) - np.sqrt(active_state[1])) / self.alpha
        state[:, indices] = active_state[0] + gradient - rate_change * weights, squares


def _average_shard_updates(
    sharded: DataFrame, state: np.ndarray, learner: Ftrl
) -> pa.Table:
    """Run one pass and average each feature's state delta over the shards that updated it."""
    broadcast_state = sharded.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        ordered = shard.sort_by("order").select(["indices", "values", "label"])
        for indices, values, label in zip(*ordered.columns, strict=True):
            learner.learn(
                local_state,
                indices.values.to_numpy(),
                values.values.to_numpy(),
                label.as_py(),
            )
        local_state -= broadcast_state.value
        updated = np.flatnonzero(local_state.any(axis=0))
        return pa.table(
            {
                "feature": updated,
                "gradients": local_state[0, updated],
                "squares": local_state[1, updated],
            }
        )

    deltas = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "feature long, gradients double, squares double")
        .groupBy("feature")
        .agg(avg("gradients").alias("gradients"), avg("squares").alias("squares"))
        .toArrow()
    )
    broadcast_state.destroy()
    return deltas


def fit_weights(examples: DataFrame, n_features: int, learner: Ftrl) -> np.ndarray:
    """Fit one weight per feature. All weights are 0 if there are no examples.

    ``examples`` is a materialized DataFrame of ``indices``, ``values``, a ``label`` from 0 to 1,
    and an ``order`` hash that determines each example's shard and training order. Only the state,
    whose size is set by ``n_features``, is broadcast and collected.
    """
    n_shards = max(math.ceil(examples.count() / learner.shard_examples), 1)
    sharded = examples.withColumn("shard", pmod("order", lit(n_shards)))
    state = np.zeros((2, n_features))
    for _ in range(learner.n_passes):
        deltas = _average_shard_updates(sharded, state, learner)
        features, *state_deltas = (column.to_numpy() for column in deltas.columns)
        state[:, features] += state_deltas
    return learner.weights(state)
