"""Task-local mini-batch training and validation on shards, with results returned as summable vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hemifit.functions.losses import get_loss
from hemifit.functions.randomness import DEFAULT_SEED
from hemifit.network import layers
from hemifit.network.architecture import Architecture
from hemifit.network.optimizers import Optimizer, OptimizerState
from hemifit.network.shards import Shard
from hemifit.operators.metrics import ACCURACY_MARGIN, BATCH_MEANS
from hemifit.operators.splitting import BATCH_SIZE

# Inactive units decay towards subnormal numbers, on which arithmetic is many times slower. Values this small
# have no effect in single precision, so they are periodically flushed to zero.
FLUSH_THRESHOLDS = {"weights": 1e-10, "velocity": 1e-20, "squares": 1e-30}
STEPS_PER_FLUSH = 32
# Call overhead dominates a small network's training step, so a task vectorizes training over stacks of shards.
# A stack holds roughly this many parameters and activations so that it fits in the CPU cache.
VALUES_PER_STACK = 100_000


@dataclass(frozen=True)
class TrainingConfig:
    """The architecture and hyperparameters used to train a network."""

    architecture: Architecture
    optimizer: Optimizer = Optimizer()
    loss: str = "smooth_l1"
    batch_size: int = BATCH_SIZE
    epochs: int = 1000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        get_loss(self.loss)
        if self.batch_size < 1 or self.epochs < 1:
            raise ValueError(
                "The batch size and the number of epochs must be at least 1"
            )


class MetricSums(NamedTuple):
    """Batch-level and row-level sums used to compute the six epoch metrics."""

    batches: float
    loss: float
    smape: float
    nmae: float
    mse: float
    rows: float
    hits: float
    squared_errors: float
    truths: float
    squared_truths: float

    @classmethod
    def of(
        cls, predictions: np.ndarray, targets: np.ndarray, recipe: TrainingConfig
    ) -> MetricSums:
        """Compute the sums over consecutive batches of predictions and targets."""
        predictions = predictions.astype(np.float64)
        targets = targets.astype(np.float64)
        offsets = np.arange(0, len(targets), recipe.batch_size)
        abs_error = np.abs(predictions - targets)
        ones = np.ones_like(targets)

        def sum_batch_ratios(numerator: np.ndarray, denominator: np.ndarray) -> float:
            return (
                np.add.reduceat(numerator, offsets)
                / np.add.reduceat(denominator, offsets)
            ).sum()

        return cls(
            batches=len(offsets),
            loss=sum_batch_ratios(get_loss(recipe.loss).of_array(abs_error), ones),
            smape=sum_batch_ratios(
                200 * abs_error / (np.abs(predictions) + np.abs(targets)), ones
            ),
            nmae=sum_batch_ratios(100 * abs_error, np.abs(targets)),
            mse=sum_batch_ratios(abs_error * abs_error, ones),
            rows=len(targets),
            hits=np.count_nonzero(abs_error < ACCURACY_MARGIN),
            squared_errors=abs_error @ abs_error,
            truths=targets.sum(),
            squared_truths=targets @ targets,
        )

    def metrics(self) -> dict[str, float | None]:
        """Return the six metrics as defined in :func:`hemifit.operators.metrics.compute_epoch_metrics`."""
        total_sum_of_squares = self.squared_truths - self.truths**2 / self.rows
        if total_sum_of_squares > 1e-12 * self.squared_truths:
            r2 = 1 - self.squared_errors / total_sum_of_squares
        else:
            r2 = float(self.squared_errors == 0) if self.rows > 1 else None
        means = {name: getattr(self, name) / self.batches for name in BATCH_MEANS}
        return {**means, "acc": 100 * self.hits / self.rows, "r2": r2}


@dataclass(frozen=True)
class TrainingTask:
    """The per-shard work for one network in one job. If ``start`` is None, the network is initialized from scratch."""

    recipe: TrainingConfig
    start: OptimizerState | None
    epoch: int
    mean_shard_rows: float

    def carry_out(
        self, shards: Sequence[Shard]
    ) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
        """Yield vectors by shard number: ``val`` and ``train`` metric sums, and the new state weighted by ``share``.

        Each shard's results are independent of the other shards passed in.
        """
        train_shards = [shard for shard in shards if len(shard.train)]
        architecture = self.recipe.architecture
        start = self._starting_state() if train_shards else self.start
        if val_shards := [shard for shard in shards if len(shard.val)]:
            yield from _validate(self.recipe, np.asarray(start.weights), val_shards)
        n_values = architecture.n_params + self.recipe.batch_size * sum(
            architecture.sizes
        )
        n_stacks = min(
            math.ceil(len(train_shards) * n_values / VALUES_PER_STACK),
            len(train_shards),
        )
        for index in reversed(range(n_stacks)):
            yield from self._train(
                OptimizerState(*map(np.array, start)) if index else start,
                train_shards[index::n_stacks],
            )

    def _train(
        self, start: OptimizerState, shards: Sequence[Shard]
    ) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
        """Train on one stack of shards. ``start`` is mutated and must not be reused."""
        results = _train_epoch(self.recipe, start, shards, self.epoch)
        for shard, (state, sums) in zip(shards, results, strict=True):
            shard_weight = len(shard.train) / self.mean_shard_rows
            weighted = {
                name: np.multiply(vector, shard_weight, out=vector)
                for name, vector in state._asdict().items()
            }
            yield shard.number, {
                "train": np.array(sums),
                "share": np.array([shard_weight]),
                **weighted,
            }

    def _starting_state(self) -> OptimizerState:
        if self.start is None:
            return OptimizerState.starting_at(
                layers.initial_weights(self.recipe.architecture, self.recipe.seed)
            )
        return OptimizerState(*map(np.array, self.start))


@np.errstate(all="ignore")
def _train_epoch(
    recipe: TrainingConfig, start: OptimizerState, shards: Sequence[Shard], epoch: int
) -> list[tuple[OptimizerState, MetricSums]]:
    """Train on each shard in a new random order. Row order and dropout are deterministic across task retries.

    Shards are stacked for as many full batches as the smallest one has; remaining rows are processed per shard.
    """
    rngs = [
        np.random.default_rng([recipe.seed, epoch, shard.number]) for shard in shards
    ]
    shuffled = [
        shard.train.take(rng.permutation(len(shard.train)), axis=0)
        for shard, rng in zip(shards, rngs, strict=True)
    ]
    states = [start]
    stacked_preds = np.empty((1, 0), np.float32)
    if len(shards) > 1:
        n_stacked_rows = (
            min(map(len, shuffled)) // recipe.batch_size * recipe.batch_size
        )
        stack = OptimizerState(
            *(np.tile(vector, (len(shards), 1)) for vector in start[:-1]), start.steps
        )
        stacked_preds = _train_batches(
            recipe, stack, np.stack([rows[:n_stacked_rows] for rows in shuffled]), rngs
        )
        states = [
            OptimizerState(*vectors, stack.steps.copy())
            for vectors in zip(*stack[:-1], strict=True)
        ]
    results = []
    for state, head_preds, rows, rng in zip(
        states, stacked_preds, shuffled, rngs, strict=True
    ):
        tail_preds = _train_batches(
            recipe,
            state,
            rows[len(head_preds) :],
            rng,
            len(head_preds) // recipe.batch_size,
        )
        results.append(
            (
                state,
                MetricSums.of(
                    np.concatenate([head_preds, tail_preds]), rows[:, -1], recipe
                ),
            )
        )
    return results


def _train_batches(
    recipe: TrainingConfig,
    state: OptimizerState,
    rows: np.ndarray,
    rng: np.random.Generator | Sequence[np.random.Generator],
    initial_step: int = 0,
) -> np.ndarray:
    """Train a network, or a stack of networks, on consecutive batches. Return each row's pre-update prediction."""
    inputs = np.ascontiguousarray(rows[..., :-1])
    targets = np.ascontiguousarray(rows[..., -1])
    predictions = np.empty_like(targets)
    gradient = np.empty_like(state.weights)
    network = layers.get_layer_views(state.weights, recipe.architecture)
    gradient_layers = layers.get_layer_views(gradient, recipe.architecture)
    loss_derivative = get_loss(recipe.loss).slope
    dropout = recipe.architecture.dropout
    optimizer_step = recipe.optimizer.stepper(state, gradient)
    cache = None
    for step, start in enumerate(
        range(0, targets.shape[-1], recipe.batch_size), initial_step
    ):
        if step % STEPS_PER_FLUSH == 0:
            _flush_to_zero(state)
        batch = slice(start, start + recipe.batch_size)
        batch_preds, cache = layers.forward(
            network, inputs[..., batch, :], dropout, rng, cache
        )
        predictions[..., batch], error = batch_preds, batch_preds - targets[..., batch]
        layers.backward(
            network, cache, loss_derivative(error) / error.shape[-1], gradient_layers
        )
        optimizer_step()
    return predictions


@np.errstate(all="ignore")
def _validate(
    recipe: TrainingConfig, weights: np.ndarray, shards: Sequence[Shard]
) -> list[tuple[int, dict[str, np.ndarray]]]:
    network = layers.get_layer_views(weights, recipe.architecture)
    results = []
    for shard in shards:
        sums = MetricSums.of(
            layers.outputs(network, shard.val[:, :-1]), shard.val[:, -1], recipe
        )
        results.append((shard.number, {"val": np.array(sums)}))
    return results


def _flush_to_zero(state: OptimizerState) -> None:
    for name, threshold in FLUSH_THRESHOLDS.items():
        vector = getattr(state, name)
        vector *= np.abs(vector) >= threshold
