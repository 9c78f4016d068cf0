"""Update rules: Adam, SGD with Nesterov momentum, and RMSprop with momentum."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ADAM_MEAN_DECAY = 0.9
ADAM_SQUARE_DECAY = 0.999
RMSPROP_SQUARE_DECAY = 0.99
EPSILON = 1e-8
# An update makes a dozen passes over its vectors, so it processes them in blocks that fit in the CPU cache.
VALUES_PER_BLOCK = 32_768


class OptimizerState(NamedTuple):
    """The weights, exponentially decayed sums of gradients and squared gradients, and the step count."""

    weights: np.ndarray
    velocity: np.ndarray
    squares: np.ndarray
    steps: np.ndarray

    @classmethod
    def starting_at(cls, weights: np.ndarray) -> OptimizerState:
        """Create the initial state, taking ownership of ``weights``."""
        return cls(weights, np.zeros_like(weights), np.zeros_like(weights), np.zeros(1))


_UpdateRule = Callable[[np.ndarray, np.ndarray, np.ndarray], None]


def _cast_constants(state: OptimizerState, *values: float) -> list[np.ndarray]:
    """Cast constants to the dtype of the weights so that NumPy does not convert them on every step."""
    return [np.array(value, state.weights.dtype) for value in values]


def _accumulate(total: np.ndarray, value: np.ndarray, decay: np.ndarray) -> None:
    """Update a decayed sum in place. Multiplying the sum by ``1 - decay`` gives the exponential moving average."""
    total *= decay
    total += value


def _adam(optimizer: Optimizer, state: OptimizerState) -> _UpdateRule:
    beta1, beta2 = _cast_constants(state, ADAM_MEAN_DECAY, ADAM_SQUARE_DECAY)

    def compute_update(
        velocity: np.ndarray, squares: np.ndarray, update: np.ndarray
    ) -> None:
        _accumulate(velocity, update, beta1)
        _accumulate(squares, np.square(update, update), beta2)
        # Normalization and bias correction of both moments are folded into scalar factors.
        step = state.steps.item()
        mean_scale = (1 - ADAM_MEAN_DECAY) / (1 - ADAM_MEAN_DECAY**step)
        rms_scale = math.sqrt((1 - ADAM_SQUARE_DECAY) / (1 - ADAM_SQUARE_DECAY**step))
        np.sqrt(squares, update)
        update += EPSILON / rms_scale
        np.divide(velocity, update, update)
        update *= optimizer.learning_rate * mean_scale / rms_scale

    return compute_update


def _sgd(optimizer: Optimizer, state: OptimizerState) -> _UpdateRule:
    momentum, learning_rate = _cast_constants(
        state, optimizer.momentum, optimizer.learning_rate
    )

    def compute_update(
        velocity: np.ndarray, squares: np.ndarray, update: np.ndarray
    ) -> None:
        _accumulate(velocity, update, momentum)
        update += momentum * velocity
        update *= learning_rate

    return compute_update


def _rmsprop(optimizer: Optimizer, state: OptimizerState) -> _UpdateRule:
    momentum, learning_rate = _cast_constants(
        state, optimizer.momentum, optimizer.learning_rate
    )
    decay, mean_scale, epsilon = _cast_constants(
        state, RMSPROP_SQUARE_DECAY, 1 - RMSPROP_SQUARE_DECAY, EPSILON
    )

    def compute_update(
        velocity: np.ndarray, squares: np.ndarray, update: np.ndarray
    ) -> None:
        _accumulate(squares, np.square(update), decay)
        update /= np.sqrt(mean_scale * squares) + epsilon
        _accumulate(velocity, update, momentum)
        np.multiply(velocity, learning_rate, update)

    return compute_update


# Each rule updates the optimizer state and overwrites the gradient with the update to subtract from the weights.
_UPDATE_RULES = {"adam": _adam, "sgd": _sgd, "rmsprop": _rmsprop}
OPTIMIZERS = tuple(_UPDATE_RULES)


@dataclass(frozen=True)
class Optimizer:
    """An update rule and its hyperparameters. Weight decay is added to the gradient; Adam ignores ``momentum``."""

    kind: str = "adam"
    learning_rate: float = 1e-5
    weight_decay: float = 0.0
    momentum: float = 0.9

    def __post_init__(self) -> None:
        if self.kind not in OPTIMIZERS:
            raise ValueError(
                f"Unknown optimizer {self.kind!r}; choose from {', '.join(OPTIMIZERS)}"
            )

    def step(self, state: OptimizerState, gradient: np.ndarray) -> None:
        """Apply one optimizer step in place, overwriting ``gradient``."""
        self.stepper(state, gradient)()

    def stepper(
        self, state: OptimizerState, gradient: np.ndarray
    ) -> Callable[[], None]:
        """Return a function that applies a :meth:`step` with the current contents of ``gradient``; setup runs once.

        The vectors may hold stacked networks, provided they all have the same step count.
        """
        update_rule, (weight_decay,) = _UPDATE_RULES[self.kind](
            self, state
        ), _cast_constants(state, self.weight_decay)
        vectors = (state.weights, state.velocity, state.squares, gradient)
        blocks = [
            [vector[..., start : start + VALUES_PER_BLOCK] for vector in vectors]
            for start in range(0, gradient.shape[-1], VALUES_PER_BLOCK)
        ]

        def step() -> None:
            state.steps[0] += 1
            for weights, velocity, squares, gradient_block in blocks:
                if self.weight_decay:
                    gradient_block += weight_decay * weights
                update_rule(velocity, squares, gradient_block)
                weights -= gradient_block

        return step
