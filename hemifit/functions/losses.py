"""Training losses, defined as functions of the error (prediction minus target)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


class Loss(NamedTuple):
    """A per-row loss as a column expression, plus its NumPy value and derivative for use in training tasks."""

    of_column: Callable[[Column], Column]
    of_array: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]


# With a threshold of 1, the Huber loss and the smooth L1 loss are the same function.
_HUBER = Loss(
    lambda error: when(F.abs(error) < 1, error * error / 2).otherwise(
        F.abs(error) - 0.5
    ),
    lambda error: np.where(np.abs(error) < 1, error * error / 2, np.abs(error) - 0.5),
    lambda error: np.minimum(np.maximum(error, -1), 1),
)

LOSSES = {
    "smooth_l1": _HUBER,
    "huber": _HUBER,
    "mse": Loss(lambda error: error * error, np.square, lambda error: 2 * error),
    "mae": Loss(F.abs, np.abs, np.sign),
}


def get_loss(name: str) -> Loss:
    """Look up a loss by name, raising ``ValueError`` if it is unknown."""
    if name not in LOSSES:
        raise ValueError(f"Unknown loss {name!r}; choose from {', '.join(LOSSES)}")
    return LOSSES[name]
