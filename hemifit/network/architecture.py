"""Network architecture: ReLU hidden layers, each followed by dropout, and one linear output unit."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    concat,
    greatest,
    least,
    lit,
    transform,
    try_add,
    when,
)

from hemifit.functions.numeric import indices

# From layer to layer, the width stays constant, halves down to a minimum, or doubles up to a maximum.
WIDTHS = ("constant", "downward", "upward")
MIN_DOWNWARD_UNITS = 64
MAX_UPWARD_UNITS = 2048


@dataclass(frozen=True)
class Architecture:
    """A network with ``nhl`` hidden layers, the first of which has ``nhu`` units before width limits are applied."""

    n_inputs: int
    nhl: int
    nhu: int
    width: str = "constant"
    dropout: float = 0.0

    def __post_init__(self) -> None:
        if self.width not in WIDTHS:
            raise ValueError(
                f"Unknown width {self.width!r}; choose from {', '.join(WIDTHS)}"
            )
        if min(self.n_inputs, self.nhl, self.nhu) < 1 or not 0 <= self.dropout < 1:
            raise ValueError(
                f"Sizes must be at least 1 and dropout must be below 1: {self}"
            )

    @property
    def sizes(self) -> list[int]:
        """The number of inputs, followed by the number of units in each layer."""
        return [self.n_inputs, *map(self._hidden_units, range(self.nhl)), 1]

    @property
    def n_params(self) -> int:
        """The number of weights and biases."""
        return sum((inputs + 1) * units for inputs, units in pairwise(self.sizes))

    def _hidden_units(self, layer: int) -> int:
        if self.width == "downward":
            return max(self.nhu >> layer, MIN_DOWNWARD_UNITS)
        return (
            min(self.nhu << layer, MAX_UPWARD_UNITS)
            if self.width == "upward"
            else self.nhu
        )


def hidden_widths(width: Column, nhl: Column, nhu: Column) -> Column:
    """Return an array column with the number of units in each hidden layer, or null for an unknown ``width``."""

    def count_units(layer: Column) -> Column:
        factor = F.pow(2.0, layer)
        return (
            when(width == "downward", greatest(nhu / factor, lit(MIN_DOWNWARD_UNITS)))
            .when(width == "upward", least(nhu * factor, lit(MAX_UPWARD_UNITS)))
            .otherwise(nhu)
            .try_cast("int")
        )

    return when(width.isin(*WIDTHS), transform(indices(nhl), count_units))


def layer_shapes(n_inputs: Column, widths: Column) -> Column:
    """Return the ``inputs`` and ``units`` of every layer, including the output layer."""
    inputs = concat(array(n_inputs), widths)
    units = concat(widths, array(lit(1)))
    return arrays_zip(inputs.alias("inputs"), units.alias("units"))


def count_params(n_inputs: Column, widths: Column) -> Column:
    """Count the weights and biases of a network with the given hidden layer widths."""
    return aggregate(
        layer_shapes(n_inputs, widths),
        lit(0).cast("bigint"),
        lambda acc, layer: try_add(
            acc, (layer["inputs"].cast("bigint") + 1) * layer["units"]
        ),
    )
