"""The matrix arithmetic that tasks run on their batches of rows.

All parameters of a network lie in one flat vector: layer by layer, the weights unit by unit, then the biases.
Between the layers a batch is held with one line per unit and one column per row, which multiplies fastest.
For training, several networks of one shape can be stacked along a leading axis, each with a batch of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from hemifit.network.architecture import Architecture

# Rows are passed through the layers in blocks whose activations stay in the processor's cache.
ROWS_PER_BLOCK = 224


class Layer(NamedTuple):
    """Views of one layer in the flat vector; ``weight`` has one row per unit."""

    weight: np.ndarray
    bias: np.ndarray


class ForwardCache:
    """What a forward pass leaves for the backward pass: each layer's input and each hidden unit's slope.

    Setting arrays up costs a small network as much as its arithmetic, so a trace serves all batches of one size.
    """

    def __init__(self, layers: list[Layer], inputs: np.ndarray, dropout: float) -> None:
        dtype, (*stack, n_rows, _) = (
            np.result_type(inputs, layers[0].weight),
            inputs.shape,
        )
        shapes = [(*stack, layer.bias.shape[-1], n_rows) for layer in layers[:-1]]
        hidden, self.gates, self.deltas = (
            [np.empty(shape, dtype) for shape in shapes] for _ in range(3)
        )
        self.shape = inputs.shape
        self.given = [inputs.mT, *hidden]
        self.each_row = np.ones(n_rows, dtype)
        self.zero = np.zeros((), dtype)
        self.gain = np.array(1 / (1 - dropout), dtype)
        self.product, self.outer_product = (
            (np.matmul, _outer_products) if stack else (np.ndarray.dot, np.ndarray.dot)
        )
        # Each 64-bit draw decides for four units whether they escape dropout.
        counts = [math.prod(shape[-2:]) for shape in shapes]
        *starts, n_chances = accumulate(
            (4 * (count // 4 + 1) for count in counts), initial=0
        )
        escapes = np.empty((math.prod(stack), n_chances), bool)
        self.survivors = list(escapes)
        self.least_chance = np.array(int(dropout * 2**16), np.uint16)
        parts = [
            escapes[:, start : start + count]
            for start, count in zip(starts, counts, strict=True)
        ]
        self.stages = [
            (
                weight,
                bias[..., None],
                units,
                gate,
                np.empty(units.shape, bool),
                survivors.reshape(units.shape),
            )
            for (weight, bias), units, gate, survivors in zip(
                layers[:-1], hidden, self.gates, parts, strict=True
            )
        ]


def _outer_products(
    columns: np.ndarray, lines: np.ndarray, out: np.ndarray
) -> np.ndarray:
    return np.einsum("kij,kjl->kil", columns, lines, out=out)


def get_layer_views(vector: np.ndarray, architecture: Architecture) -> list[Layer]:
    """The layers of a flat vector or of a stack of them, sharing its memory."""
    layers, start = [], 0
    for inputs, units in pairwise(architecture.sizes):
        biases = start + inputs * units
        weight = vector[..., start:biases].reshape(*vector.shape[:-1], units, inputs)
        layers.append(Layer(weight, vector[..., biases : biases + units]))
        start = biases + units
    return layers


def initial_weights(architecture: Architecture, seed: int) -> np.ndarray:
    """Random parameters, uniform within one over the root of each layer's number of inputs."""
    vector = (
        np.random.default_rng(seed).random(architecture.n_params, dtype=np.float32) * 2
        - 1
    )
    for layer in get_layer_views(vector, architecture):
        for tensor in layer:
            tensor *= layer.weight.shape[1] ** -0.5
    return vector


def forward(
    layers: list[Layer],
    inputs: np.ndarray,
    dropout: float = 0.0,
    random: np.random.Generator | Sequence[np.random.Generator] | None = None,
    trace: ForwardCache | None = None,
) -> tuple[np.ndarray, ForwardCache]:
    """The output for each row of ``inputs``, and the trace that :func:`backward` needs.

    A stack needs a ``random`` generator for each network. The ``trace`` of an earlier pass with the same layers and
    dropout is overwritten if it has as many rows.
    """
    if trace is None or trace.shape != inputs.shape:
        trace = ForwardCache(layers, inputs, dropout)
    if dropout:
        for own, survivors in zip(
            random if inputs.ndim > 2 else [random], trace.survivors, strict=True
        ):
            chances = own.bit_generator.random_raw(len(survivors) // 4).view(np.uint16)
            np.greater_equal(chances, trace.least_chance, survivors)
    given = trace.given[0] = inputs.mT
    for weight, bias, hidden, gate, is_open, survivors in trace.stages:
        given = trace.product(weight, given, hidden)
        hidden += bias
        np.greater(hidden, trace.zero, is_open)
        if dropout:
            is_open &= survivors
        gate[...] = is_open
        if dropout:
            gate *= trace.gain
        hidden *= gate
    return trace.product(layers[-1].weight, given)[..., 0, :] + layers[-1].bias, trace


def backward(
    layers: list[Layer], trace: ForwardCache, slopes: np.ndarray, into: list[Layer]
) -> None:
    """Fill ``into`` with the gradient of a loss whose derivatives by the outputs are ``slopes``."""
    delta = slopes[..., None, :]
    to_below = trace.outer_product
    for index in reversed(range(len(layers))):
        trace.product(delta, trace.given[index].mT, into[index].weight)
        trace.product(delta, trace.each_row, into[index].bias)
        if index:
            delta = to_below(layers[index].weight.mT, delta, trace.deltas[index - 1])
            to_below = trace.product
            delta *= trace.gates[index - 1]


def outputs(layers: list[Layer], inputs: np.ndarray) -> np.ndarray:
    """The output for each row, without dropout."""
    result = np.empty(len(inputs), inputs.dtype)
    # NumPy compares with an array of zeros several times faster than with the number.
    zeros = np.zeros(
        ROWS_PER_BLOCK * max(len(layer.bias) for layer in layers), inputs.dtype
    )
    for start in range(0, len(inputs), ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        hidden = inputs[block].T
        for weight, bias in layers[:-1]:
            hidden = weight @ hidden
            hidden += bias[:, None]
            np.maximum(hidden, zeros[: hidden.size].reshape(hidden.shape), out=hidden)
        result[block] = layers[-1].weight[0].dot(hidden)
    return result + layers[-1].bias
