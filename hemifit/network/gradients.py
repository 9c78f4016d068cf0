"""Exact full-batch gradients in double precision, and full-batch gradient descent.

Gradients are summed locally within each partition, so only the partial sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemifit.functions.losses import get_loss
from hemifit.functions.naming import TARGET
from hemifit.network import layers
from hemifit.network.architecture import Architecture
from hemifit.network.models import Model, get_chunk_views
from hemifit.network.optimizers import Optimizer, OptimizerState
from hemifit.network.vector_sums import CHUNK_SCHEMA, sum_chunks, to_chunks
from hemifit.session import ship_package, create_small_dataframe, spread
from hemifit.sources.workspace import materialize

# Layout of a sums vector: the gradient, followed by the loss and the row count.
_GRADIENT, _LOSS, _ROWS = slice(None, -2), -2, -1


def _partition_sums(
    batches: Iterable[pa.RecordBatch],
    architecture: Architecture,
    weight_sets: Sequence[np.ndarray],
    loss: str,
) -> np.ndarray:
    """Return the gradient sum, loss sum and row count of a partition's scaled rows for each weight set."""
    criterion = get_loss(loss)
    networks = [
        layers.get_layer_views(weights, architecture) for weights in weight_sets
    ]
    sums = np.zeros((len(networks), architecture.n_params + 2))
    gradient = np.empty(architecture.n_params)
    gradient_layers = layers.get_layer_views(gradient, architecture)
    for batch in batches:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        for start in range(0, len(matrix), layers.ROWS_PER_BLOCK):
            block = matrix[start : start + layers.ROWS_PER_BLOCK]
            for network, total in zip(networks, sums, strict=True):
                predictions, cache = layers.forward(network, block[:, :-1])
                error = predictions - block[:, -1]
                layers.backward(network, cache, criterion.slope(error), gradient_layers)
                total[_GRADIENT] += gradient
                total[_LOSS] += criterion.of_array(error).sum()
                total[_ROWS] += len(block)
    return sums


def mean_gradient(
    df: DataFrame, model: Model, features: Sequence[str], loss: str = "smooth_l1"
) -> DataFrame:
    """Compute the gradient of the mean loss over finite rows with respect to each parameter (``cell``)."""
    get_loss(loss)
    ship_package(df.sparkSession)
    architecture = model.architecture
    broadcast_weights = df.sparkSession.sparkContext.broadcast(model.weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (total,) = _partition_sums(
            batches, architecture, [broadcast_weights.value.astype(np.float64)], loss
        )
        if total[_ROWS]:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "layer": layer,
                        "kind": kind,
                        "chunk": chunk,
                        "n": total[_ROWS],
                        "sums": sums,
                    }
                    for (layer, kind, chunk), sums in get_chunk_views(
                        total[_GRADIENT], architecture
                    ).items()
                ]
            )

    return (
        model.in_scaled_units(df, features)
        .select(*features, TARGET)
        .mapInArrow(
            sum_partition,
            "layer bigint, kind string, chunk bigint, n double, sums array<double>",
        )
        .selectExpr(
            "int(layer)", "kind", "int(chunk)", "n", "posexplode(sums) AS (cell, total)"
        )
        .groupBy("layer", "kind", "chunk", "cell")
        .agg((F.sum("total") / F.sum("n")).alias("gradient"))
    )


def trace_descent(
    df: DataFrame,
    model: Model,
    features: Sequence[str],
    optimizers: Sequence[Optimizer],
    steps: int,
    loss: str = "smooth_l1",
) -> DataFrame:
    """Return each optimizer's mean loss over finite rows after 0..``steps`` steps, sharing one scan per step."""
    get_loss(loss)
    scaled_df = materialize(
        model.in_scaled_units(spread(df, "row_id"), features).select(*features, TARGET)
    )
    n_partitions = scaled_df.rdd.getNumPartitions()
    states = [
        OptimizerState.starting_at(model.weights.astype(np.float64)) for _ in optimizers
    ]
    history = []
    for step in range(steps + 1):
        sums = _global_sums(
            scaled_df,
            n_partitions,
            model.architecture,
            [state.weights for state in states],
            loss,
        )
        for index, total in sums.items():
            history.append(
                {
                    "optimizer": optimizers[index].kind,
                    "step": step,
                    "loss": total[_LOSS] / total[_ROWS],
                }
            )
            optimizers[index].step(states[index], total[_GRADIENT] / total[_ROWS])
    return create_small_dataframe(
        df.sparkSession, history, "optimizer string, step int, loss double"
    )


def _global_sums(
    scaled_df: DataFrame,
    n_partitions: int,
    architecture: Architecture,
    weight_sets: list[np.ndarray],
    loss: str,
) -> dict[int, np.ndarray]:
    """Aggregate the sums across partitions, keyed by weight set index. Empty input yields an empty dict."""
    ship_package(scaled_df.sparkSession)
    broadcast_weights = scaled_df.sparkSession.sparkContext.broadcast(weight_sets)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, total in enumerate(
            _partition_sums(batches, architecture, broadcast_weights.value, loss)
        ):
            if total[_ROWS]:
                yield from to_chunks(
                    index, TaskContext.get().partitionId(), [("sums", total)]
                )

    try:
        chunks_df = scaled_df.mapInArrow(sum_partition, CHUNK_SCHEMA)
        sums = sum_chunks(
            chunks_df, n_partitions, sum(weights.nbytes for weights in weight_sets)
        )
    finally:
        broadcast_weights.destroy()
    return {index: np.asarray(vectors["sums"]) for index, vectors in sums.items()}
