"""Naive single-machine reference implementations of the numerical routines, based on textbook formulas."""

import hashlib
import math

import numpy as np
import pandas as pd

from tests.support import MEASURES, finite_rows, read_records, read_table


def yeo_johnson(value, lam):
    if lam is None:
        return value
    if value >= 0:
        return math.log(value + 1) if lam == 0 else ((value + 1) ** lam - 1) / lam
    return (
        -math.log(1 - value)
        if lam == 2
        else -((1 - value) ** (2 - lam) - 1) / (2 - lam)
    )


def scale(value, scaler):
    return (yeo_johnson(value, scaler["lam"]) - scaler["center"]) / scaler["spread"]


def unscale(scaled, scaler):
    transformed = scaled * scaler["spread"] + scaler["center"]
    lam = scaler["lam"]
    if lam is None:
        return transformed
    sign, power = (1, lam) if transformed >= 0 else (-1, 2 - lam)
    if power == 0:
        return sign * (math.exp(abs(transformed)) - 1)
    base = 1 + power * abs(transformed)
    return sign * (base ** (1 / power) - 1) if base > 0 else None


def huber(error):
    return np.where(np.abs(error) < 1, error**2 / 2, np.abs(error) - 0.5)


def epoch_metrics(y_true, y_pred, batch_size=64):
    error = y_pred - y_true
    batches = [
        slice(start, start + batch_size) for start in range(0, len(y_true), batch_size)
    ]
    return {
        "loss": np.mean([huber(error[b]).mean() for b in batches]),
        "acc": 100 * np.mean(np.abs(error) < 0.1),
        "smape": np.mean(
            [
                np.mean(200 * abs(error[b]) / (abs(y_pred[b]) + abs(y_true[b])))
                for b in batches
            ]
        ),
        "nmae": np.mean(
            [100 * abs(error[b]).mean() / abs(y_true[b]).mean() for b in batches]
        ),
        "mse": np.mean([np.mean(error[b] ** 2) for b in batches]),
        "r2": 1 - np.mean(error**2) / y_true.var(),
    }


class Network:
    """A saved model represented as a dictionary of tensors keyed by layer and kind."""

    def __init__(self, card, chunks):
        self.card, rows = card, {}
        for chunk in sorted(chunks, key=lambda chunk: chunk["chunk"]):
            if chunk["model_id"] == card["model_id"]:
                rows.setdefault((chunk["layer"], chunk["kind"]), []).append(
                    chunk["cells"]
                )
        self.tensors = {
            key: np.array(cells, dtype=float) for key, cells in rows.items()
        }

    def scaled_inputs(self, features):
        return np.array(
            [list(map(scale, row, self.card["x_scalers"])) for row in features]
        )

    def scaled_targets(self, targets):
        return np.array([scale(value, self.card["y_scaler"]) for value in targets])

    def activations(self, inputs):
        values = [inputs]
        for layer in range(self.card["nhl"] + 1):
            pre_activation = (
                values[-1] @ self.tensors[layer, "weight"].T
                + self.tensors[layer, "bias"]
            )
            values.append(
                pre_activation
                if layer == self.card["nhl"]
                else np.maximum(pre_activation, 0)
            )
        return values

    def outputs(self, features):
        return self.activations(self.scaled_inputs(features))[-1][:, 0]

    def predictions(self, features):
        return [
            unscale(output, self.card["y_scaler"]) for output in self.outputs(features)
        ]

    def loss_and_gradient(self, inputs, targets):
        values = self.activations(inputs)
        error = values[-1][:, 0] - targets
        delta = np.clip(error, -1, 1)[:, None] / len(error)
        gradient = {}
        for layer in range(self.card["nhl"], -1, -1):
            gradient[layer, "weight"], gradient[layer, "bias"] = delta.T @ values[
                layer
            ], delta.sum(0, keepdims=True)
            delta = delta @ self.tensors[layer, "weight"] * (values[layer] > 0)
        return huber(error).mean(), gradient


def load_networks(folder, **filters) -> list[Network]:
    chunks = read_records(folder, "model_weights")
    return [
        Network(card, chunks)
        for card in read_records(folder, "models")
        if filters.items() <= card.items()
    ]


def read_valid_samples(folder, source_folder) -> pd.DataFrame:
    samples = read_table(folder, "samples").sort_values("row_id")
    return finite_rows(samples[samples.folder == source_folder], MEASURES)


def is_valid_feature_vector(features, width) -> bool:
    return len(features) == width and bool(
        np.isfinite(np.array(features, dtype=float)).all()
    )


def read_rows_by_split(folder, feature_set, width) -> dict[str, pd.DataFrame]:
    """Return a feature set's valid rows for each split, indexed by row id, with the target as the last column."""
    targets = {row["row_id"]: row["f_1"] for row in read_records(folder, "target_rows")}
    rows = {
        row["row_id"]: [*row["features"], targets.get(row["row_id"])]
        for row in read_records(folder, "feature_rows")
        if row["feature_set"] == feature_set
    }
    ids = [
        row_id
        for row_id, values in rows.items()
        if is_valid_feature_vector(values, width + 1)
    ]
    ids.sort(key=lambda row_id: hashlib.md5(f"{row_id}|42".encode()).hexdigest())
    table = pd.DataFrame([rows[row_id] for row_id in ids], index=ids)
    train_end = len(ids) * 7 // 10
    val_end = train_end + (len(ids) - train_end) // 3
    return {
        "train": table.iloc[:train_end],
        "val": table.iloc[train_end:val_end],
        "test": table.iloc[val_end:],
    }


def is_close_quantile(estimate, values, p, rank_error=0.001) -> bool:
    sorted_values, n = np.sort(values), len(values)
    min_rank = math.floor((p - rank_error) * n)
    max_rank = math.ceil((p + rank_error) * n) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def kernel_density(values, grid):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    distances = (np.asarray(grid)[:, None] - np.asarray(values)) / bandwidth
    return np.exp(-(distances**2) / 2).mean(axis=1) / (bandwidth * math.sqrt(math.tau))
