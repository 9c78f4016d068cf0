"""Tests for data-parallel training: sharding, metric tracking, reproducibility and held-out accuracy."""

import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from hemifit.functions.randomness import stable_id
from hemifit.network import layers, shards
from hemifit.network.architecture import Architecture
from hemifit.network.checkpoints import CheckpointStore
from hemifit.network.local_steps import TrainingTask, TrainingConfig
from hemifit.network.optimizers import Optimizer
from hemifit.network.shards import Schedule
from hemifit.plans.training import jobs
from hemifit.sources.tables import OverwriteTable
from tests import by_hand
from tests.awkward_tables import FEATURE_SET_WIDTHS
from tests.support import assert_same_rows

FEATURES = ["a", "b"]
RECIPE = TrainingConfig(
    Architecture(2, nhl=2, nhu=16, dropout=0.1),
    Optimizer("adam", 0.01, 1e-5),
    batch_size=32,
    epochs=4,
)


def make_nonlinear_data(n, seed):
    a, b = np.random.default_rng(seed).normal(size=(2, n)).astype(np.float32)
    return pd.DataFrame(
        {"row_id": np.arange(n) * 11, "a": a, "b": b, "f_1": np.abs(a) - b / 2}
    ).astype(dict.fromkeys([*FEATURES, "f_1"], float))


TRAIN = make_nonlinear_data(9000, 0)
VAL = make_nonlinear_data(2300, 1)


def packed(
    spark, train_rows=TRAIN, val_rows=VAL, num_partitions=3, schedule=Schedule()
):
    dfs = [
        spark.createDataFrame(rows).repartition(num_partitions)
        for rows in (train_rows, val_rows)
    ]
    return shards.pack_shards(*dfs, FEATURES, (32, 512), schedule)


@pytest.fixture(scope="module")
def four_shards(spark):
    return packed(spark)


@pytest.fixture(scope="module")
def one_shard(spark):
    return packed(spark, TRAIN[:900], schedule=Schedule(workers=1))


@pytest.fixture(params=["one_shard", "four_shards"])
def any_shards(request):
    return request.getfixturevalue(request.param)


def build_network_from_weights(weights, architecture=RECIPE.architecture):
    network = by_hand.Network({"nhl": architecture.nhl}, [])
    for index, layer in enumerate(
        layers.get_layer_views(weights.astype(float), architecture)
    ):
        network.tensors |= {
            (index, "weight"): layer.weight,
            (index, "bias"): layer.bias[None],
        }
    return network


def compute_expected_metrics(weights, rows):
    output = build_network_from_weights(weights).activations(rows[FEATURES].to_numpy())[
        -1
    ][:, 0]
    return by_hand.epoch_metrics(rows.f_1.to_numpy(), output, RECIPE.batch_size)


def assert_same_run(actual, expected):
    for left, right in zip(
        [*actual.state, actual.best_weights], [*expected.state, expected.best_weights]
    ):
        np.testing.assert_array_equal(left, right)
    assert [record | {"minutes": 0} for record in actual.history] == [
        r | {"minutes": 0} for r in expected.history
    ]


def test_shards_contain_each_row_once_and_preserve_validation_order(four_shards):
    batch = (
        four_shards.scan(0, with_val=True)
        .toArrow()
        .sort_by("shard")
        .combine_chunks()
        .to_batches()[0]
    )
    unpacked = [
        shards.unpack_shard(batch, row_index, len(FEATURES))
        for row_index in range(len(batch))
    ]
    assert [len(shard.val) for shard in unpacked] == [1024, 1024, 252, 0]
    train_rows = np.concatenate([shard.train for shard in unpacked])
    assert sorted(train_rows.tolist()) == sorted(
        TRAIN[[*FEATURES, "f_1"]].to_numpy().tolist()
    )
    np.testing.assert_array_equal(
        np.concatenate([shard.val for shard in unpacked]), VAL[[*FEATURES, "f_1"]]
    )


@pytest.mark.parametrize("kind", ["adam", "sgd", "rmsprop"])
@pytest.mark.parametrize(
    "cuts", [(1100, 2252, 3400), (5, 5, 70)], ids=["long", "short"]
)
def test_stacked_shards_share_forward_passes_and_match_per_shard_results(
    kind, cuts, monkeypatch
):
    matrix = TRAIN[[*FEATURES, "f_1"]].to_numpy(np.float32)
    input_shards = [
        shards.Shard(index, rows, matrix[:0])
        for index, rows in enumerate(np.split(matrix, cuts)[:-1])
    ]
    task = TrainingTask(
        replace(RECIPE, optimizer=Optimizer(kind, 0.01, 1e-5)), None, 1, 1000.0
    )
    per_shard_results = dict(
        result for shard in input_shards for result in task.carry_out([shard])
    )
    original_forward = layers.forward
    input_shapes = []
    monkeypatch.setattr(
        layers,
        "forward",
        lambda *args: input_shapes.append(args[1].shape) or original_forward(*args),
    )
    np.testing.assert_equal(dict(task.carry_out(input_shards)), per_shard_results)
    assert sum(math.prod(shape[:-1]) for shape in input_shapes) == cuts[-1]
    assert input_shapes.count((3, RECIPE.batch_size, 2)) == cuts[0] // RECIPE.batch_size


@pytest.mark.parametrize(
    ("build", "choices"),
    [
        (lambda: replace(RECIPE, loss="hinge"), "smooth_l1, huber, mse, mae"),
        (lambda: Optimizer("Adamw"), "adam, sgd, rmsprop"),
        (lambda: Architecture(2, 1, 8, "tapered"), "constant, downward, upward"),
    ],
)
def test_unknown_choices_are_rejected(build, choices):
    with pytest.raises(ValueError, match=choices):
        build()


def test_train_network_learns_and_checkpoints_best_epoch(spark, data_dir, tmp_path):
    history = (
        jobs.train_network(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("epoch")
        .sort_index()
    )
    held_out = by_hand.read_valid_samples(data_dir, "test_validation")
    assert list(history.index) == list(range(1, 21))
    assert np.isfinite(history.astype(float)).all(axis=None)
    assert list(history.index[history.is_best]) == [history.val_loss.idxmin()]
    best = history[history.is_best].iloc[0]
    assert (best.n_train, best.n_val) == (
        len(by_hand.read_valid_samples(data_dir, "training")),
        len(held_out),
    )
    assert best.val_nmae <= 35

    model = CheckpointStore(spark, f"{tmp_path}/checkpoints").load(
        stable_id("measurements")
    )
    network = by_hand.Network(model.card(), model.chunks())
    outputs = network.outputs(held_out[["zen", "azi", "ufac"]].to_numpy())
    for name, value in by_hand.epoch_metrics(
        network.scaled_targets(held_out.f_1), outputs
    ).items():
        assert best[f"val_{name}"] == pytest.approx(value, rel=1e-3)
    saved_row = OverwriteTable(spark, f"{tmp_path}/history").read().first()
    assert saved_row.n_params == 4481 and saved_row.training_minutes > 0


def test_resumed_training_improves_on_stored_model(spark, data_dir):
    resumed_df = jobs.resume_training(spark, data_dir)
    assert_same_rows(
        resumed_df,
        jobs.resume_training(spark, data_dir, pause_after=10),
        rel=0,
        margin=0,
    )
    rows = resumed_df.toPandas().sort_values("row_id")
    held_out = by_hand.read_valid_samples(data_dir, "test_validation")
    (stored_model,) = by_hand.load_networks(data_dir, model_name="X3_standardScaler")
    np.testing.assert_allclose(
        rows.old_prediction,
        stored_model.predictions(held_out[["zen", "azi", "ufac"]].to_numpy()),
    )
    assert (rows.new_prediction - rows.f_1).abs().mean() <= 0.9 * (
        rows.old_prediction - rows.f_1
    ).abs().mean()


def test_every_optimizer_and_loss_beats_mean_baseline(spark, data_dir):
    results = (
        jobs.compare_training_choices(spark, data_dir)
        .toPandas()
        .set_index(["optimizer", "loss"])
    )
    train_rows, held_out = (
        by_hand.read_valid_samples(data_dir, name)
        for name in ("training", "test_validation")
    )
    assert list(results.index) == list(jobs.TRAINING_CHOICES)
    np.testing.assert_allclose(
        results.baseline_mae, (held_out.f_1 - train_rows.f_1.mean()).abs().mean()
    )
    assert (results.val_mae <= 0.75 * results.baseline_mae).all()
    assert results.val_mae["adam", "huber"] == pytest.approx(
        results.val_mae["adam", "smooth_l1"]
    )


def test_every_scaled_feature_set_beats_mean_baseline(spark, data_dir):
    rows = jobs.compare_input_choices(spark, data_dir).collect()
    assert len(rows) == 8
    for row in rows:
        splits = by_hand.read_rows_by_split(
            data_dir, row.feature_set, FEATURE_SET_WIDTHS[row.feature_set]
        )
        baseline_errors = (
            splits["test"].iloc[:, -1] - splits["train"].iloc[:, -1].mean()
        ).abs()
        assert (row.n_test, row.baseline_mae) == (
            len(baseline_errors),
            pytest.approx(baseline_errors.mean()),
        )
        assert row.test_mae <= 0.75 * row.baseline_mae or row.normalization == "None"


def test_training_on_measurements_excludes_only_invalid_rows(spark, awkward_dir):
    train_rows, held_out = (
        by_hand.read_valid_samples(awkward_dir, name)
        for name in ("training", "test_validation")
    )
    config = replace(RECIPE, architecture=Architecture(3, nhl=1, nhu=8))
    history = jobs.train_network(spark, awkward_dir, recipe=config).toPandas()
    assert set(zip(history.n_train, history.n_val)) == {
        (len(train_rows), len(held_out))
    }
    assert np.isfinite(history.astype(float)).all(axis=None)

    resumed = jobs.resume_training(
        spark, awkward_dir, epochs=2, pause_after=1
    ).toPandas()
    assert sorted(resumed.row_id) == list(held_out.row_id)
    assert np.isfinite(resumed.new_prediction).all()

    comparison = jobs.compare_training_choices(spark, awkward_dir).toPandas()
    np.testing.assert_allclose(
        comparison.baseline_mae,
        [(held_out.f_1 - train_rows.f_1.mean()).abs().mean()] * 6,
    )
    assert np.isfinite(comparison.val_mae).all()


def test_training_on_matrices_excludes_only_invalid_rows(spark, awkward_dir):
    rows = jobs.compare_input_choices(spark, awkward_dir).collect()
    assert [row[:2] for row in rows] == list(jobs.INPUT_CHOICES)
    for row in rows:
        splits = by_hand.read_rows_by_split(
            awkward_dir, row.feature_set, FEATURE_SET_WIDTHS[row.feature_set]
        )
        assert row.n_test == len(splits["test"])
        assert math.isfinite(row.test_mae)
