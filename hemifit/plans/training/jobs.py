"""Jobs that train networks on the measurements and feature matrices."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hemifit.functions.naming import ANGLE_FEATURES, TARGET
from hemifit.functions.randomness import stable_id
from hemifit.network import gradients
from hemifit.network.architecture import Architecture
from hemifit.network.checkpoints import CheckpointStore
from hemifit.network.local_steps import TrainingConfig
from hemifit.network.models import read_model
from hemifit.network.optimizers import OPTIMIZERS, Optimizer, OptimizerState
from hemifit.network.resuming import train_resumably
from hemifit.network.scoring import against_baseline, predict
from hemifit.network.shards import (
    EXPERIMENT_SCHEDULE,
    Schedule,
    pack_shards,
    pack_dataset,
)
from hemifit.network.training import HISTORY_SCHEMA, Run, train
from hemifit.operators.datasets import FEATURE_WIDTHS, Dataset, split_all_sets
from hemifit.operators.scaling import NORMALIZATIONS
from hemifit.session import run_concurrently, create_small_dataframe
from hemifit.sources import samples
from hemifit.sources.inputs import METRIC_COLUMNS, read_input, read_inputs
from hemifit.sources.tables import save_table
from hemifit.sources.workspace import materialize, output_folder

LEARNING_RATE = 1e-3
# Every loss with Adam, then the other optimizers with the default loss.
TRAINING_CHOICES = (
    ("adam", "smooth_l1"),
    ("adam", "huber"),
    ("adam", "mse"),
    ("adam", "mae"),
    ("sgd", "smooth_l1"),
    ("rmsprop", "smooth_l1"),
)
# Every feature set with standard scaling, then the vector feature set with the other normalizations.
INPUT_CHOICES = (
    *((feature_set, "standardScaler") for feature_set in FEATURE_WIDTHS),
    *(
        ("X4", normalization)
        for normalization in NORMALIZATIONS
        if normalization != "standardScaler"
    ),
)


def _small_network_recipe(
    n_inputs: int, dropout: float, optimizer: str = "adam", loss: str = "smooth_l1"
) -> TrainingConfig:
    """Configure two 64-unit hidden layers and 20 epochs: fast to train, but sufficient to compare configurations."""
    architecture = Architecture(n_inputs, nhl=2, nhu=64, dropout=dropout)
    return TrainingConfig(
        architecture, Optimizer(optimizer, LEARNING_RATE), loss, epochs=20
    )


def _read_valid_samples(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return samples.filter_valid_samples(read_input(spark, data_dir, "samples"), folder)


def _load_presplit_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Load the measurements, split by source folder and standardized with training set statistics."""
    train_df = _read_valid_samples(spark, data_dir, samples.TRAINING).withColumn(
        "split", lit("train")
    )
    val_df = _read_valid_samples(spark, data_dir, samples.HELD_OUT).withColumn(
        "split", lit("val")
    )
    return Dataset.fitted(
        train_df.unionByName(val_df), samples.FEATURE_SET, "standardScaler"
    )


def loss_gradient(
    spark: SparkSession, data_dir: str, model_name: str = samples.ANGLE_MODEL
) -> DataFrame:
    """Compute the mean loss gradient over the training set for every parameter of a saved model."""
    train_df = _read_valid_samples(spark, data_dir, samples.TRAINING)
    return gradients.mean_gradient(
        train_df, read_model(spark, data_dir, model_name), ANGLE_FEATURES
    )


def optimizer_steps(
    spark: SparkSession,
    data_dir: str,
    kinds: tuple[str, ...] = OPTIMIZERS,
    steps: int = 5,
) -> DataFrame:
    """Run full-batch steps with each optimizer, starting from the saved angle model, and record the loss."""
    optimizers = [
        Optimizer(kind, learning_rate=1e-4, weight_decay=1e-5) for kind in kinds
    ]
    train_df = _read_valid_samples(spark, data_dir, samples.TRAINING)
    model = read_model(spark, data_dir, samples.ANGLE_MODEL)
    return gradients.trace_descent(train_df, model, ANGLE_FEATURES, optimizers, steps)


def train_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: TrainingConfig | None = None,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Train a network on all training measurements and validate it after each epoch.

    Saves per-epoch metrics to ``history``, and the best epoch's weights and the scalers to ``checkpoints``.
    """
    output_cols = ["epoch", "n_train", "n_val", *METRIC_COLUMNS, "is_best"]
    dataset = _load_presplit_dataset(spark, data_dir)
    if not dataset.has_train_rows:
        return create_small_dataframe(spark, [], HISTORY_SCHEMA).select(*output_cols)
    recipe = recipe or _small_network_recipe(len(dataset.features), dropout=0.1)
    run = Run(
        recipe,
        pack_dataset(
            dataset, [recipe.batch_size], schedule, recipe.architecture.n_params
        ),
    )
    train([run])
    output_dir = output_folder(spark, output_dir)
    CheckpointStore(spark, f"{output_dir}/checkpoints").save(
        run.best_model("measurements", dataset)
    )
    return save_table(run.history_frame(), f"{output_dir}/history").select(*output_cols)


def resume_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 10,
    pause_after: int = 5,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Continue training the saved angle model, restarting partway through, and score the held-out set.

    Training state is saved to ``progress`` after each epoch. The result is saved as a new model in ``checkpoints``.
    """
    output_dir = output_folder(spark, output_dir)
    base_model = read_model(spark, data_dir, samples.ANGLE_MODEL)
    train_df = base_model.in_scaled_units(
        _read_valid_samples(spark, data_dir, samples.TRAINING), ANGLE_FEATURES
    )
    shards = pack_shards(
        train_df,
        train_df.limit(0),
        ANGLE_FEATURES,
        schedule=schedule,
        n_params=base_model.architecture.n_params,
    )
    config = TrainingConfig(
        replace(base_model.architecture, dropout=0.0),
        Optimizer("adam", LEARNING_RATE),
        "huber",
        epochs=epochs,
    )
    model_name = f"{base_model.model_name}_continued"
    new_model = replace(
        base_model, model_id=stable_id(model_name), model_name=model_name
    )
    if shards.n_train:
        # The second run resumes from the first run's checkpoint; no in-memory training state is shared.
        for stop_epoch in (pause_after, epochs):
            run = Run(config, shards, OptimizerState.starting_at(base_model.weights))
            train_resumably(run, f"{output_dir}/progress", stop_epoch)
        save_table(run.history_frame(), f"{output_dir}/history")
        new_model = replace(new_model, weights=np.asarray(run.state.weights))
    store = CheckpointStore(spark, f"{output_dir}/checkpoints")
    store.save(new_model)

    held_out_df = _read_valid_samples(spark, data_dir, samples.HELD_OUT)
    for column, model in (
        ("old_prediction", base_model),
        ("new_prediction", store.load(new_model.model_id)),
    ):
        held_out_df = predict(held_out_df, model, ANGLE_FEATURES).withColumnRenamed(
            "prediction", column
        )
    return held_out_df.select("row_id", TARGET, "old_prediction", "new_prediction")


def compare_training_choices(
    spark: SparkSession, data_dir: str, schedule: Schedule = Schedule()
) -> DataFrame:
    """Train the same network with each optimizer and loss in shared Spark jobs, and compare validation errors."""
    schema = "optimizer string, loss string, n_val bigint, best_epoch int, val_mae double, baseline_mae double"
    dataset = _load_presplit_dataset(spark, data_dir)
    if not dataset.has_train_rows:
        return create_small_dataframe(spark, [], schema)
    configs = [
        _small_network_recipe(len(dataset.features), 0.1, *choice)
        for choice in TRAINING_CHOICES
    ]
    shards = pack_dataset(
        dataset, schedule=schedule, n_params=configs[0].architecture.n_params
    )
    runs = [Run(config, shards) for config in configs]
    train(runs)

    def evaluate_run(run: Run) -> dict:
        metrics = against_baseline(dataset, "val", run.best_model("candidate", dataset))
        run_info = {
            "optimizer": run.recipe.optimizer.kind,
            "loss": run.recipe.loss,
            "best_epoch": run.best_epoch,
        }
        return {
            **run_info,
            "n_val": metrics.n,
            "val_mae": metrics.mae,
            "baseline_mae": metrics.baseline_mae,
        }

    return create_small_dataframe(
        spark,
        run_concurrently(spark, [partial(evaluate_run, run) for run in runs]),
        schema,
    )


def compare_input_choices(
    spark: SparkSession, data_dir: str, schedule: Schedule = EXPERIMENT_SCHEDULE
) -> DataFrame:
    """Train the same network on each feature set and normalization in shared Spark jobs, and compare test errors."""
    schema = "feature_set string, normalization string, n_test bigint, test_mae double, baseline_mae double"
    split_df = materialize(
        split_all_sets(*read_inputs(spark, data_dir, "feature_rows", "target_rows"))
    )

    def prepare_run(feature_set: str, normalization: str) -> tuple[Dataset, Run] | None:
        n_features = FEATURE_WIDTHS[feature_set]
        dataset = Dataset.from_arrays(split_df, feature_set, n_features, normalization)
        if not dataset.has_train_rows:
            return None
        config = _small_network_recipe(n_features, 0.0)
        return dataset, Run(
            config,
            pack_dataset(
                dataset, schedule=schedule, n_params=config.architecture.n_params
            ),
        )

    def evaluate_run(dataset: Dataset, run: Run) -> dict:
        metrics = against_baseline(
            dataset, "test", run.best_model("candidate", dataset)
        )
        run_info = {
            "feature_set": dataset.feature_set,
            "normalization": dataset.normalization,
        }
        return {
            **run_info,
            "n_test": metrics.n,
            "test_mae": metrics.mae,
            "baseline_mae": metrics.baseline_mae,
        }

    candidates = list(
        filter(
            None,
            run_concurrently(
                spark, [partial(prepare_run, *choice) for choice in INPUT_CHOICES]
            ),
        )
    )
    train([run for _, run in candidates])
    return create_small_dataframe(
        spark,
        run_concurrently(spark, [partial(evaluate_run, *pair) for pair in candidates]),
        schema,
    )
