"""Tests for checkpoint loading and scoring against a reference network implementation."""

import math
from dataclasses import replace

import numpy as np
import pytest

from hemifit.functions.scalers import Scaler
from hemifit.network import models
from hemifit.network.checkpoints import CheckpointStore
from hemifit.network.models import CheckpointError, read_model
from hemifit.operators.points import get_points_at_factor
from hemifit.plans.streams.jobs import stream_score_samples
from hemifit.plans.surfaces import jobs as surfaces
from tests import by_hand
from tests.support import (
    assert_same_rows,
    finite_rows,
    read_records,
    read_table,
    write_tables,
)

ANGLES = ["zen", "azi", "ufac"]


def direction(zen, azi):
    return np.column_stack(
        [np.sin(zen) * np.cos(azi), np.sin(zen) * np.sin(azi), np.cos(zen)]
    )


def expected_scores(folder):
    rows = read_records(folder, "feature_rows")
    for network in by_hand.load_networks(folder, stage="final"):
        for row in (
            row for row in rows if row["feature_set"] == network.card["feature_set"]
        ):
            is_valid = by_hand.is_valid_feature_vector(
                row["features"], network.card["n_inputs"]
            )
            yield {
                "model_id": network.card["model_id"],
                "row_id": row["row_id"],
                "output": network.outputs([row["features"]])[0] if is_valid else None,
                "prediction": (
                    network.predictions([row["features"]])[0] if is_valid else None
                ),
            }


def test_streaming_scores_match_reference(spark, any_dir):
    (network,) = by_hand.load_networks(any_dir, model_name="X3_standardScaler")
    expected = []
    for row in read_records(any_dir, "samples"):
        features = [row[name] for name in ANGLES]
        prediction = (
            network.predictions([features])[0]
            if by_hand.is_valid_feature_vector(features, 3)
            else None
        )
        residual = (
            row["f_1"] - prediction
            if by_hand.is_valid_feature_vector([row["f_1"], prediction], 2)
            else None
        )
        expected.append(
            {"row_id": row["row_id"], "prediction": prediction, "residual": residual}
        )
    assert_same_rows(stream_score_samples(spark, any_dir), expected)


def test_surface_and_scene_cover_full_grid(spark, tiny_dir):
    (network,) = by_hand.load_networks(tiny_dir, model_name="X3_standardScaler")
    j, i = np.divmod(np.arange(250_000), 500)
    zen = np.pi / 2 * i / 499
    azi = 2 * np.pi * j / 499
    radius = np.array(
        network.predictions(
            np.column_stack([zen, azi, np.full_like(zen, 100)]).tolist()
        )
    )
    surface = (
        surfaces.predict_surface(spark, tiny_dir).toPandas().sort_values(["j", "i"])
    )
    np.testing.assert_allclose(
        surface, np.column_stack([i, j, zen, azi, radius]), atol=1e-9
    )

    scene = (
        surfaces.scatter_surface_scene(spark, tiny_dir)
        .toPandas()
        .sort_values("point_id")
        .set_index("series")
    )
    measured = by_hand.read_valid_samples(tiny_dir, "training").query("ufac == 100")
    for series, ids, r, unit_vectors in (
        ("pred", np.arange(250_000), radius, direction(zen, azi)),
        (
            "true",
            measured.row_id,
            measured.f_1.to_numpy(),
            direction(measured.zen, measured.azi),
        ),
    ):
        np.testing.assert_allclose(
            scene.loc[series],
            np.column_stack([ids, r, r[:, None] * unit_vectors]),
            atol=1e-9,
        )


def test_surface_is_computed_per_factor_level(spark, any_dir):
    (network,) = by_hand.load_networks(any_dir, model_name="X4_standardScaler")
    zen, azi = np.meshgrid(np.linspace(0, np.pi / 2, 20), np.linspace(0, 2 * np.pi, 20))
    expected = []
    for level, rows in finite_rows(read_table(any_dir, "samples"), ["ufac"]).groupby(
        "ufac"
    ):
        r = network.predictions(
            [
                [*unit_vector, level]
                for unit_vector in direction(zen.ravel(), azi.ravel())
            ]
        )
        measured = finite_rows(rows, ["f_1"]).f_1
        predicted_stats = {"r_min": min(r), "r_mean": np.mean(r), "r_max": max(r)}
        measured_range = {
            "measured_min": min(measured, default=None),
            "measured_max": max(measured, default=None),
        }
        expected.append({"ufac": level, **predicted_stats, **measured_range})
    assert_same_rows(surfaces.surface_by_factor(spark, any_dir, size=20), expected)


@pytest.mark.parametrize(
    ("dropped", "message"),
    [("ufac", "factor"), ("azi", "direction"), ("f_1", "target")],
)
def test_points_require_factor_direction_and_target_columns(spark, dropped, message):
    df = spark.createDataFrame(
        [], "zen double, azi double, x double, y double, ufac double, f_1 double"
    )
    with pytest.raises(ValueError, match=message):
        get_points_at_factor(df.drop(dropped))


@pytest.mark.parametrize(
    "damage", [*(f"draft{i}" for i in range(5)), "tapered", "weightless", "absent"]
)
def test_invalid_checkpoints_fail_to_load(spark, awkward_dir, damage):
    with pytest.raises(CheckpointError, match=f"X3_None_{damage}"):
        read_model(spark, awkward_dir, f"X3_None_{damage}")


@pytest.mark.parametrize("job", [surfaces.predict_surface, stream_score_samples])
@pytest.mark.parametrize(
    "flaw",
    [{"x_scalers": []}, {"y_scaler": None}, {"y_scaler": {"center": 1.0}}, {"nhu": 4}],
)
def test_jobs_reject_invalid_model_before_processing_rows(
    spark, awkward_dir, tmp_path, job, flaw
):
    metadata = {
        **by_hand.load_networks(awkward_dir, model_name="X3_standardScaler")[0].card,
        **flaw,
    }
    weights = read_records(awkward_dir, "model_weights")
    with pytest.raises(CheckpointError):
        job(
            spark,
            write_tables(
                tmp_path,
                models=[metadata],
                model_weights=weights,
                feature_rows=[],
                samples=[],
            ),
        )


def test_save_overwrites_only_checkpoint_with_same_model_id(
    spark, awkward_dir, tmp_path
):
    store = CheckpointStore(spark, f"{tmp_path}/new/folder")
    small_model, large_model = (
        read_model(spark, awkward_dir, f"{name}_standardScaler")
        for name in ("X3", "X4")
    )
    replacement = replace(
        small_model, model_id=large_model.model_id, y_scaler=Scaler(1.0, 2.0, 0.5)
    )
    for model in (small_model, large_model, replacement):
        store.save(model)
    for model in (small_model, replacement):
        loaded = store.load(model.model_id)
        assert repr(loaded) == repr(model)
        np.testing.assert_array_equal(loaded.weights, model.weights)
    metadata_df, weights_df = store.load_all()
    assert (metadata_df.count(), weights_df.count()) == (
        2,
        2 * len(small_model.chunks()),
    )
    assert list(
        tmp_path.glob(f"new/folder/*/model_id={small_model.model_id}/*.parquet")
    )


def test_loading_missing_checkpoint_raises(spark, tmp_path):
    with pytest.raises(CheckpointError, match="no checkpoint of model 7"):
        CheckpointStore(spark, str(tmp_path)).load(7)
