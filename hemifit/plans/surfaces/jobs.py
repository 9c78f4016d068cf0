"""Jobs that convert measured and predicted responses to points and surfaces over the hemisphere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from hemifit.functions.geometry import direction_angles
from hemifit.functions.naming import FACTOR, NAMED_LAYOUTS, TARGET
from hemifit.functions.numeric import all_finite, finite, is_finite
from hemifit.network import scoring
from hemifit.network.models import read_model
from hemifit.operators import points
from hemifit.operators.reshape import array_to_columns
from hemifit.session import union_all
from hemifit.sources import samples
from hemifit.sources.inputs import read_input, read_inputs
from hemifit.sources.reports import save_report
from hemifit.sources.workspace import output_folder


def _to_feature_columns(feature_rows: DataFrame, feature_set: str) -> DataFrame:
    """Expand a feature set's arrays into named columns, keeping only finite arrays of the expected length."""
    feature_names = NAMED_LAYOUTS[feature_set]
    is_valid = (
        (col("feature_set") == feature_set)
        & (F.size("features") == len(feature_names))
        & all_finite("features")
    )
    return feature_rows.filter(is_valid).select(
        "feature_set", "row_id", *array_to_columns("features", feature_names)
    )


def factor_slice_points(
    spark: SparkSession, data_dir: str, factor: float = points.DEFAULT_FACTOR
) -> DataFrame:
    """Convert labelled rows at one factor level to 3-D points, for both the angle and vector feature sets."""
    feature_rows, target_rows = read_inputs(
        spark, data_dir, "feature_rows", "target_rows"
    )
    labelled_dfs = [
        _to_feature_columns(feature_rows, name).join(target_rows, "row_id")
        for name in NAMED_LAYOUTS
    ]
    output_cols = ["feature_set", "row_id", "r", "px", "py", "pz"]
    return union_all(
        points.get_points_at_factor(df, factor).select(*output_cols)
        for df in labelled_dfs
    )


def vector_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zenith and azimuth from the vector feature set so that its rows can be plotted by angle."""
    vectors = _to_feature_columns(read_input(spark, data_dir, "feature_rows"), "X4")
    return vectors.select("row_id", *direction_angles("x", "y", "z"), FACTOR)


def multi_radius_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's measured (series 1) and predicted (series 2) point clouds over the same directions."""
    radii = [col(TARGET), samples.original_prediction()]
    return points.build_point_clouds(
        read_input(spark, data_dir, "scored_rows"), ["run_id", "row_no"], radii
    )


def predict_surface(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor: float = points.DEFAULT_FACTOR,
) -> DataFrame:
    """Predict the response on a 500 by 500 grid of directions and save it as the model's ``surface`` report."""
    model = read_model(spark, data_dir, samples.ANGLE_MODEL)
    surface = scoring.predict_directions(
        points.build_hemisphere_grid(spark, factor), model
    )
    report = surface.select("i", "j", "zen", "azi", "r")
    return save_report(
        report, output_folder(spark, output_dir), "surface", model.model_name
    )


def surface_by_factor(
    spark: SparkSession, data_dir: str, size: int = points.GRID_SIZE
) -> DataFrame:
    """Predict a surface for each measured factor level and compare the predicted and measured ranges."""
    measurements = read_input(spark, data_dir, "samples").filter(is_finite(FACTOR))
    levels = measurements.groupBy(FACTOR).agg(
        F.min(finite(TARGET)).alias("measured_min"),
        F.max(finite(TARGET)).alias("measured_max"),
    )
    model = read_model(spark, data_dir, samples.VECTOR_MODEL)
    surfaces = scoring.predict_directions(
        points.build_hemisphere_grids(levels, size), model
    )
    ranges = surfaces.groupBy(*levels.columns).agg(
        F.min("r").alias("r_min"), avg("r").alias("r_mean"), F.max("r").alias("r_max")
    )
    return ranges.select(
        FACTOR, "r_min", "r_mean", "r_max", "measured_min", "measured_max"
    )


def scatter_surface_scene(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factor: float = points.DEFAULT_FACTOR,
) -> DataFrame:
    """Save a 3-D ``scene`` report with the training points and predicted surface for one factor level."""
    model = read_model(spark, data_dir, samples.ANGLE_MODEL)
    train_df = samples.filter_by_folder(
        read_input(spark, data_dir, "samples"), samples.TRAINING
    )
    scene = scoring.scene(train_df, model, factor)
    return save_report(
        scene, output_folder(spark, output_dir), "scene", model.model_name
    )
