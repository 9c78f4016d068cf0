"""Jobs that fit scalers on training rows and apply them to all rows.

Fitted parameters are saved to ``scalers/<name>``. To invert the scaling, pass that table to
:func:`hemifit.operators.scaling.load_scalers` and the result to ``invert_scalers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemifit.functions.naming import TARGET
from hemifit.functions.numeric import is_finite
from hemifit.functions.scalers import scale, unscale
from hemifit.operators import scaling
from hemifit.operators.datasets import with_digest
from hemifit.operators.joins import cross_join_variants
from hemifit.operators.metrics import ACCURACY_MARGIN
from hemifit.operators.reshape import melt_array
from hemifit.operators.splitting import assign_splits_by_key
from hemifit.sources.inputs import read_input
from hemifit.sources.samples import MEASURES, TRAINING, filter_by_folder
from hemifit.sources.tables import save_table
from hemifit.sources.workspace import output_folder


def _save_fit(scaler_params: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return save_table(
        scaler_params,
        f"{output_folder(scaler_params.sparkSession, output_dir)}/scalers/{name}",
    )


def _fit_samples(
    samples: DataFrame, output_dir: str | None, normalization: str
) -> DataFrame:
    scaler_params = scaling.fit_columns(
        filter_by_folder(samples, TRAINING), MEASURES, normalization
    )
    return _save_fit(scaler_params, output_dir, normalization)


def _scale_samples(
    samples: DataFrame, output_dir: str | None, normalization: str
) -> DataFrame:
    scaler_params = _fit_samples(samples, output_dir, normalization)
    return scaling.apply_scalers(samples, scaling.load_scalers(scaler_params, MEASURES))


def scale_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize all measurements using the training set's mean and population standard deviation."""
    return _scale_samples(
        read_input(spark, data_dir, "samples"), output_dir, "standardScaler"
    )


def scale_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale all measurements using the training set's exact median and IQR, which are robust to outliers."""
    return _scale_samples(
        read_input(spark, data_dir, "samples"), output_dir, "robustScaler"
    )


def scale_min_max(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale all measurements so that the training rows span [0, 1]; other rows are not clipped."""
    return _scale_samples(
        read_input(spark, data_dir, "samples"), output_dir, "minMaxScaler"
    )


def scale_power(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a fitted power transform to make skewed measurements approximately normal, then standardize them."""
    return _scale_samples(
        read_input(spark, data_dir, "samples"), output_dir, "powerTransformer"
    )


def fit_power_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each column's maximum-likelihood Yeo-Johnson lambda and post-transform mean and standard deviation."""
    scaler_params = _fit_samples(
        read_input(spark, data_dir, "samples"), output_dir, "powerTransformer"
    )
    return scaler_params.select("column_name", "n", "lam", "center", "spread")


def robust_scaler_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the robust scaler in a single pass using approximate quartiles."""
    scaler_params = scaling.fit_robust_approx(
        filter_by_folder(read_input(spark, data_dir, "samples"), TRAINING), MEASURES
    )
    return scaler_params.select("column_name", "n", "q1", "center", "q3", "spread")


def scale_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    normalization: str = "standardScaler",
) -> DataFrame:
    """Scale feature vectors of any length element-wise, fitting on each feature set's training split."""
    df = assign_splits_by_key(
        with_digest(read_input(spark, data_dir, "feature_rows")),
        "digest",
        ["feature_set"],
    )
    df = df.withColumn("is_train", col("split") == "train")
    train_values = melt_array(df.filter("is_train"), ["feature_set"], "features")
    scaler_params = scaling.fit_groups(
        train_values, ["feature_set", "pos"], normalization
    )
    scaled = scaling.scale_arrays(
        df,
        _save_fit(scaler_params, output_dir, "feature_vectors"),
        ["feature_set"],
        "features",
    )
    return scaled.select("feature_set", "row_id", "is_train", "scaled")


def stored_scaler_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every target through each final model's scaler and report the accuracy band in original units."""
    scalers = (
        read_input(spark, data_dir, "models")
        .filter("stage = 'final'")
        .select("model_id", "y_scaler")
    )
    targets = read_input(spark, data_dir, "target_rows").filter(is_finite(TARGET))
    scaled = cross_join_variants(targets, scalers, "row_id").withColumn(
        "scaled", scale(col(TARGET), col("y_scaler"))
    )
    offsets = {
        "restored": 0.0,
        "band_low": -ACCURACY_MARGIN,
        "band_high": ACCURACY_MARGIN,
    }
    unscaled_cols = [
        unscale(col("scaled") + offset, col("y_scaler")).alias(name)
        for name, offset in offsets.items()
    ]
    return scaled.select("model_id", "row_id", "scaled", *unscaled_cols)
