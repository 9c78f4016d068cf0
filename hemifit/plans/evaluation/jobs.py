"""Jobs that analyze past evaluation runs using the true and predicted values in ``scored_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemifit.functions.naming import FACTOR, TARGET
from hemifit.functions.numeric import is_finite, format_scientific
from hemifit.operators import metrics, residuals
from hemifit.operators.ordering import first_rows
from hemifit.operators.splitting import BATCH_SIZE, with_batch
from hemifit.sources.inputs import read_input
from hemifit.sources.samples import original_prediction

PREVIEW_ROWS = 10
_RUN_KEYS = ["run_id"]


def _read_finite_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows whose scaled true and predicted values are both finite."""
    scored = read_input(spark, data_dir, "scored_rows")
    return metrics.filter_finite_pairs(
        scored, col("true_value"), col("predicted_value")
    )


def results_preview(
    spark: SparkSession, data_dir: str, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each run's first rows in original units, with the true value as a string and a numeric prediction."""
    preview = first_rows(
        read_input(spark, data_dir, "scored_rows"), _RUN_KEYS, ["row_no"], n_rows
    )
    return preview.select(
        *_RUN_KEYS,
        "row_no",
        "place",
        format_scientific(TARGET).alias("y_test_original"),
        original_prediction().alias("prediction"),
    )


def batch_metrics(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute loss and error metrics for every mini-batch of each run."""
    metrics_df = metrics.compute_batch_metrics(
        with_batch(
            _read_finite_predictions(spark, data_dir), _RUN_KEYS, ["row_no"], batch_size
        ),
        _RUN_KEYS,
        "smooth_l1",
    )
    return metrics_df.withColumnRenamed("loss", "smooth_l1")


def epoch_metrics(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Aggregate each run's metrics as in training: means over mini-batches, with pooled accuracy and R2."""
    return metrics.compute_epoch_metrics(
        with_batch(
            _read_finite_predictions(spark, data_dir), _RUN_KEYS, ["row_no"], batch_size
        ),
        _RUN_KEYS,
    ).drop("n")


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's error metrics, with the identity line endpoints for a predicted-vs-actual plot."""
    scored = read_input(spark, data_dir, "scored_rows")
    return metrics.error_summary(
        metrics.with_prediction_pair(scored, col("true_value"), col("predicted_value")),
        _RUN_KEYS,
    )


def error_report_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's error metrics in scaled and original units; only the latter are comparable across runs."""
    pairs_by_units = {
        "scaled": (col("true_value"), col("predicted_value")),
        "original": (col(TARGET), original_prediction()),
    }
    return metrics.error_summary_by_units(
        read_input(spark, data_dir, "scored_rows"), _RUN_KEYS, pairs_by_units
    )


def error_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per run and factor level, in original units."""
    finite_factor_df = read_input(spark, data_dir, "scored_rows").filter(
        is_finite(FACTOR)
    )
    pairs = metrics.with_prediction_pair(
        finite_factor_df, col(TARGET), original_prediction()
    )
    return metrics.error_breakdown(pairs, [*_RUN_KEYS, FACTOR]).filter(col("n") > 0)


def residual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residual-vs-predicted plot points, with each run's R2."""
    return residuals.against_prediction(
        _read_finite_predictions(spark, data_dir), _RUN_KEYS, "row_no"
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's residuals in 30 equal-width bins."""
    return residuals.binned(_read_finite_predictions(spark, data_dir), _RUN_KEYS)


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve for each run's residual histogram, on both density and count scales."""
    return residuals.smoothed(_read_finite_predictions(spark, data_dir), _RUN_KEYS)


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every residual with its normal quantile, for each run's Q-Q plot."""
    return residuals.normal_plot(
        _read_finite_predictions(spark, data_dir), _RUN_KEYS, ["row_no"]
    ).drop("n")


def qq_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line to each run's Q-Q plot. An ``r`` near 1 indicates approximately normal residuals."""
    return residuals.normal_plot_line(
        residuals.normal_plot(
            _read_finite_predictions(spark, data_dir), _RUN_KEYS, ["row_no"]
        ),
        _RUN_KEYS,
    )


def qq_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 99 residual percentiles per run, to build a Q-Q plot without sorting."""
    return residuals.normal_plot_percentiles(
        _read_finite_predictions(spark, data_dir), _RUN_KEYS
    )
