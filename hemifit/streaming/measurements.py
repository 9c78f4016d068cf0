"""Streaming jobs for measurements and their evaluation results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, sqrt, try_divide, window

from hemifit.functions.naming import ANGLE_FEATURES, TARGET
from hemifit.functions.numeric import finite
from hemifit.network.models import Model
from hemifit.network.scoring import predict
from hemifit.operators import metrics
from hemifit.operators.profiling import summary_statistics
from hemifit.operators.reshape import melt
from hemifit.sources.samples import MEASURES, TRAINING, filter_by_folder
from hemifit.streaming.runner import LiveTable, upsert_aggregate, create_stream_writer


def start_predictions_stream(
    samples: DataFrame, model: Model, folder: str, interval: str | None = None
) -> LiveTable:
    """Append the prediction and residual for each measurement exactly once, using Spark's file sink."""
    residual = (finite(TARGET) - col("prediction")).alias("residual")
    scored = predict(samples, model, ANGLE_FEATURES).select(
        "row_id", "prediction", residual
    )
    path = f"{folder}/table"
    query = create_stream_writer(scored, folder, interval).format("parquet").start(path)
    return LiveTable(
        query, lambda: samples.sparkSession.read.schema(scored.schema).parquet(path)
    )


def start_scaler_statistics_stream(
    samples: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain running statistics for the standard and min-max scalers. State is one row per column."""
    statistics = summary_statistics(
        melt(filter_by_folder(samples, TRAINING), [], MEASURES), ["column_name"]
    )
    return upsert_aggregate(statistics.drop("std"), ["column_name"], folder, interval)


def start_hourly_errors_stream(
    scored_rows: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain error metrics per run and UTC hour.

    No watermark is set because late rows must always be counted. State is a few sums per run and hour.
    """
    pairs = metrics.with_prediction_pair(
        scored_rows, col("true_value"), col("predicted_value")
    )
    metric_exprs = {
        "n": count("y"),
        "n_skipped": count_if(isnull("y")),
        "mae": metrics.mae(),
        "rmse": sqrt(metrics.mse()),
        "nmae": metrics.nmae(),
        "acc": try_divide(100 * metrics.hits(), count("y")),
    }
    windowed = pairs.groupBy("run_id", window("scored_at", "1 hour"))
    aggregated = windowed.agg(
        *[expr.alias(name) for name, expr in metric_exprs.items()]
    )
    hourly_metrics = aggregated.select(
        "run_id", col("window.start").alias("hour_start"), *metric_exprs
    )
    return upsert_aggregate(hourly_metrics, ["run_id", "hour_start"], folder, interval)
