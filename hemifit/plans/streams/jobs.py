"""Jobs that run a streaming query over all available input and return its output table.

Rerunning a job with the same ``output_dir`` processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemifit.network.models import read_model
from hemifit.sources.inputs import read_input, stream_input
from hemifit.sources.samples import ANGLE_MODEL
from hemifit.sources.workspace import output_folder
from hemifit.streaming import measurements, studies
from hemifit.streaming.lots import LotIngestion
from hemifit.studies.store import StudyStore


def stream_array_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract incoming array files and ingest each feature matrix once its target is also available."""
    output_dir = output_folder(spark, output_dir)
    ingestion = LotIngestion(
        spark, f"{output_dir}/deliveries", f"{output_dir}/lot_ingestion"
    )
    return ingestion.follow_archive(
        stream_input(spark, data_dir, "array_files")
    ).final_rows()


def stream_score_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = ANGLE_MODEL,
) -> DataFrame:
    """Score incoming measurements with a saved model, which is validated before the stream starts."""
    model = read_model(spark, data_dir, model_name)
    stream_dir = f"{output_folder(spark, output_dir)}/live_predictions"
    return measurements.start_predictions_stream(
        stream_input(spark, data_dir, "samples"), model, stream_dir
    ).final_rows()


def stream_scaler_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the standard and min-max scaler statistics from incoming training rows."""
    stream_dir = f"{output_folder(spark, output_dir)}/scaler_statistics"
    return measurements.start_scaler_statistics_stream(
        stream_input(spark, data_dir, "samples"), stream_dir
    ).final_rows()


def stream_error_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each run's prediction errors in hourly windows, including late-arriving data."""
    stream_dir = f"{output_folder(spark, output_dir)}/hourly_errors"
    return measurements.start_hourly_errors_stream(
        stream_input(spark, data_dir, "scored_rows"), stream_dir
    ).final_rows()


def stream_trial_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each running trial's latest and best loss, target status and divergence from its epoch reports."""
    stream_dir = f"{output_folder(spark, output_dir)}/trial_progress"
    return studies.start_trials_stream(
        stream_input(spark, data_dir, "epoch_reports"), stream_dir
    ).final_rows()


def stream_study_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each study's trial counts by state and best trial as worker updates are merged into the store."""
    output_dir = output_folder(spark, output_dir)
    store = StudyStore(spark, f"{output_dir}/study_store")
    store.add_trials(read_input(spark, data_dir, "trials"))
    updates = stream_input(spark, data_dir, "trial_updates")
    return studies.start_studies_stream(
        updates, store, f"{output_dir}/study_status"
    ).final_rows()
