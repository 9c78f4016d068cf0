"""Jobs that process the per-epoch metrics reported by trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemifit.sources.inputs import read_input, read_inputs
from hemifit.sources.reports import save_report
from hemifit.sources.workspace import output_folder
from hemifit.studies import histories


def _read_trials_and_reports(
    spark: SparkSession, data_dir: str, numbers: tuple[int, int] | None
) -> list[DataFrame]:
    trials, reports = read_inputs(spark, data_dir, "trials", "epoch_reports")
    return [
        trials.filter(trials["trial_number"].between(*numbers)) if numbers else trials,
        reports,
    ]


def history_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new reports to a history table with one row per trial, epoch, split and metric."""
    path = f"{output_folder(spark, output_dir)}/long_history"
    return histories.append_long_history(
        read_input(spark, data_dir, "epoch_reports"), path
    )


def pack_trial_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one record per trial, with its learning curves stored as arrays."""
    path = f"{output_folder(spark, output_dir)}/packed_histories"
    return histories.upsert_packed_histories(
        read_input(spark, data_dir, "epoch_reports"), path
    )


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best validation epoch per trial and metric, and whether it reached the target range."""
    return histories.best_epochs(read_input(spark, data_dir, "epoch_reports"))


def epochs_on_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's epochs with a validation nMAE of at most 3%, and the time taken to reach them."""
    return histories.target_epochs(
        *read_inputs(spark, data_dir, "epoch_reports", "trials")
    )


def study_loss_curves(
    spark: SparkSession, data_dir: str, numbers: tuple[int, int] | None = None
) -> DataFrame:
    """Return the validation loss per trial and epoch, for overlaying a study's loss curves.

    ``numbers`` optionally filters to an inclusive ``(first, last)`` range of trial numbers.
    """
    curves = histories.histories_of(*_read_trials_and_reports(spark, data_dir, numbers))
    return curves.select("study_id", "trial_number", "epoch", "val_loss").dropna()


def trial_curves(
    spark: SparkSession, data_dir: str, numbers: tuple[int, int] | None = None
) -> DataFrame:
    """Summarize every trial's loss curve, including its best epoch and each study's minimum loss.

    ``numbers`` optionally filters to an inclusive ``(first, last)`` range of trial numbers.
    """
    return histories.curve_summaries(
        *_read_trials_and_reports(spark, data_dir, numbers)
    )


def best_trial_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the learning curves of each study's best trial, and save a report of best trials with no history."""
    curves, trials_without_history = histories.best_histories(
        *read_inputs(spark, data_dir, "trials", "epoch_reports")
    )
    save_report(
        trials_without_history,
        output_folder(spark, output_dir),
        "best_trials_without_history",
    )
    return curves
