"""Jobs that maintain the study store and report on its trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemifit.sources import study_csv
from hemifit.sources.inputs import read_input, read_inputs
from hemifit.sources.tables import save_csv
from hemifit.sources.workspace import materialize, output_folder
from hemifit.studies import summaries
from hemifit.studies.store import StudyStore
from hemifit.studies.trials import DEFAULT_STUDY, PARAMS, StudyKey, flatten


def _open_study_store(spark: SparkSession, output_dir: str | None) -> StudyStore:
    return StudyStore(spark, f"{output_folder(spark, output_dir)}/study_store")


def open_named_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: StudyKey = DEFAULT_STUDY,
) -> DataFrame:
    """Load all studies and trials into the store, preserving existing records, and return one study's trials."""
    store = _open_study_store(spark, output_dir)
    store.add_studies(read_input(spark, data_dir, "studies"))
    store.add_trials(read_input(spark, data_dir, "trials"))
    trials = flatten(store.open(key))
    return trials.select(
        "trial_id",
        "study_name",
        "trial_number",
        "state",
        "value",
        "start_ts",
        "end_ts",
        *PARAMS,
    )


def merge_trial_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert worker updates into the store, keeping one current row per trial."""
    store = _open_study_store(spark, output_dir)
    store.add_trials(read_input(spark, data_dir, "trials"))
    return flatten(store.merge(read_input(spark, data_dir, "trial_updates")))


def study_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each study's trial counts and best trial, and export ``best_params`` as CSV."""
    study_summary = materialize(
        summaries.standings(*read_inputs(spark, data_dir, "studies", "trials"))
    )
    save_csv(
        summaries.best_params(study_summary),
        f"{output_folder(spark, output_dir)}/best_params",
    )
    return study_summary.select(
        "study_id",
        "study_name",
        "n_trials",
        "n_complete",
        "n_pruned",
        "best_trial_number",
        "best_value",
        *PARAMS,
    )


def export_study_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each study's results table from its trials and epoch reports, and export it as CSV."""
    studies, trials, reports = read_inputs(
        spark, data_dir, "studies", "trials", "epoch_reports"
    )
    fields = [
        name for name in study_csv.FIELDS if name not in ("line_index", "trial_number")
    ]
    results = summaries.results(summaries.with_network(studies, trials), reports)
    results = materialize(
        results.select("feature_set", "study_name", "trial_number", *fields)
    )
    study_csv.write_results(results, f"{output_folder(spark, output_dir)}/exports")
    return results.drop("feature_set")


def network_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trial's layer widths and parameter count from its hyperparameters."""
    architectures = summaries.with_network(
        *read_inputs(spark, data_dir, "studies", "trials")
    )
    return architectures.select("trial_id", "widths", "n_params")


def top_trials(
    spark: SparkSession, data_dir: str, count: int = summaries.TOP_TRIALS
) -> DataFrame:
    """Rank the top trials for each feature set and normalization across studies."""
    return summaries.leaderboard(
        *read_inputs(spark, data_dir, "studies", "trials"), count
    )


def optimization_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's objective value and the running best value for its study."""
    return summaries.running_best(read_input(spark, data_dir, "trials"))


def trial_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's time interval and state for a per-study timeline chart."""
    return summaries.timeline(read_input(spark, data_dir, "trials"))


def study_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss and duration by trial number, compared with each study's minimum loss."""
    return summaries.loss_scatter(read_input(spark, data_dir, "trials"))
