"""Tests for hyperparameter sampling, suggestion and importance, and for parameterized views."""

import numpy as np
import pytest

from hemifit.plans.histories import jobs as history_jobs
from hemifit.session import create_small_dataframe
from hemifit.sources.tables import OverwriteTable
from hemifit.studies.trials import PARAMS
from tests.support import assert_same_rows, read_table

PARAM_CDFS = {
    "lr": lambda v: (np.log10(v) + 5) / 3,
    "wd": lambda v: (np.log10(v) + 6) / 3,
    "dropout": lambda v: 2 * v,
    "bs": lambda v: (np.log2(v) - 5) / 4,
    "nhl": lambda v: v / 10,
    "nhu": lambda v: (v - 31) / 993,
    "width": lambda v: v.map({"constant": 1 / 3, "downward": 2 / 3, "upward": 1}),
}


def make_studies(spark, *study_ids):
    return create_small_dataframe(
        spark, [{"study_id": study_id} for study_id in study_ids], "study_id bigint"
    )


def make_completed_trials(candidates_df, objective_sql):
    """Build completed trials, computing each value from a SQL expression over the trial's params."""
    return candidates_df.selectExpr(
        "study_id * 1000000 + trial_number AS trial_id",
        "study_id",
        "trial_number",
        "'COMPLETE' AS state",
        f"double({objective_sql}) AS value",
        f"struct({', '.join(PARAMS)}) AS params",
    )


def assert_valid_next_candidates(candidates, folder, count):
    last_numbers = read_table(folder, "trials").groupby("study_id").trial_number.max()
    trial_numbers = candidates.groupby("study_id").trial_number.apply(sorted).to_dict()
    next_numbers = {
        study_id: last_numbers.get(study_id, -1) + 1
        for study_id in read_table(folder, "studies").study_id
    }
    assert trial_numbers == {
        study_id: list(range(start, start + count))
        for study_id, start in next_numbers.items()
    }
    assert all(
        cdf(candidates[name]).between(0, 1).all() for name, cdf in PARAM_CDFS.items()
    )


def test_curves_can_be_filtered_by_trial_range(spark, data_dir):
    curves = history_jobs.trial_curves(spark, data_dir, numbers=(3, 9)).toPandas()
    assert set(curves.trial_id) == set(
        read_table(data_dir, "trials").query("3 <= trial_number <= 9").trial_id
    )
    best_losses = curves[curves.is_study_best].set_index("study_id").min_loss
    assert (
        best_losses.to_dict()
        == curves.groupby("study_id").min_loss.min().dropna().to_dict()
    )
    single_trial_df = history_jobs.study_loss_curves(spark, data_dir, numbers=(3, 3))
    assert_same_rows(
        single_trial_df,
        history_jobs.study_loss_curves(spark, data_dir).where("trial_number = 3"),
    )
