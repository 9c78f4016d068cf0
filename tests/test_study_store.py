"""Tests for study job outputs and idempotency."""

import pandas as pd
from pyspark.sql.functions import format_string

from hemifit.plans.histories import jobs as history_jobs
from hemifit.plans.ingestion.jobs import read_study_csv
from hemifit.plans.studies import jobs
from hemifit.sources import study_csv
from hemifit.sources.tables import OverwriteTable
from hemifit.studies.trials import StudyKey
from tests.support import assert_same_rows, get_executed_plan, read_table, write_tables


def test_study_lookup_uses_exact_key_and_predicate_pushdown(spark, awkward_dir):
    assert "EqualTo(study_id,1)" in get_executed_plan(
        jobs.open_named_study(spark, awkward_dir)
    )
    assert jobs.open_named_study(spark, awkward_dir, key=StudyKey("x4")).isEmpty()


def test_merge_trial_updates_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        jobs.merge_trial_updates(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert second_df.where("action = 'inserted'").isEmpty()


def test_best_params_are_exported_with_header(spark, data_dir, tmp_path):
    report = (
        jobs.study_report(spark, data_dir, str(tmp_path))
        .toPandas()
        .dropna(subset="best_trial_number")
    )
    exported = pd.concat(map(pd.read_csv, tmp_path.glob("best_params/current/*.csv")))
    exported, report = (
        rows.set_index("study_name").sort_index() for rows in (exported, report)
    )
    pd.testing.assert_frame_equal(exported, report[exported.columns], check_dtype=False)


def test_exports_use_interchange_format_and_overwrite_previous_exports(
    spark, data_dir, tiny_dir, tmp_path
):
    jobs.export_study_results(spark, data_dir, str(tmp_path))
    results = jobs.export_study_results(spark, tiny_dir, str(tmp_path)).toPandas()
    root = tmp_path / "exports/current/tuning_results"
    assert len(list(root.rglob("*.csv"))) == results.study_name.nunique()
    for name, study in results.groupby("study_name"):
        csv_path = root / name[:2] / name / "study_results.csv"
        assert csv_path.read_text().splitlines()[0] == study_csv.HEADER
        assert pd.read_csv(csv_path, index_col=0).trial_number.to_dict() == dict(
            enumerate(sorted(study.trial_number))
        )


def test_exports_round_trip(spark, any_dir, tmp_path):
    results_df = jobs.export_study_results(spark, any_dir, str(tmp_path))
    lines_df = study_csv.read_lines(spark, f"{tmp_path}/exports/current")
    actual_df = lines_df.withColumn(
        "study_name", format_string("%sModel_%s_%d", *study_csv.STUDY_COLUMNS)
    )
    # Empty strings and NaN are both read back as null in this format.
    expected_df = results_df.replace("", None).replace(float("nan"), None)
    assert_same_rows(
        actual_df.select(*results_df.columns), expected_df, rel=0, margin=0
    )


def test_malformed_result_lines_are_reported_with_source_path(spark, tmp_path):
    csv_path = tmp_path / "tuning_results/X4/X4Model_None_1/study_results.csv"
    csv_path.parent.mkdir(parents=True)
    # Synthetic test cases: a valid line, a fractional trial number and a truncated line.
    valid = "0,upward,3" + ",1" * 11
    fractional = "1,upward,3.5" + ",1" * 11
    truncated = "2,upw"
    csv_path.write_text(
        "\r\n".join([study_csv.HEADER, valid, "", fractional, truncated]), newline=""
    )
    path = str(csv_path.relative_to(tmp_path))
    rejected = study_csv.filter_malformed(
        study_csv.read_lines(spark, str(tmp_path))
    ).collect()
    assert sorted(rejected) == [
        (path, fractional, "no_whole_trial_number"),
        (path, truncated, "wrong_field_count"),
    ]


def test_best_trial_without_history_is_reported_and_not_replaced(spark, tmp_path):
    trials = [
        {
            "trial_id": i,
            "study_id": 1,
            "trial_number": i,
            "state": "COMPLETE",
            "value": i,
        }
        for i in (1, 2)
    ]
    base_dir = write_tables(
        tmp_path,
        trials=trials,
        epoch_reports=[{"trial_id": 2, "epoch": 1, "val_loss": 0.5}],
    )
    assert history_jobs.best_trial_history(spark, base_dir, base_dir).isEmpty()
    missing_history_df = OverwriteTable(
        spark, f"{base_dir}/best_trials_without_history"
    ).read()
    assert_same_rows(
        missing_history_df, [{"study_id": 1, "trial_id": 1, "trial_number": 1}]
    )
