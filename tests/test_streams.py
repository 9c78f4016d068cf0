"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random
import threading
import time

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from hemifit.plans import get_equivalent_sql
from hemifit.plans.streams import jobs
from hemifit.plans.studies.jobs import merge_trial_updates
from hemifit.sources.inputs import stream_input
from hemifit.sources.tables import KeyedTable, Log
from hemifit.streaming.lots import LotIngestion
from hemifit.streaming.measurements import start_scaler_statistics_stream
from hemifit.studies.trials import flatten
from tests.support import (
    assert_same_rows,
    npy_bytes,
    read_records,
    run_sql,
    write_records,
    write_tables,
)

INPUT_TABLE_BY_JOB = {
    jobs.stream_scaler_fit: "samples",
    jobs.stream_error_windows: "scored_rows",
    jobs.stream_trial_progress: "epoch_reports",
    jobs.stream_study_status: "trial_updates",
}


def write_incrementally(source_dir, target_dir, name, num_parts=3):
    """Write a table's rows to ``target_dir`` in random order, yielding the part index after each file."""
    write_tables(
        target_dir,
        **{
            table: read_records(source_dir, table)
            for table in ("trials", "models", "model_weights")
        },
    )
    records = read_records(source_dir, name)
    random.Random(0).shuffle(records)
    for part in range(num_parts):
        write_records(
            f"{target_dir}/{name}.parquet/{part}.parquet",
            name,
            records[part::num_parts],
        )
        yield part


def crash_after_writing(monkeypatch, method, table_name, run_stream):
    """Fail a micro-batch after it writes to ``table_name`` but before Spark commits the batch."""
    table_class = {"upsert": KeyedTable, "append": Log}[method]
    original_write = getattr(table_class, method)

    def write_then_fail(table, *args):
        result = original_write(table, *args)
        if table.path.endswith(table_name):
            raise RuntimeError("stopped on purpose")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(table_class, method, write_then_fail)
        run_stream()


@pytest.mark.parametrize("job", INPUT_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_output_matches_sql_after_each_file_despite_crash(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    for part in write_incrementally(awkward_dir, input_dir, INPUT_TABLE_BY_JOB[job]):
        if part == 1:
            crash_after_writing(
                monkeypatch,
                "upsert",
                "table",
                lambda: job(spark, input_dir, output_dir),
            )
        assert_same_rows(
            job(spark, input_dir, output_dir),
            run_sql(get_equivalent_sql(job), input_dir),
        )
    assert_same_rows(
        job(spark, input_dir, output_dir), run_sql(get_equivalent_sql(job), awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [jobs.stream_study_status, jobs.stream_trial_progress, jobs.stream_array_files],
)
def test_single_row_batch_scans_one_bucket_per_table(
    spark, tiny_dir, tmp_path, monkeypatch, job
):
    table_name = INPUT_TABLE_BY_JOB.get(job, "array_files")
    first_record, *other_records = read_records(tiny_dir, table_name)
    write_tables(tmp_path, trials=read_records(tiny_dir, "trials"))
    write_records(
        f"{tmp_path}/{table_name}.parquet/0.parquet", table_name, other_records
    )
    job(spark, str(tmp_path), f"{tmp_path}/out")
    original_scan = KeyedTable._scan
    bucket_counts = []

    def scan_and_count(table, bucket_dirs):
        bucket_dirs = list(bucket_dirs)
        if threading.current_thread() is not threading.main_thread():
            bucket_counts.append(len(bucket_dirs))
        return original_scan(table, bucket_dirs)

    monkeypatch.setattr(KeyedTable, "_scan", scan_and_count)
    write_records(
        f"{tmp_path}/{table_name}.parquet/1.parquet",
        table_name,
        [first_record | {"trial_id": -1}],
    )
    job(spark, str(tmp_path), f"{tmp_path}/out")
    assert set(bucket_counts) == {1}


@pytest.mark.parametrize(
    ("job", "name"),
    [(jobs.stream_score_samples, "samples"), (jobs.stream_array_files, "array_files")],
)
def test_append_streams_process_rows_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, job, name
):
    for _ in write_incrementally(awkward_dir, tmp_path, name):
        result_df = job(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(result_df, job(spark, awkward_dir))


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    parts = write_incrementally(awkward_dir, tmp_path, "samples")
    next(parts)
    stream_df = stream_input(spark, str(tmp_path), "samples", files_per_batch=1)
    active_stream = start_scaler_statistics_stream(
        stream_df, f"{tmp_path}/out", interval="100 milliseconds"
    )
    try:
        for _ in parts:
            time.sleep(0.3)
            active_stream.query.processAllAvailable()
            assert_same_rows(
                active_stream.read(),
                run_sql(get_equivalent_sql(jobs.stream_scaler_fit), tmp_path),
            )
    finally:
        active_stream.query.stop()


@pytest.mark.parametrize(
    ("method", "last"),
    [("upsert", "ledger"), ("append", "labelled"), ("append", "table")],
)
def test_lot_files_are_paired_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch, method, last
):
    def write_input_files(files):
        for name, content in files.items():
            path = tmp_path / "data_training" / f"{name}.npy"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)

    matrix = npy_bytes([[1.0, 2.0], [np.nan, 3.0], [4.0, 5.0]])
    target = npy_bytes([10.0, 20.0])
    ingestion = LotIngestion(spark, str(tmp_path), f"{tmp_path}/out")
    # The truncated and empty files are synthetic test cases.
    write_input_files({"a/X2": matrix, "b/y": target, "b/cut": matrix[:-3]})
    assert ingestion.watch_folder().final_rows().isEmpty()
    write_input_files({"a/y": target, "b/X2": matrix, "b/empty": b""})
    crash_after_writing(
        monkeypatch, method, last, lambda: ingestion.watch_folder().final_rows()
    )
    write_input_files({"a/X1": matrix})

    pairs = [("a", "X1"), ("a", "X2"), ("b", "X2")]
    assert sorted(ingestion.watch_folder().final_rows().collect()) == [
        (*pair, 3, 2, 1, 10.0) for pair in pairs
    ]
    assert sorted(ingestion.labelled_rows().collect()) == [
        (*pair, 0, [1.0, 2.0], 10.0) for pair in pairs
    ]
    assert sorted(ingestion.quarantined().collect()) == [
        ("data_training/b/cut.npy", "truncated"),
        ("data_training/b/empty.npy", "not_npy"),
    ]
