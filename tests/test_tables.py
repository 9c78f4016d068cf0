"""Tests for output tables, reports and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from hemifit.session import run_concurrently, create_small_dataframe, unless_configured
from hemifit.sources import filesystem, tables, workspace
from hemifit.sources.inputs import read_input
from hemifit.sources.reports import save_report
from hemifit.sources.tables import KeyedTable, Log, OverwriteTable


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reading_unwritten_table_returns_empty_or_raises(spark, tmp_path):
    assert ids(Log(spark, f"{tmp_path}/t", "id bigint").read()) == []
    assert ids(KeyedTable(spark, f"{tmp_path}/t", "id bigint", ["id"]).read()) == []
    with pytest.raises(filesystem.MissingFileError):
        OverwriteTable(spark, f"{tmp_path}/t").read()


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    table = OverwriteTable(spark, f"{tmp_path}/t")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stopped"))
            )
        )
    with pytest.raises(KeyboardInterrupt), table.replacement() as staging_dir:
        spark.range(5).write.parquet(staging_dir)
        raise KeyboardInterrupt
    assert (
        ids(table.read()) == ids(spark.read.parquet(f"{tmp_path}/t/current")) == [0, 1]
    )
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert (
        ids(table.read())
        == ids(spark.read.parquet(f"{tmp_path}/t/current"))
        == [10, 11]
    )
    assert ids(spark.read.parquet(table.path, recursiveFileLookup=True)) == [10, 11]
    assert sorted(pd.read_parquet(table.path).id) == [10, 11]


def test_overwrite_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for n in (3, 1):
        saved_df = tables.save_table(spark.range(n), str(tmp_path))
    assert ids(saved_df) == [0]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_interrupted_directory_swap_loses_no_data(spark, tmp_path, monkeypatch):
    table = OverwriteTable(spark, f"{tmp_path}/t")
    original_move = filesystem.move

    def interrupt_move_to_current(spark, source, target):
        if target == table.current:
            raise KeyboardInterrupt
        original_move(spark, source, target)

    table.replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "move", interrupt_move_to_current)
        table.replace(spark.range(2))
    assert ids(table.read()) == [0, 1]
    table.replace(spark.range(3))
    assert ids(table.read()) == [0, 1, 2]


def test_paths_can_contain_glob_characters(spark, tmp_path):
    assert ids(tables.save_table(spark.range(2), f"{tmp_path}/run [1] {{a,b}}*")) == [
        0,
        1,
    ]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = Log(spark, f"{tmp_path}/t", "id bigint")
    for batch_id in (0, 0, 1, 1):
        assert ids(table.append(spark.range(batch_id, batch_id + 1), batch_id)) == [
            batch_id
        ]
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(9).select(
                when(col("id") < 8, col("id")).otherwise(raise_error("stopped"))
            )
        )
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [0, 1]


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", "id int, step int", keys=["id"])
    expected = {}
    for step in range(7):
        updates = {step: step, step // 2: step, 0: None}
        table.upsert(
            create_small_dataframe(
                spark,
                [{"id": key, "step": value} for key, value in updates.items()],
                table.schema,
            )
        )
        expected |= updates
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_initial_upsert_accepts_empty_input_or_missing_columns(spark, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/t", "id bigint, step int", keys=["id"], sort_by=["step"]
    )
    table.upsert(spark.range(0))
    assert table.read().isEmpty()
    table.upsert(spark.range(2))
    assert sorted(map(tuple, table.read().collect())) == [(0, None), (1, None)]


def test_upsert_rewrites_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", "id bigint", keys=["id"])
    with unless_configured(spark, tables.BUCKETS_OPTION, 5):
        table.replace(spark.range(100))
    files_before = set(table.read().inputFiles())
    table.upsert(spark.range(100, 101))
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        5,
        4,
    )
    assert ids(table.read()) == list(range(101))


@pytest.mark.parametrize(
    ("experiment", "path"), [("X4", "X4/boxes"), (" ", "boxes"), ("", "boxes")]
)
def test_reports_are_saved_per_experiment_and_overwritten(
    spark, tmp_path, experiment, path
):
    for n in (3, 2):
        save_report(spark.range(n), str(tmp_path), "boxes", experiment)
    assert ids(OverwriteTable(spark, f"{tmp_path}/{path}").read()) == [0, 1]


def test_save_report_rejects_none(tmp_path):
    with pytest.raises(ValueError, match="boxes"):
        save_report(None, str(tmp_path), "boxes")


def test_failed_publish_preserves_existing_file(tmp_path):
    filesystem.publish(f"file:{tmp_path}/lot/y.npy", [b"whole"])
    with pytest.raises(TypeError):
        filesystem.publish(f"file:{tmp_path}/lot/y.npy", [b"half", None])
    assert (tmp_path / "lot" / "y.npy").read_bytes() == b"whole"


def test_missing_input_errors_include_path(spark, tmp_path):
    with pytest.raises(filesystem.MissingFileError, match="samples.parquet"):
        read_input(spark, str(tmp_path), "samples")
    with pytest.raises(filesystem.MissingFolderError, match="nowhere"):
        read_input(spark, f"{tmp_path}/nowhere", "samples")


def test_large_records_are_spread_across_partitions(spark):
    df = create_small_dataframe(
        spark, [{"content": bytes(2**20)}] * 100, "content binary"
    )
    partition_sizes = df.groupBy(spark_partition_id()).count().toPandas()["count"]
    assert partition_sizes.sum() == 100 and partition_sizes.max() <= 17


def test_temporary_config_respects_existing_value_and_is_unset_on_exit(spark):
    config_key = "spark.sql.files.maxPartitionNum"
    with unless_configured(spark, config_key, 3), unless_configured(
        spark, config_key, 4
    ):
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None


def test_materialize_writes_to_shared_directory(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        workspace.shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_range():
        return workspace.materialize(spark.range(3))

    unscoped_df = materialize_range()
    with workspace.scratch_scope(spark):
        scoped_dfs = [
            materialize_range(),
            *run_concurrently(spark, [materialize_range, materialize_range]),
        ]
        scratch_paths = [
            Path(df.inputFiles()[0].removeprefix("file:")) for df in scoped_dfs
        ]
        assert all(path.exists() for path in scratch_paths)
    assert not any(path.exists() for path in scratch_paths)
    assert ids(unscoped_df) == [0, 1, 2]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.shared_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))
