"""Shared workspace for scratch data, DataFrames materialized to truncate lineage, and default job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary, finalize

from pyspark.sql import DataFrame, SparkSession

from hemifit.sources import filesystem

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_application_scratch_folders: dict[str, str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch_of_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hemifit-"))
    return sc.getCheckpointDir()


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return filesystem.qualify_path(
        spark, f"{shared_root(spark)}/hemifit/{prefix}-{uuid.uuid4().hex}"
    )


def application_scratch(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch_folders:
        folder = _unique_folder_path(spark, "scratch")
        fs, hadoop_path = filesystem.get_hadoop_fs_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_scratch_folders[app_id] = folder
    return _application_scratch_folders[app_id]


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, deleted when the enclosing scratch scope or application ends."""
    return f"{_scoped_scratch_folder.get() or application_scratch(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate data on exit, so that it does not accumulate across loop iterations."""
    folder = scratch_folder(spark)
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        fs, hadoop_path = filesystem.get_hadoop_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


class LeasedFolder:
    """A unique scratch folder that is deleted when this object is garbage collected."""

    def __init__(self, spark: SparkSession) -> None:
        self.path = scratch_folder(spark)
        # Delete through the Arrow filesystem, because garbage collection can run in the middle of a JVM call.
        fs, arrow_path = filesystem.get_arrow_fs_and_path(self.path)

        def delete_folder() -> None:
            with suppress(FileNotFoundError):
                fs.delete_dir(arrow_path)

        finalize(self, delete_folder).atexit = False


def output_folder(spark: SparkSession, path: str | None) -> str:
    """Return a job's output folder: ``path`` if given, otherwise a unique path in the shared workspace."""
    return path.rstrip("/") if path else _unique_folder_path(spark, "outputs")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet in the shared workspace and read it back, unless it is already materialized.

    Unlike a cache, the result survives executor loss and gives the query planner size statistics.
    """
    return (
        frame
        if frame in _materialized_folders
        else _materialize_to_folder(frame, scratch_folder(frame.sparkSession))
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build``, then delete the intermediate data created to compute it."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return _materialize_to_folder(build(), folder)


def _materialize_to_folder(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(
        filesystem.escape_glob(folder)
    )
    _materialized_folders[materialized_df] = folder
    return materialized_df


def stored_bytes(materialized_df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by :func:`materialize`."""
    return filesystem.total_bytes(
        materialized_df.sparkSession, _materialized_folders[materialized_df]
    )
