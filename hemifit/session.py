"""SparkSession setup and helpers for building DataFrames and running Spark actions."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemifit.sources import filesystem
from hemifit.sources.workspace import application_scratch, is_local

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
BYTES_PER_BATCH = 2**24
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Sized for the largest network in the search space. The spark-submit setting takes precedence.
    "spark.driver.memory": "6g",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, deferring to spark-submit if ``master`` is not given.

    In local mode, the number of shuffle partitions defaults to one per core.
    """
    builder = SparkSession.builder.appName("hemifit").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def unless_configured(spark: SparkSession, option: str, value: int) -> Iterator[None]:
    """Temporarily set a session config option, unless it is already set."""
    if spark.conf.get(option, None) is not None:
        yield
        return
    spark.conf.set(option, value)
    try:
        yield
    finally:
        spark.conf.unset(option)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that Python tasks can import it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # A package imported from an archive was already distributed with --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            f"{application_scratch(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        filesystem.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a bounded number of records without launching Python tasks.

    Large records, such as network weights, are split into batches that each fit in one task's RPC message.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    batches = table.to_batches(
        max_chunksize=BYTES_PER_BATCH * len(table) // (table.nbytes + 1) + 1
    )
    return spark.createDataFrame(
        pa.Table.from_batches(batches) if batches else table, spark_schema
    )


def spread(df: DataFrame, *key_cols: str) -> DataFrame:
    """Hash-partition rows by ``key_cols`` using the cluster's default parallelism.

    Use this for small but compute-intensive rows, which Spark would otherwise put in too few partitions.
    """
    # Without the hash, Spark could reuse an earlier shuffle on the same columns and keep its low partition count.
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, xxhash64(*key_cols)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small stages do not leave cores idle."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each action inherits the caller's job group and scratch scope.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
