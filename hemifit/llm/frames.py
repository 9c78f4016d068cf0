"""Shared DataFrame helpers for corpus operators: column passthrough, Arrow batch UDFs and cleanup."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemifit.functions.numeric import all_of
from hemifit.session import ship_package, unless_configured
from hemifit.sources.workspace import materialize_and_clean_up

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Batch UDFs need tens of bytes of memory per byte of text.
BATCH_BYTES = 2**21


def named(name: str, kind: str | None = None) -> Column:
    """Return the column with this literal name, even if it contains dots, optionally cast to ``kind``."""
    column = col("`" + name.replace("`", "``") + "`")
    return column.cast(kind) if kind else column


def text_or_empty(name: str) -> Column:
    """Return the column cast to string, with nulls replaced by empty strings."""
    return coalesce(named(name, "string"), lit(""))


def stash_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Add an operator's ``inputs`` and give the original columns temporary names to avoid collisions."""
    stashed_names = [f"_stowed{i}" for i in range(len(df.columns))]
    return df.select("*", *inputs.values()).toDF(*stashed_names, *inputs)


def restore_columns(
    df: DataFrame, result_df: DataFrame, *outputs: str, **derived: Column
) -> DataFrame:
    """Undo :func:`stash_columns` for ``df`` and append the outputs, replacing original columns of the same name."""
    added = {name: col(name) for name in outputs} | derived
    restored = [
        col(f"_stowed{i}").alias(name)
        for i, name in enumerate(df.columns)
        if name.lower() not in added
    ]
    return result_df.select(
        *restored, *[column.alias(name) for name, column in added.items()]
    )


def join_results(rows: DataFrame, results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on null-safe keys, using sort-merge instead of broadcast because results grow with the corpus."""
    right_keys = {key: f"their_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return rows.join(
        results.withColumnsRenamed(right_keys).hint("merge"), condition, "left"
    ).drop(*right_keys.values())


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing the optimizer from inlining them into later filters and lambdas."""
    return rows.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def prepare_tasks(spark: SparkSession) -> None:
    """Ship the package to Python workers and set a small Arrow batch size unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, BATCH_BYTES)


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence[pa.Array | np.ndarray | list]],
    inputs: Sequence[str],
    schema: str,
) -> DataFrame:
    """Add the ``schema`` columns by applying ``compute`` to batches of ``inputs``. Other columns stay in the JVM."""
    prepare_tasks(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.RecordBatch.from_arrays(
            list(compute(*columns)), schema=arrow_schema
        ).to_struct_array()

    return rows.select(
        "*", inline(array(arrow_udf(compute_batch, spark_schema)(*inputs)))
    )


def distilled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result in shared storage and clean up shuffle files and scratch tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args: object) -> DataFrame:
        with unless_configured(rows.sparkSession, SHUFFLE_CLEANUP, True):
            return materialize_and_clean_up(
                rows.sparkSession, partial(step, rows, *args)
            )

    return wrapper
