"""Row numbering and running aggregates within groups of any size.

A window function sorts each group in a single task. Here large groups are first range-partitioned into slices.
Each slice is sorted independently and then offset by the aggregates of the preceding slices. A row's slice
depends only on its values and on materialized boundaries, so recomputing a lost partition is deterministic.
The choice of boundaries affects only load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from hemifit.functions.numeric import as_column, indices
from hemifit.functions.randomness import random_key
from hemifit.operators.joins import attach
from hemifit.sources.workspace import materialize

ROWS_PER_SLICE = 50_000
# A random order needs no boundary sampling, so it can use smaller slices, which sort faster.
ROWS_PER_RANDOM_SLICE = 2_000
ROWS_PER_SORT_TASK = 125_000
# There are 2**depth slices.
MIN_DEPTH = 5
MAX_DEPTH = 15
SAMPLES_PER_SLICE = 24

Order = Sequence[Column | str]
Aggregate = Callable[[Column], Column]
_HELPER_COLUMNS = ("_slice", "_carried", "_whole")


def fits_one_task(n_rows: Column) -> Column:
    """Return whether ``n_rows`` is small enough to sort in a single task."""
    return n_rows <= ROWS_PER_SLICE


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str = "pos",
    size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number per group in ascending ``order``; ``size`` optionally names a group size column."""
    return _number_rows(
        _assign_slices(rows, keys, order, F.sum, lit(1)), keys, order, name, size
    )


def with_random_position(
    rows: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    seed: int,
    name: str = "pos",
) -> DataFrame:
    """Add a zero-based row number per group in a random order that depends only on ``seed`` and ``id_cols``."""
    n_rows, max_group_size = _get_size_stats(rows, keys)
    leading_bits = shiftright(
        "_draw", 64 - _search_depth(max_group_size / ROWS_PER_RANDOM_SLICE)
    ).cast("int")
    keyed_df = rows.withColumn("_draw", random_key(seed, *id_cols)).withColumn(
        "_slice", leading_bits
    )
    sliced_df = _repartition_for_sort(
        _with_slice_aggregates(keyed_df, keys, F.sum, lit(1)), keys, n_rows
    )
    return _number_rows(sliced_df, keys, ["_draw", *id_cols], name, None).drop("_draw")


def with_exclusive_running_sum(
    rows: DataFrame, keys: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the group; 0 for the first row."""
    slice_sum = F.sum(value).over(_preceding_frame(_slice_window(keys, order)))
    sliced_df = _assign_slices(rows, keys, order, F.sum, col(value))
    return sliced_df.withColumn(
        name, zeroifnull("_carried") + zeroifnull(slice_sum)
    ).drop(*_HELPER_COLUMNS)


def with_exclusive_running_min(
    rows: DataFrame, keys: Sequence[str], order: Order, value: str, name: str
) -> DataFrame:
    """Add the minimum of ``value`` over the preceding rows of the group; null for the first row."""
    slice_min = F.min(value).over(_preceding_frame(_slice_window(keys, order)))
    sliced_df = _assign_slices(rows, keys, order, F.min, col(value))
    return sliced_df.withColumn(name, least("_carried", slice_min)).drop(
        *_HELPER_COLUMNS
    )


def first_rows(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a one-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def _slice_window(keys: Sequence[str], order: Order) -> WindowSpec:
    # The slice comes first because sorting is fastest when the leading column has high cardinality.
    return Window.partitionBy("_slice", *keys).orderBy(*order)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _number_rows(
    sliced_df: DataFrame, keys: Sequence[str], order: Order, name: str, size: str | None
) -> DataFrame:
    window = _slice_window(keys, order)
    new_cols = {
        name: zeroifnull("_carried").cast("bigint") + F.row_number().over(window) - 1
    }
    if size:
        new_cols[size] = coalesce("_whole", F.count("*").over(_unbounded_frame(window)))
    return sliced_df.withColumns(new_cols).drop(*_HELPER_COLUMNS)


def _assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_func: Aggregate,
    value: Column,
) -> DataFrame:
    """Add ``_slice`` and the :func:`_with_slice_aggregates` columns. If all groups are small, each is one slice."""
    n_rows, max_group_size = _get_size_stats(rows, keys)
    if keys and max_group_size <= ROWS_PER_SLICE:
        return rows.withColumns(
            {"_slice": lit(0), "_carried": lit(None), "_whole": lit(None)}
        )
    sliced_df = _with_sampled_slice(rows, [*keys, *order], n_rows)
    return _repartition_for_sort(
        _with_slice_aggregates(sliced_df, keys, agg_func, value), keys, n_rows
    )


def _repartition_for_sort(
    sliced_df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by slice and group, scaling the partition count with ``n_rows``. This is the only full shuffle."""
    n_partitions = max(
        n_rows // ROWS_PER_SORT_TASK,
        sliced_df.sparkSession.sparkContext.defaultParallelism,
    )
    return sliced_df.repartition(min(n_partitions, 2**MAX_DEPTH), "_slice", *keys)


def _get_size_stats(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the size of the largest group."""
    group_sizes_df = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    n_rows, max_group_size = group_sizes_df.agg(F.sum("_rows"), F.max("_rows")).first()
    return n_rows or 0, max_group_size or 0


def _search_depth(n_slices: float) -> int:
    return min(max(math.ceil(math.log2(max(n_slices, 1))), MIN_DEPTH), MAX_DEPTH)


def _with_sampled_slice(rows: DataFrame, order: Order, n_rows: int) -> DataFrame:
    """Add ``_slice``, non-decreasing in ``order``: the index of the last sampled boundary at or below the sort key.

    The sample has about ``SAMPLES_PER_SLICE`` keys per slice, regardless of the row count.
    """
    depth = _search_depth(n_rows / ROWS_PER_SLICE)
    n_slices = 2**depth
    sort_key = struct(
        *[as_column(column).alias(f"k{i}") for i, column in enumerate(order)]
    )
    keys_df = rows.select(sort_key.alias("key")).sample(
        min(1.0, SAMPLES_PER_SLICE * n_slices / max(n_rows, 1)), seed=0
    )
    quantile_keys = transform(
        indices(n_slices),
        lambda i: get("keys", (i / n_slices * F.size("keys")).cast("int")),
    )
    sorted_keys_df = keys_df.agg(sort_array(collect_list("key")).alias("keys"))
    boundaries = materialize(
        sorted_keys_df.select(quantile_keys.alias("boundaries"))
    ).scalar()

    # Binary search, unrolled into one projection per step so that it runs as generated code. Each step references
    # the previous one only twice, because the optimizer expands these references when it traces a join key.
    rows = rows.withColumns({"_key": sort_key, "_slice": lit(0)})
    key, slice_index = col("_key"), col("_slice")
    for stride in (2**level for level in reversed(range(depth))):
        in_upper_half = key >= get(boundaries, slice_index + stride)
        rows = rows.withColumn(
            "_slice", slice_index + when(in_upper_half, stride).otherwise(0)
        )
    return rows.drop("_key")


def _with_slice_aggregates(
    sliced_df: DataFrame, keys: Sequence[str], agg_func: Aggregate, value: Column
) -> DataFrame:
    """Add the aggregate over a group's preceding slices (``_carried``) and over all its slices (``_whole``).

    Both are null for single-slice groups. The window processes at most ``2**MAX_DEPTH`` rows per group.
    """
    slice_keys = [*keys, "_slice"]
    partial_agg = col("_part")
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    partials_df = sliced_df.groupBy(*slice_keys).agg(agg_func(value).alias("_part"))
    slice_aggs_df = partials_df.select(
        *slice_keys,
        agg_func(partial_agg).over(_preceding_frame(group_window)).alias("_carried"),
        agg_func(partial_agg).over(_unbounded_frame(group_window)).alias("_whole"),
        F.count("*").over(_unbounded_frame(group_window)).alias("_slices"),
    )
    return attach(
        sliced_df,
        slice_aggs_df.filter("_slices > 1").drop("_slices"),
        slice_keys,
        "left",
    )
