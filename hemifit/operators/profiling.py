"""Summary and box plot statistics for long-format tables with group keys and a finite or null ``value``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    posexplode_outer,
    stddev_pop,
    stddev_samp,
    when,
    xxhash64,
)

from hemifit.functions.naming import feature_name
from hemifit.functions.numeric import finite
from hemifit.operators.joins import attach, look_up
from hemifit.operators.quantiles import QUARTILES, exact_quantiles, sketched_quantiles
from hemifit.operators.reshape import array_to_columns
from hemifit.session import create_small_dataframe

WHISKER_IQR_MULTIPLIER = 1.5
# 2**14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
DISTINCT_SKETCH_BITS = 14


def summary_statistics(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample and population stddev, min and max per group in one pass. Supports streaming."""
    return values.groupBy(*keys).agg(
        count("value").alias("n"),
        count_if(col("value").isNull()).alias("n_missing"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        stddev_pop("value").alias("std_pop"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def describe(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quartiles per group."""
    quartiles = exact_quantiles(values, keys).drop("n")
    stats = summary_statistics(values, keys).join(quartiles, list(keys), "left")
    return stats.select(
        *keys, "n", "n_missing", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def sketch_profile(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact count, approximate distinct count and approximate quartiles per group in one pass."""
    # Adding zero normalizes -0.0 to 0.0, so that the two count as one value.
    hll_sketch = hll_sketch_agg(xxhash64(col("value") + 0.0), DISTINCT_SKETCH_BITS)
    grouped = values.filter(col("value").isNotNull()).groupBy(*keys)
    estimates = grouped.agg(
        count("*").alias("n"),
        least(hll_sketch_estimate(hll_sketch), count("*")).alias("n_distinct"),
        sketched_quantiles("value", list(QUARTILES.values())).alias("quartiles"),
    )
    return estimates.select(
        *keys, "n", "n_distinct", *array_to_columns("quartiles", list(QUARTILES))
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of every column."""
    records = [
        {"pos": pos, "column_name": name, "data_type": dtype}
        for pos, (name, dtype) in enumerate(df.dtypes)
    ]
    return create_small_dataframe(
        df.sparkSession, records, "pos int, column_name string, data_type string"
    )


def matrix_profile(feature_rows: DataFrame) -> DataFrame:
    """Return the name and summary statistics of every feature matrix column in one pass, regardless of width."""
    # The outer explode keeps empty arrays with a null position, so they are included in the matrix's row count.
    elements = feature_rows.select(
        "feature_set", posexplode_outer("features").alias("pos", "value")
    )
    column_stats = summary_statistics(
        elements.withColumn("value", finite("value")), ["feature_set", "pos"]
    )
    matrix_window = Window.partitionBy("feature_set")
    first_pos_count = when(coalesce("pos", lit(0)) == 0, col("n") + col("n_missing"))
    stats_with_shape = column_stats.withColumns(
        {
            "n_rows": F.sum(first_pos_count).over(matrix_window),
            "width": F.max("pos").over(matrix_window) + 1,
        }
    )
    return stats_with_shape.filter(col("pos").isNotNull()).select(
        "feature_set",
        "pos",
        feature_name(col("feature_set"), col("width"), col("pos")).alias("column_name"),
        "n_rows",
        (col("n_rows") - col("n")).alias("n_missing"),
        "mean",
        "std",
        "min_value",
        "max_value",
    )


def _iqr_fences() -> tuple[Column, Column]:
    margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return col("q1") - margin, col("q3") + margin


def box_statistics(
    values: DataFrame, keys: Sequence[str], few_groups: bool = False
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers and outlier count.

    Set ``few_groups`` when the group count is known to be small, to broadcast the quartiles without materializing.
    """
    is_inlier = col("value").between(*_iqr_fences())
    join_fn = look_up if few_groups else attach
    return (
        join_fn(values, exact_quantiles(values, keys), keys)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        )
    )


def find_outliers(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows strictly outside their group's IQR fences, with the ``side`` and the ``fence`` exceeded."""
    lower_fence, upper_fence = _iqr_fences()
    is_low = col("value") < lower_fence
    return (
        attach(values, exact_quantiles(values, keys), keys)
        .filter(is_low | (col("value") > upper_fence))
        .select(
            *values.columns,
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, lower_fence).otherwise(upper_fence).alias("fence"),
        )
    )
