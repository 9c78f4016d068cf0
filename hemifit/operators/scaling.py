"""Fitting scalers on training data, and applying or inverting them on any DataFrame.

Fitted parameters are held in a small table with ``n``, ``center``, ``spread`` and ``lam`` for each column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    size,
    stddev_pop,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from hemifit.functions.numeric import exact_mean, finite, indices
from hemifit.functions.scalers import Scaler, scale
from hemifit.operators.joins import attach
from hemifit.operators.power_fit import fit_power
from hemifit.operators.quantiles import QUARTILES, exact_quantiles, sketched_quantiles
from hemifit.operators.reshape import melt


def _replace_zero_spread(spread: Column) -> Column:
    return when(spread == 0, 1.0).otherwise(spread)


def _linear_scaler_columns(center: Column, spread: Column) -> list[Column]:
    return [
        center.alias("center"),
        _replace_zero_spread(spread).alias("spread"),
        lit(None).cast("double").alias("lam"),
    ]


def _fit_by_aggregates(
    values: DataFrame, keys: Sequence[str], center: Column, spread: Column
) -> DataFrame:
    return values.groupBy(*keys).agg(
        count("*").alias("n"), *_linear_scaler_columns(center, spread)
    )


def _fit_standard(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _fit_by_aggregates(values, keys, exact_mean("value"), stddev_pop("value"))


def _fit_robust(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    quartiles = exact_quantiles(values, keys)
    return quartiles.select(
        *keys, "n", *_linear_scaler_columns(col("median"), col("q3") - col("q1"))
    )


def _fit_min_max(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _fit_by_aggregates(
        values, keys, F.min("value"), F.max("value") - F.min("value")
    )


def _fit_identity(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _fit_by_aggregates(values, keys, lit(0.0), lit(1.0))


_FIT_FUNCTIONS = {
    "standardScaler": _fit_standard,
    "robustScaler": _fit_robust,
    "powerTransformer": fit_power,
    "minMaxScaler": _fit_min_max,
    "None": _fit_identity,
}
NORMALIZATIONS = tuple(_FIT_FUNCTIONS)


def validate_normalization(normalization: str) -> None:
    """Raise ``ValueError`` unless the name exactly matches one of :data:`NORMALIZATIONS`."""
    if normalization not in NORMALIZATIONS:
        raise ValueError(
            f"Unknown normalization {normalization!r}; choose from {', '.join(NORMALIZATIONS)}"
        )


def fit_groups(values: DataFrame, keys: Sequence[str], normalization: str) -> DataFrame:
    """Fit one scaler per group of a long-format table whose ``value`` is finite or null."""
    validate_normalization(normalization)
    return _FIT_FUNCTIONS[normalization](values.filter(col("value").isNotNull()), keys)


def fit_columns(
    train_df: DataFrame, columns: Sequence[str], normalization: str
) -> DataFrame:
    """Fit one scaler per ``column_name`` on its finite values, processing all columns together in each pass."""
    return fit_groups(melt(train_df, [], columns), ["column_name"], normalization)


def fit_robust_approx(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit robust scalers in a single pass from the approximate quartiles ``q1``, ``center`` and ``q3``."""
    values = melt(train_df, [], columns).filter(col("value").isNotNull())
    stats = values.groupBy("column_name").agg(
        count("*").alias("n"),
        sketched_quantiles("value", list(QUARTILES.values())).alias("quartiles"),
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    return stats.select(
        "column_name",
        "n",
        *_linear_scaler_columns(median, q3 - q1),
        q1.alias("q1"),
        q3.alias("q3"),
    )


def load_scalers(params_df: DataFrame, columns: Sequence[str]) -> dict[str, Scaler]:
    """Collect the scalers for ``columns``, in that order, from newly fitted or saved parameters."""
    rows = params_df.filter(col("column_name").isin(*columns)).collect()
    scalers = {row.column_name: Scaler(row.center, row.spread, row.lam) for row in rows}
    return {name: scalers.get(name, Scaler()) for name in columns}


def apply_scalers(df: DataFrame, scalers: Mapping[str, Scaler]) -> DataFrame:
    """Replace each named column with its scaled values. This is a projection, so it supports streaming."""
    return df.withColumns(
        {name: scaler.apply(name) for name, scaler in scalers.items()}
    )


def invert_scalers(df: DataFrame, scalers: Mapping[str, Scaler]) -> DataFrame:
    """Restore the original units of each named column."""
    return df.withColumns(
        {name: scaler.invert(name) for name, scaler in scalers.items()}
    )


def scale_arrays(
    df: DataFrame, params_df: DataFrame, keys: Sequence[str], array_col: str
) -> DataFrame:
    """Add a ``scaled`` array, scaling each element with the parameters fitted for its group and ``pos``."""
    params_by_pos = map_from_entries(
        collect_list(struct("pos", struct("center", "spread", "lam")))
    )
    group_params = params_df.groupBy(*keys).agg(
        params_by_pos.alias("known"), (F.max("pos") + 1).alias("length")
    )
    ordered_params = transform(
        indices(col("length")), lambda pos: try_element_at("known", pos)
    )
    joined = attach(
        df, group_params.select(*keys, ordered_params.alias("_scalers")), keys, "left"
    )
    scalers = coalesce("_scalers", array())
    scaled = zip_with(
        array_col, scalers, lambda value, scaler: scale(finite(value), scaler)
    )
    return joined.withColumn("scaled", F.slice(scaled, 1, size(array_col))).drop(
        "_scalers"
    )
