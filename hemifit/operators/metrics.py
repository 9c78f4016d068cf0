"""Regression metrics over *pairs*: rows with group keys, an actual value ``y`` and a prediction ``p``."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hemifit.functions.losses import get_loss
from hemifit.functions.numeric import exact_mean, is_finite
from hemifit.operators.reshape import explode_entries

# A prediction counts as accurate if its absolute error is below this margin, in scaled units.
ACCURACY_MARGIN = 0.1
BATCH_MEANS = ("loss", "smape", "nmae", "mse")


def with_prediction_pair(df: DataFrame, y_true: Column, y_pred: Column) -> DataFrame:
    """Add ``y`` and ``p`` in double precision; both are null unless both are finite."""
    is_valid = is_finite("y") & is_finite("p")
    pairs_df = df.withColumns({"y": y_true.cast("double"), "p": y_pred.cast("double")})
    return pairs_df.withColumns(
        {name: when(is_valid, col(name)) for name in ("y", "p")}
    )


def filter_finite_pairs(df: DataFrame, y_true: Column, y_pred: Column) -> DataFrame:
    """Keep rows with a finite actual value and prediction, adding them as ``y`` and ``p`` in double precision."""
    valid_df = df.filter(is_finite(y_true) & is_finite(y_pred))
    return valid_df.withColumns(
        {"y": y_true.cast("double"), "p": y_pred.cast("double")}
    )


def residual() -> Column:
    """Return actual minus predicted, which is positive when the model underpredicts."""
    return col("y") - col("p")


def mae() -> Column:
    """Aggregate function: return the mean absolute error."""
    return avg(F.abs(residual()))


def mse() -> Column:
    """Aggregate function: return the mean squared error."""
    return avg(residual() * residual())


def nmae() -> Column:
    """Aggregate function: return the MAE as a percentage of the mean absolute actual value; null if that is 0."""
    return try_divide(100 * mae(), avg(F.abs("y")))


def hits() -> Column:
    """Aggregate function: count the predictions strictly within the accuracy margin."""
    return count_if(F.abs(residual()) < ACCURACY_MARGIN)


def smape() -> Column:
    """Aggregate function: return the symmetric mean absolute percentage error; null if any pair is (0, 0)."""
    return 100 * _mean_if_no_nulls(
        try_divide(2 * F.abs(residual()), F.abs("p") + F.abs("y"))
    )


def mape() -> Column:
    """Aggregate function: return the mean absolute percentage error.

    A row whose actual value is 0 is skipped if its prediction is also 0, and has infinite error otherwise.
    """
    relative_error = when(col("y") != 0, F.abs(residual()) / F.abs("y")).when(
        col("p") != 0, math.inf
    )
    return 100 * avg(relative_error)


def r2() -> Column:
    """Aggregate function: return the coefficient of determination."""
    return _r2_score(count("y"), mse(), var_pop("y"))


def _r2_score(n: Column, mean_squared_error: Column, y_variance: Column) -> Column:
    """Return R2, or null for fewer than two rows. A constant target scores 1 if predicted exactly, else 0."""
    score = 1 - try_divide(mean_squared_error, y_variance)
    return when(n > 1, coalesce(score, (mean_squared_error == 0).cast("double")))


def _mean_if_no_nulls(value: Column | str) -> Column:
    return when(count(value) == count("*"), avg(value))


def _batch_aggregates(loss: str) -> list[Column]:
    return [
        count("*").alias("n"),
        hits().alias("hits"),
        avg(get_loss(loss).of_column(residual())).alias("loss"),
        mae().alias("mae"),
        mse().alias("mse"),
        smape().alias("smape"),
        nmae().alias("nmae"),
    ]


def compute_batch_metrics(
    batched_pairs_df: DataFrame, keys: Sequence[str], loss: str = "smooth_l1"
) -> DataFrame:
    """Compute the loss and error metrics for each ``batch`` of finite pairs."""
    return batched_pairs_df.groupBy(*keys, "batch").agg(*_batch_aggregates(loss))


def compute_epoch_metrics(
    batched_pairs_df: DataFrame, keys: Sequence[str], loss: str = "smooth_l1"
) -> DataFrame:
    """Compute the six training metrics in a single pass over the pairs.

    Four are unweighted means over batches, so a partial batch counts as much as a full one. Accuracy and
    R2 are pooled over all rows. Within a group, all batches except the last must be the same size.
    """
    y_stats = [exact_mean("y").alias("y_mean"), var_pop("y").alias("y_variance")]
    batches_df = batched_pairs_df.groupBy(*keys, "batch").agg(
        *_batch_aggregates(loss), *y_stats
    )
    n_rows = F.sum("n")
    padded_size = F.max("n") * count("*")

    def weighted_mean(col_name: str) -> Column:
        return F.sum(col(col_name) * col("n")) / n_rows

    # Weighted sums of squares suffer catastrophic cancellation when values share a large offset. Instead, compute
    # the between-batch variance as if all batches were full, then correct for the rows missing from the last one.
    n_missing = padded_size - n_rows
    last_offset = max_by("y_mean", "batch") - exact_mean("y_mean")
    between_batch_var = (
        (var_pop("y_mean") - n_missing / n_rows * last_offset * last_offset)
        * padded_size
        / n_rows
    )
    epochs_df = batches_df.groupBy(*keys).agg(
        n_rows.alias("n"),
        count("*").alias("n_batches"),
        *[_mean_if_no_nulls(name).alias(name) for name in BATCH_MEANS],
        (100 * F.sum("hits") / n_rows).alias("acc"),
        _r2_score(
            n_rows,
            weighted_mean("mse"),
            weighted_mean("y_variance") + between_batch_var,
        ).alias("r2"),
    )
    return epochs_df.select(
        *keys, "n", "n_batches", "loss", "acc", "smape", "nmae", "mse", "r2"
    )


def error_summary(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics and the range of actual values per group; null pairs are counted as skipped."""
    return pairs_df.groupBy(*keys).agg(
        count("y").alias("n"),
        count_if(col("y").isNull()).alias("n_skipped"),
        mse().alias("mse"),
        sqrt(mse()).alias("rmse"),
        mae().alias("mae"),
        mape().alias("mape"),
        r2().alias("r2"),
        F.min("y").alias("y_min"),
        F.max("y").alias("y_max"),
    )


def error_summary_by_units(
    df: DataFrame,
    keys: Sequence[str],
    pairs_by_units: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Compute :func:`error_summary` in one pass for several ``units``, each with its own (actual, predicted) pair."""
    entries = [
        {"units": units, "y": y_true, "p": y_pred}
        for units, (y_true, y_pred) in pairs_by_units.items()
    ]
    long_df = df.select(*keys, explode_entries(entries))
    return error_summary(
        with_prediction_pair(long_df, col("y"), col("p")), [*keys, "units"]
    )


def error_breakdown(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the bias and error magnitude per group, to show where a model underperforms."""
    return pairs_df.groupBy(*keys).agg(
        count("y").alias("n"),
        avg(residual()).alias("bias"),
        mae().alias("mae"),
        sqrt(mse()).alias("rmse"),
        nmae().alias("nmae"),
    )
