"""Exact order statistics without a full sort, and single-pass approximate quantiles.

Inputs are long-format tables with group keys and a ``value`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    lit,
    log,
    percentile_approx,
    row_number,
    signum,
    when,
)

from hemifit.functions.numeric import any_of
from hemifit.operators.joins import attach
from hemifit.operators.ordering import fits_one_task, with_exclusive_running_sum
from hemifit.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000
BINS_PER_LOG_UNIT = 256
# Strict lower bound on the natural logarithm of any positive double.
MIN_LOG_VALUE = -746


def values_at_ranks(
    values: DataFrame,
    keys: Sequence[str],
    bin_expr: Column,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Return each group's size ``n`` and its values at the given ranks, one column per key of ``ranks``.

    Ranks are zero-based expressions of ``n``. ``bin_expr`` must be a non-decreasing mapping from values, which
    must not be null, to a bounded number of bins. The first pass counts rows per bin to locate each rank. The
    second pass filters to those bins, so only a small fraction of the values is shuffled and sorted.
    """
    bin_keys = [*keys, "_cell"]
    first_rank = col("_first")
    count = col("count")
    binned = values.select(*keys, "value", bin_expr.alias("_cell"))
    running_window = Window.partitionBy(*keys).orderBy("_cell")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = binned.groupBy(*bin_keys).count()
    bins = bins.withColumns(
        {
            "_first": F.sum(count).over(running_window) - count,
            "n": F.sum(count).over(full_window),
        }
    )
    last_rank = first_rank + count - 1
    contains_rank = {
        name: rank.between(first_rank, last_rank) for name, rank in ranks.items()
    }
    target_bins = materialize(bins.filter(any_of(contains_rank.values())))

    candidates = attach(binned, target_bins, bin_keys)
    if target_bins.filter(~fits_one_task(count)).isEmpty():
        row_num = row_number().over(Window.partitionBy(*bin_keys, "n").orderBy("value"))
        ranked = candidates.repartition(*keys, "n").withColumns(
            {"_first": first_rank + row_num - 1, "count": lit(1)}
        )
    else:
        # An oversized bin is often one repeated value, so aggregate duplicates before sorting.
        value_counts = materialize(
            candidates.groupBy(*bin_keys, "n", "_first", "value").count()
        )
        ranked = with_exclusive_running_sum(
            value_counts, bin_keys, ["value"], "count", "_lower"
        )
        ranked = ranked.withColumn("_first", first_rank + col("_lower"))
    agg_exprs = [
        F.max(when(condition, col("value"))).alias(name)
        for name, condition in contains_rank.items()
    ]
    return ranked.groupBy(*keys, "n").agg(*agg_exprs)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return each group's ``n`` and quantiles, linearly interpolated at position ``p * (n - 1)``. Ignores nulls."""
    positions = {name: p * (col("n") - 1) for name, p in probabilities.items()}
    ranks = {f"{name}_below": floor(position) for name, position in positions.items()}
    ranks |= {f"{name}_above": ceil(position) for name, position in positions.items()}

    def interpolate(name: str) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        fraction = positions[name] % 1
        from_lower = lower + (upper - lower) * fraction
        from_upper = upper - (upper - lower) * (1 - fraction)
        return when(fraction < 0.5, from_lower).otherwise(from_upper).alias(name)

    order_stats = values_at_ranks(
        values.filter(isnotnull("value")), keys, _log_bin(col("value")), ranks
    )
    return order_stats.select(*keys, "n", *map(interpolate, probabilities))


def _log_bin(value: Column) -> Column:
    """Map a value to a logarithmic bin, which works at any scale without an extra pass to compute the range."""
    magnitude = ceil((log(F.abs(value)) - MIN_LOG_VALUE) * BINS_PER_LOG_UNIT)
    return when(value == 0, 0).otherwise(signum(value).cast("bigint") * magnitude)


def sketched_quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Aggregate values into an array of approximate quantiles, using a mergeable sketch of bounded size."""
    return percentile_approx(value, list(probabilities), SKETCH_ACCURACY)
