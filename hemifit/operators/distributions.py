"""Histograms and Gaussian kernel density estimates for long-format data: group keys and a finite or null ``value``."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from itertools import accumulate, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
)

from hemifit.functions.numeric import linspace_point, evaluate_polynomial
from hemifit.operators.joins import attach
from hemifit.operators.reshape import fill_series

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
CELLS_PER_BANDWIDTH = 8
# Beyond this many bandwidths the kernel is below 1e-31 of its peak.
KERNEL_CUTOFF = 12
# Series terms needed for double-precision accuracy, and for an error below 1e-4 of the kernel's peak.
EXACT_TERMS = 12
ESTIMATE_TERMS = 3


def count_bins(
    df: DataFrame, keys: Sequence[str], position: Column, bins: Column | int
) -> DataFrame:
    """Count rows as ``n`` per group and ``bin``, the floor of ``position``; the last bin includes its upper edge.

    Empty bins are included.
    """
    bin_index = least(floor(position), lit(bins) - 1).alias("bin")
    return fill_series(
        df.groupBy(*keys, bin_index).agg(count("*").alias("n")), keys, "bin", "n", bins
    )


def histogram(
    df: DataFrame, keys: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each group's range; constant groups use a range of width 1."""
    value = col("value")
    low = col("low")
    high = col("high")
    df = df.filter(value.isNotNull())
    ranges_df = df.groupBy(*keys).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    position = when(low == high, bins // 2).otherwise(
        bins * (value - low) / (high - low)
    )
    counts_df = count_bins(
        attach(df, ranges_df, keys), [*keys, "low", "high"], position, bins
    )
    margin = when(low == high, 0.5).otherwise(0.0)
    return counts_df.select(
        *keys,
        "bin",
        linspace_point(low - margin, high + margin, col("bin"), bins).alias("low_edge"),
        linspace_point(low - margin, high + margin, col("bin") + 1, bins).alias(
            "high_edge"
        ),
        "n",
    )


def density_curves(
    df: DataFrame,
    keys: Sequence[str],
    points: int = CURVE_POINTS,
    terms: int = EXACT_TERMS,
) -> DataFrame:
    """Estimate the Gaussian kernel density with Scott's bandwidth on a uniform grid over each group's range.

    Returns ``point``, ``grid_value`` and ``density`` with the group's ``n``, ``low``, ``high`` and
    ``bandwidth``. Groups with fewer than two distinct values are omitted.

    Rows are never cross joined with grid points. As in the fast Gauss transform (Greengard and Strain, 1991),
    the values in each narrow cell are aggregated into ``terms`` moments, from which their kernel sum is evaluated
    as a power series. The cost per row is one exponential, regardless of grid resolution.
    """
    df = df.filter(col("value").isNotNull())
    stats_df = df.groupBy(*keys).agg(
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (stddev_samp("value") * F.pow(count("*"), -0.2)).alias("bandwidth"),
    )
    curve_keys = stats_df.columns
    cells_df = _cell_moments(
        attach(df, stats_df.filter("low < high AND bandwidth > 0"), keys),
        curve_keys,
        terms,
    )
    # There are far fewer cells than rows, and repartitioning them by curve avoids any further shuffle.
    sums_df = fill_series(
        _kernel_sums(cells_df.repartition(*curve_keys), curve_keys, points, terms),
        curve_keys,
        "point",
        "mass",
        points,
    )
    return sums_df.select(
        *curve_keys,
        "point",
        linspace_point(col("low"), col("high"), col("point"), points - 1).alias(
            "grid_value"
        ),
        (col("mass") / (col("n") * col("bandwidth") * math.sqrt(math.tau))).alias(
            "density"
        ),
    )


def _cell_moments(df: DataFrame, curve_keys: Sequence[str], terms: int) -> DataFrame:
    """Sum ``exp(-d^2 / 2) * d^k`` per cell, where d is a value's offset from the cell's ``center``.

    Centers and offsets are measured in bandwidths, with the group's minimum as the origin.
    """
    position = (col("value") - col("low")) / col("bandwidth")
    center = rint(position * CELLS_PER_BANDWIDTH) / CELLS_PER_BANDWIDTH
    offset = col("offset")
    offsets_df = df.select(
        *curve_keys, center.alias("center"), (position - center).alias("offset")
    )
    weighted_df = offsets_df.withColumn("weight", exp(offset * offset * -0.5))
    powers = accumulate(repeat(offset, terms - 1), operator.mul, initial=col("weight"))
    return weighted_df.groupBy(*curve_keys, "center").agg(
        *[F.sum(power).alias(f"moment_{k}") for k, power in enumerate(powers)]
    )


def _kernel_sums(
    cells_df: DataFrame, curve_keys: Sequence[str], points: int, terms: int
) -> DataFrame:
    """Compute the kernel sum ``mass`` at each grid point within the kernel cutoff of at least one cell."""
    center = col("center")
    spacing = (col("high") - col("low")) / col("bandwidth") / (points - 1)
    first_point = greatest(floor((center - KERNEL_CUTOFF) / spacing), lit(0))
    last_point = least(ceil((center + KERNEL_CUTOFF) / spacing), lit(points - 1))
    cell_points_df = cells_df.withColumn(
        "point", explode(sequence(first_point, last_point))
    )
    distance = col("distance")
    series = evaluate_polynomial(
        distance,
        [col(f"moment_{k}") / math.factorial(k) for k in reversed(range(terms))],
    )
    return (
        cell_points_df.withColumn("distance", col("point") * spacing - center)
        .filter(F.abs(distance) <= KERNEL_CUTOFF)
        .groupBy(*curve_keys, "point")
        .agg(F.sum(exp(distance * distance * -0.5) * series).alias("mass"))
    )
