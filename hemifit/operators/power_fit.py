"""Maximum-likelihood estimation of the Yeo-Johnson lambda in two passes over the data.

In terms of ``u = sign(v) * ln(1 + |v|)`` the transform is a smooth exponential for every lambda. Spark
therefore aggregates each group to the count and first three moments of ``u`` in a few thousand narrow bins.
Two-point Gaussian quadrature per bin reproduces those moments, and with them the likelihood to about ten
digits, so the search for lambda never rescans the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p, rint, signum
from pyspark.sql.types import StructType

from hemifit.functions.numeric import min_max_scale
from hemifit.functions.scalers import yeo_johnson_from_signed_logs
from hemifit.operators.joins import attach
from hemifit.session import ship_package

NUM_BINS = 4096
# Below this variance, in squared bin widths, a bin's skewness is dominated by floating-point error.
MIN_SKEWED_VARIANCE = 1e-10
EXPONENT_TOLERANCE = 1e-8
GRID_POINTS = 9
MAX_GRIDS = 200
# Bounds lambda so that the squares of transformed values do not overflow a double.
MAX_LOG_MAGNITUDE = 340.0
FIT_SCHEMA = "n bigint, center double, spread double, lam double"


def fit_power(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group of finite values, returning ``n``, ``lam`` and the post-transform ``center`` and ``spread``."""
    ship_package(values.sparkSession)
    signed_logs = values.withColumn("u", signum("value") * log1p(F.abs("value")))
    ranges = signed_logs.groupBy(*keys).agg(
        F.min("u").alias("low"), F.max("u").alias("high")
    )
    bin_position = min_max_scale(col("u"), col("low"), col("high")) * NUM_BINS
    offset = col("offset")
    bin_stats = (
        attach(signed_logs, ranges, keys)
        .withColumns(
            {"cell": rint(bin_position), "offset": bin_position - rint(bin_position)}
        )
        .groupBy(*ranges.columns, "cell", (col("u") < 0).alias("negative"))
        .agg(
            count("*").alias("n"),
            avg(offset).alias("first"),
            avg(offset * offset).alias("second"),
            avg(offset * offset * offset).alias("third"),
            F.min("value").alias("lowest"),
        )
    )

    def fit_group(group: pa.Table) -> pa.Table:
        params = {
            name: [value]
            for name, value in _fit_from_bins(group.sort_by("lowest")).items()
        }
        return pa.table({**{key: group[key][:1] for key in keys}, **params})

    schema = StructType([*values.select(*keys).schema, *StructType.fromDDL(FIT_SCHEMA)])
    return bin_stats.groupBy(*keys).applyInArrow(fit_group, schema)


def _gauss_quadrature(bin_stats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return two Gaussian quadrature nodes per bin and their weights, which sum to 1 across all bins."""
    n, low, high, bin_index, m1, m2, m3 = (
        bin_stats[name].to_numpy()
        for name in ("n", "low", "high", "cell", "first", "second", "third")
    )
    variance = np.maximum(m2 - m1**2, 0)
    central_m3 = m3 - 3 * m1 * m2 + 2 * m1**3
    skew = np.divide(
        central_m3,
        variance**1.5,
        out=np.zeros_like(variance),
        where=variance > MIN_SKEWED_VARIANCE,
    )
    z_scores = skew / 2 + np.outer([-1, 1], np.hypot(1, skew / 2))
    positions = bin_index + m1 + np.sqrt(variance) * z_scores
    return (low + (high - low) * positions / NUM_BINS).ravel(), (
        n / n.sum() / (1 + z_scores**2)
    ).ravel()


def _fit_from_bins(bin_stats: pa.Table) -> dict[str, float]:
    n = sum(bin_stats["n"].to_pylist())
    if len(bin_stats) == 1:
        return {
            "n": n,
            "center": bin_stats["lowest"][0].as_py(),
            "spread": 1.0,
            "lam": 1.0,
        }
    logs, weights = _gauss_quadrature(bin_stats)
    mean_log = weights @ logs

    def mean_log_likelihood(lam: float) -> float:
        return (lam - 1) * mean_log - _transformed_log_stddev(logs, weights, lam)

    lam = _maximize_by_grid_search(mean_log_likelihood)
    center = weights @ yeo_johnson_from_signed_logs(logs, lam)
    spread = np.exp(_transformed_log_stddev(logs, weights, lam))
    return {"n": n, "center": float(center), "spread": float(spread), "lam": lam}


def _transformed_log_stddev(logs: np.ndarray, weights: np.ndarray, lam: float) -> float:
    """Return the log standard deviation of the transformed values, or infinity if ``lam`` is out of bounds."""
    exponents = np.where(logs >= 0, lam, lam - 2)
    max_index = np.argmax(exponents * logs)
    if abs(exponents[max_index] * logs[max_index]) > MAX_LOG_MAGNITUDE:
        return np.inf
    if exponents[max_index] != 0 and (exponents == exponents[max_index]).all():
        # Same-sign values can saturate near the asymptote; factor out the largest term to preserve precision.
        log_factor = exponents[max_index] * logs[max_index]
        transformed = np.expm1(exponents * (logs - logs[max_index])) / exponents
    else:
        log_factor = 0.0
        transformed = yeo_johnson_from_signed_logs(logs, lam)
    variance = weights @ (transformed - weights @ transformed) ** 2
    return log_factor + 0.5 * np.log(variance) if variance > 0 else np.inf


def _maximize_by_grid_search(objective: Callable[[float], float]) -> float:
    """Maximize a concave objective: expand the grid while the best point is on its boundary, then refine it."""
    best, radius = 1.0, 4.0
    for _ in range(MAX_GRIDS):
        grid = np.linspace(best - radius, best + radius, GRID_POINTS)
        index = int(np.argmax([objective(point) for point in grid]))
        best = float(grid[index])
        radius = radius * 2 if index in (0, GRID_POINTS - 1) else grid[1] - grid[0]
        if radius < EXPONENT_TOLERANCE:
            break
    return best
