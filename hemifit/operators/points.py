"""Convert responses to 3D points, treating each value as a radius along its direction."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, posexplode

from hemifit.functions.geometry import cartesian, unit_direction
from hemifit.functions.naming import FACTOR, TARGET
from hemifit.functions.numeric import all_of, indices, is_finite
from hemifit.sources.workspace import materialize

GRID_SIZE = 500
DEFAULT_FACTOR = 100.0
POINTS_PER_TASK = 1_000_000


def get_points_at_factor(df: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Return one factor level's finite rows, adding the target as radius ``r`` and coordinates ``px``, ``py``, ``pz``.

    The direction comes from ``zen`` and ``azi``, falling back to ``x``, ``y`` and ``z``.
    """
    for role, name in (("factor", FACTOR), ("target", TARGET)):
        if name not in df.columns:
            raise ValueError(f"The input lacks the {role} column {name!r}")
    if {"zen", "azi"} <= set(df.columns):
        direction_cols, direction = ["zen", "azi"], unit_direction("zen", "azi")
    elif {"x", "y", "z"} <= set(df.columns):
        direction_cols, direction = ["x", "y", "z"], [col(axis) for axis in "xyz"]
    else:
        raise ValueError(
            "The input lacks direction columns: either zen and azi, or x, y and z"
        )
    coordinates = {
        f"p{axis}": col(TARGET) * component
        for axis, component in zip("xyz", direction, strict=True)
    }
    level_df = df.filter(
        (col(FACTOR) == factor) & all_of(map(is_finite, [*direction_cols, TARGET]))
    )
    return level_df.withColumns({"r": col(TARGET), **coordinates})


def build_point_clouds(
    df: DataFrame, keep_cols: Sequence[str], radii: Sequence[Column]
) -> DataFrame:
    """Build one point cloud per radius along the ``zen`` and ``azi`` directions, numbered from 1 in ``series``."""
    valid_df = df.filter(is_finite("zen") & is_finite("azi"))
    return (
        valid_df.select(
            *keep_cols, "zen", "azi", posexplode(array(*radii)).alias("series", "r")
        )
        .filter(is_finite("r"))
        .select(
            *keep_cols,
            (col("series") + 1).alias("series"),
            "r",
            *cartesian("zen", "azi", "r"),
        )
    )


def _expand_zenith_steps(azimuths_df: DataFrame, size: int) -> DataFrame:
    """Explode each azimuth step ``j`` into all zenith steps ``i`` and add both angles."""
    if size < 2:
        raise ValueError(f"A grid needs at least two steps per angle, not {size}")
    angles = {
        "zen": math.pi / 2 * col("i") / (size - 1),
        "azi": math.tau * col("j") / (size - 1),
    }
    return azimuths_df.withColumn("i", explode(indices(size))).withColumns(angles)


def build_hemisphere_grid(
    spark: SparkSession, factor: float = DEFAULT_FACTOR, size: int = GRID_SIZE
) -> DataFrame:
    """Build a ``size`` by ``size`` grid of directions at one factor level, including the endpoints of both angles."""
    azimuths_df = spark.range(size).select(
        col("id").cast("int").alias("j"), lit(float(factor)).alias(FACTOR)
    )
    return _expand_zenith_steps(azimuths_df, size)


def build_hemisphere_grids(levels_df: DataFrame, size: int = GRID_SIZE) -> DataFrame:
    """Build a full grid for each row of ``levels_df``.

    Repartitions while there is still only one row per azimuth, so the exploded points are not shuffled.
    """
    levels_df = materialize(levels_df)
    parallelism = levels_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, math.ceil(levels_df.count() * size * size / POINTS_PER_TASK)
    )
    azimuths_df = levels_df.withColumn("j", explode(indices(size))).repartition(
        n_partitions, FACTOR, "j"
    )
    return _expand_zenith_steps(azimuths_df, size)
