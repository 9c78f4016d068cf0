"""Compare feature sets using the top trials in their exported study results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    when,
)

from hemifit.functions.numeric import min_max_scale
from hemifit.operators.datasets import FEATURE_WIDTHS
from hemifit.operators.joins import attach
from hemifit.operators.ordering import first_rows
from hemifit.sources.workspace import materialize
from hemifit.studies.summaries import TOP_TRIALS

# Studies that differ only in their feature set form a pool.
POOL_KEYS = ["normalization", "iteration"]
SMALLEST_MARKER, LARGEST_MARKER = 50, 200


def compare_studies(parsed_lines: DataFrame, top_n: int = TOP_TRIALS) -> DataFrame:
    """Return each study's top valid rows, with a ``marker_size`` scaled by model size and the pool's best nMAE."""
    study_keys = [*POOL_KEYS, "feature_set"]
    output_cols = ["trial_number", "duration", "nmae", "n_params"]
    deduped = parsed_lines.groupBy(*study_keys, "line", "val_loss", *output_cols).agg(
        F.min("line_order").alias("line_order")
    )
    order_by = [asc_nulls_last("val_loss"), "trial_number", "line_order"]
    top_rows = materialize(
        first_rows(deduped, study_keys, order_by, top_n).select(
            *study_keys, "place", *output_cols
        )
    )

    size = col("n_params").cast("double")
    pool_stats = top_rows.groupBy(*POOL_KEYS).agg(
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
        F.min("nmae").alias("best_nmae"),
    )
    relative_size = coalesce(
        min_max_scale(size, col("smallest"), col("largest")), lit(0.5)
    )
    marker_size = when(
        size.isNotNull(),
        SMALLEST_MARKER + relative_size * (LARGEST_MARKER - SMALLEST_MARKER),
    )
    return attach(top_rows, pool_stats, POOL_KEYS).select(
        *top_rows.columns, marker_size.alias("marker_size"), "best_nmae"
    )


def build_size_legend(comparison: DataFrame) -> DataFrame:
    """Return the minimum, midpoint and maximum model size for each pool."""
    sizes = comparison.groupBy(*POOL_KEYS).agg(
        F.min("n_params").alias("smallest"), F.max("n_params").alias("largest")
    )
    return sizes.select(
        *POOL_KEYS,
        "smallest",
        expr("try_add(smallest, largest) div 2").alias("middle"),
        "largest",
    )


def find_incomplete_pools(comparison: DataFrame) -> DataFrame:
    """Return pools that lack one or more standard feature sets, listed in the ``missing`` column."""
    standard_feature_set = when(
        col("feature_set").isin(*FEATURE_WIDTHS), col("feature_set")
    )
    missing = array_except(lit(list(FEATURE_WIDTHS)), collect_set(standard_feature_set))
    return (
        comparison.groupBy(*POOL_KEYS)
        .agg(missing.alias("missing"))
        .filter(F.size("missing") > 0)
    )
