"""Parallel coordinates plot data, with each hyperparameter rescaled to the range of the first axis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log

from hemifit.functions.numeric import min_max_scale
from hemifit.operators.joins import attach
from hemifit.operators.reshape import explode_entries
from hemifit.sources.workspace import materialize
from hemifit.studies.params import with_codes
from hemifit.studies.trials import LOG_PARAMS

# Maps each axis label to its results table column, in display order.
AXES = {
    "st": "st",
    "nhu": "nhu",
    "nhl": "nhl",
    "lr": "lr",
    "bs": "bs",
    "wd": "wd",
    "do": "dropout",
}
ENCODED_COLUMNS = ("st", "bs")
# Fixed axis and colour ranges make plots comparable across studies.
FIXED_RANGES = {
    "nhu": (32, 1024),
    "nhl": (1, 10),
    "lr": (1e-5, 1e-3),
    "wd": (1e-6, 1e-3),
    "dropout": (0, 0.5),
    "nmae": (0, 12.5),
    "r2": (0.9, 1),
    "duration": (0, 200),
    "n_params": (1e5, 4e7),
}
FIXED_COLOR_RANGE = (1, 10)


def build_parallel_coordinates(
    results: DataFrame,
    color_by: str = "nmae",
    fixed_ranges: bool = True,
    color_axis: bool = False,
    log_axes: bool = False,
) -> DataFrame:
    """Return one row per trial and axis with the ``raw`` value, scaled value ``z`` and the trial's ``color_pos``.

    Width and batch size are label-encoded per study. Encoded columns always use the study's own min and max as
    their range, as do all columns when ``fixed_ranges`` is false. ``color_axis`` adds ``color_by`` as the last axis.
    ``log_axes`` puts learning rate and weight decay on a log scale.
    """
    if color_by not in results.columns:
        raise ValueError(
            f"Cannot colour by {color_by!r}; the results table has {', '.join(results.columns)}"
        )
    axes = {label: column for label, column in AXES.items() if column != color_by}
    plot_cols = [*axes.values(), color_by]
    if color_axis:
        axes[color_by] = color_by
    encoded, _ = with_codes(
        materialize(results.select("trial_id", "study_id", *plot_cols)), ENCODED_COLUMNS
    )
    numeric_results = encoded.withColumns(
        {name: col(f"{name}_code") for name in ENCODED_COLUMNS}
    )
    study_bounds = numeric_results.groupBy("study_id").agg(
        *[array(F.min(name), F.max(name)).alias(f"{name}_ends") for name in plot_cols]
    )

    def get_bounds(
        column: str, fixed_bounds: tuple[float, float] | None
    ) -> tuple[Column, Column]:
        if fixed_bounds and fixed_ranges and column not in ENCODED_COLUMNS:
            return lit(fixed_bounds[0]), lit(fixed_bounds[1])
        return col(f"{column}_ends")[0], col(f"{column}_ends")[1]

    z_min, z_max = get_bounds(plot_cols[0], FIXED_RANGES.get(plot_cols[0]))

    def build_point(axis_no: int, label: str) -> dict:
        column = axes[label]
        raw = col(column).cast("double")
        scale_args = [raw, *get_bounds(column, FIXED_RANGES.get(column))]
        if log_axes and column in LOG_PARAMS:
            scale_args = [log(arg) for arg in scale_args]
        rescaled = z_min + min_max_scale(*scale_args) * (z_max - z_min)
        return {
            "axis_no": axis_no,
            "axis": label,
            "raw": raw,
            "z": rescaled if axis_no else raw,
        }

    color_pos = min_max_scale(
        col(color_by), *get_bounds(color_by, FIXED_COLOR_RANGE)
    ).alias("color_pos")
    points = explode_entries(
        build_point(axis_no, label) for axis_no, label in enumerate(axes)
    )
    coordinates = attach(numeric_results, study_bounds, ["study_id"]).select(
        "trial_id", "study_id", points, color_pos
    )
    return coordinates.select(
        "trial_id", "axis_no", "study_id", "axis", "raw", "z", "color_pos"
    )
