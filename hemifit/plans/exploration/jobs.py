"""Jobs that profile the measurements and feature matrices before any model is trained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hemifit.functions.naming import FACTOR, TARGET
from hemifit.functions.numeric import finite, is_finite
from hemifit.operators import distributions, profiling
from hemifit.operators.quantiles import QUARTILES
from hemifit.operators.reshape import melt, melt_array
from hemifit.sources.inputs import read_input
from hemifit.sources.reports import save_reports
from hemifit.sources.samples import MEASURES
from hemifit.sources.workspace import output_folder

PREVIEW_ROWS = 5
_FOLDER_AND_COLUMN = ["folder", "column_name"]


def _read_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt(read_input(spark, data_dir, "samples"), ["row_id", "folder"], MEASURES)


def exploratory_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute missing value counts and summary statistics for every column in each source folder.

    Also saves the column names and types and the first five rows under ``exploration``.
    """
    samples = read_input(spark, data_dir, "samples")
    reports = {
        "summary": lambda: profiling.describe(
            _read_measures_long(spark, data_dir), _FOLDER_AND_COLUMN
        ),
        "column_types": lambda: profiling.column_types(samples),
        "first_rows": lambda: samples.orderBy("row_id").limit(PREVIEW_ROWS),
    }
    return save_reports(
        spark, reports, output_folder(spark, output_dir), "exploration"
    )["summary"]


def factor_level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and exact target quartiles for each factor level."""
    finite_factor_df = read_input(spark, data_dir, "samples").filter(is_finite(FACTOR))
    stats = profiling.describe(
        finite_factor_df.select(FACTOR, finite(TARGET).alias("value")), [FACTOR]
    )
    n_rows = (col("n") + col("n_missing")).alias("n_rows")
    return stats.select(FACTOR, n_rows, "n", "min_value", *QUARTILES, "max_value")


def folder_box_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per column and source folder, to compare distributions across folders."""
    return profiling.box_statistics(
        _read_measures_long(spark, data_dir), _FOLDER_AND_COLUMN
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements outside the IQR fences for their folder and column."""
    outliers = profiling.find_outliers(
        _read_measures_long(spark, data_dir), _FOLDER_AND_COLUMN
    )
    return outliers.select("row_id", "column_name", "folder", "value", "side", "fence")


def density_curves_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density curve of every column in each folder, with error below plot resolution."""
    values = _read_measures_long(spark, data_dir)
    curves = distributions.density_curves(
        values, _FOLDER_AND_COLUMN, terms=distributions.ESTIMATE_TERMS
    )
    return curves.select(
        *_FOLDER_AND_COLUMN, "point", "n", "grid_value", "bandwidth", "density"
    )


def feature_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and summary statistics of each feature matrix, regardless of width."""
    return profiling.matrix_profile(read_input(spark, data_dir, "feature_rows"))


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles of all matrix columns, to detect constant and discrete features."""
    values = melt_array(
        read_input(spark, data_dir, "feature_rows"), ["feature_set"], "features"
    )
    return profiling.sketch_profile(values, ["feature_set", "pos"])
