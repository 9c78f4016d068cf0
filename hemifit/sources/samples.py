"""Constants and helpers for the ``samples`` measurement table and the ``scored_rows`` evaluation results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hemifit.functions.naming import ANGLE_FEATURES, TARGET
from hemifit.functions.numeric import all_of, finite, is_finite, parse_double

MEASURES = (*ANGLE_FEATURES, TARGET)
# Feature set that matches the column layout of the measurements.
FEATURE_SET = "X3"
# Source folders of the measurements.
TRAINING = "training"
HELD_OUT = "test_validation"
# Saved models that take a measurement's direction as angles and as a vector, respectively.
ANGLE_MODEL = "X3_standardScaler"
VECTOR_MODEL = "X4_standardScaler"


def filter_by_folder(samples: DataFrame, folder: str) -> DataFrame:
    """Return the samples from the given source folder."""
    return samples.filter(col("folder") == folder)


def filter_valid_samples(samples: DataFrame, folder: str) -> DataFrame:
    """Return the samples from ``folder`` whose features and target are all finite."""
    return (
        filter_by_folder(samples, folder)
        .filter(all_of(map(is_finite, MEASURES)))
        .select("row_id", *MEASURES)
    )


def original_prediction() -> Column:
    """Parse a scored row's prediction, in original units, as a double; null if invalid or non-finite."""
    return finite(parse_double("y_pred_original"))
