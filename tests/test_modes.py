"""End-to-end tests for the experiment modes and the tuning loop used by the first mode."""

import math
import time

import numpy as np
import pytest
from hemifit.plans.preparation import jobs as preparation
from hemifit.sources.filesystem import MissingFileError
from hemifit.sources.tables import OverwriteTable
from tests import by_hand
from tests.support import write_tables

STUDY_FOLDER = "tuning_results/X4/X4Model_standardScaler_4"


def read_saved_table(spark, folder, path):
    return OverwriteTable(spark, f"{folder}/{path}").read().toPandas()


def relative_absolute_error(results, folder):
    splits = by_hand.read_rows_by_split(folder, "X4", 4)
    assert dict(zip(results.row_id, results.f_1)) == splits["test"][4].to_dict()
    return (results.prediction - results.f_1).abs().mean() / (
        splits["train"][4].mean() - results.f_1
    ).abs().mean()


def test_preparation_requires_both_inputs_and_a_training_row(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        feature_rows=[{"row_id": 0, "feature_set": "X4", "features": [1.0] * 4}],
    )
    with pytest.raises(MissingFileError, match="target_rows"):
        preparation.prepare_dataset(spark, folder)
    assert preparation.prepare_dataset(
        spark, write_tables(tmp_path, target_rows=[{"row_id": 0, "f_1": 1.0}])
    ).isEmpty()
