"""Tests for column expressions, using Python's arithmetic and formatting as the reference."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hemifit.functions import numeric
from hemifit.functions.losses import LOSSES, get_loss
from hemifit.functions.naming import feature_names
from hemifit.functions.scalers import Scaler
from hemifit.network.architecture import (
    WIDTHS,
    Architecture,
    count_params,
    hidden_widths,
)
from hemifit.session import create_small_dataframe
from tests import by_hand


def evaluate(spark, expression, values, data_type="double"):
    df = create_small_dataframe(
        spark, [{"v": value} for value in values], f"v {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("decimals", [1, 6])
def test_format_scientific_matches_printf_including_rounding_ties(spark, decimals):
    rng = random.Random(1)
    mantissas = (rng.randrange(10**decimals, 10 ** (decimals + 1)) for _ in range(6000))
    ties = [float(f"{mantissa}5e{rng.randint(-12, 6)}") for mantissa in mantissas]
    values = [0.0, -0.0, -0.5, 1e100, 1e-100, 9.9999996, 1.7e308, *ties]
    assert evaluate(spark, numeric.format_scientific("v", decimals), values) == [
        f"{v:.{decimals}e}" for v in values
    ]


def test_format_scientific_returns_null_for_non_finite_values(spark):
    assert (
        evaluate(
            spark, numeric.format_scientific("v"), [None, math.nan, math.inf, -math.inf]
        )
        == [None] * 4
    )


def test_parse_double_rejects_non_decimal_strings(spark):
    cases = {" 1.5e+01 ": 15.0, "-.5": -0.5, "7.": 7.0, "-inf": -math.inf}
    cases |= dict.fromkeys(["nan", "1d", "2f", "0x1p3", "1,5", "1 2", "", None])
    assert evaluate(spark, numeric.parse_double("v"), cases, "string") == list(
        cases.values()
    )


def test_parse_integer_preserves_precision(spark):
    cases = {
        "123.0": 123,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
    }
    cases |= dict.fromkeys(
        ["9223372036854775808", "1.5", "1e-30", "inf", "1e999999999", "x"]
    )
    assert evaluate(
        spark, numeric.parse_integer("v", "bigint"), cases, "string"
    ) == list(cases.values())


def test_all_finite_detects_null_nan_and_infinity(spark):
    arrays = [
        [],
        [1.0, -2.0],
        [1.0, None],
        [math.nan],
        [0.0, math.inf],
        [-math.inf, 0.0],
        [None, -math.inf],
        None,
    ]
    assert (
        evaluate(spark, numeric.all_finite("v"), arrays, "array<double>")
        == [True, True] + [False] * 6
    )


@pytest.mark.parametrize("lam", [None, -0.7, 0.0, 0.5, 1.0, 2.0, 3.0])
def test_scaler_matches_in_spark_and_numpy_and_round_trips(spark, lam):
    scaler = Scaler(0.5, 2.0, lam)
    values = [-30.0, -0.2, 0.0, 0.4, 55.0]
    expected = pytest.approx([by_hand.scale(value, vars(scaler)) for value in values])
    assert evaluate(spark, scaler.apply("v"), values) == expected
    assert list(scaler.apply_to_array(np.array(values))) == expected
    assert evaluate(spark, scaler.invert(scaler.apply("v")), values) == pytest.approx(
        values
    )


def test_inverse_is_null_outside_transform_range(spark):
    assert evaluate(spark, Scaler(0.0, 1.0, -0.5).invert("v"), [2.0, 3.0]) == [
        None,
        None,
    ]
    assert evaluate(spark, Scaler(0.0, 1.0, 2.5).invert("v"), [-2.0, -3.0]) == [
        None,
        None,
    ]


@pytest.mark.parametrize("name", LOSSES)
def test_loss_matches_in_spark_and_numpy_and_slope_matches_finite_differences(
    spark, name
):
    loss = get_loss(name)
    errors = np.array([-3.0, -0.4, 0.2, 0.999, 1.5])
    np.testing.assert_allclose(
        evaluate(spark, loss.of_column(col("v")), errors), loss.of_array(errors)
    )
    np.testing.assert_allclose(
        loss.slope(errors),
        (loss.of_array(errors + 1e-6) - loss.of_array(errors - 1e-6)) / 2e-6,
    )


def test_feature_names_are_inferred_from_column_count_or_tag():
    assert feature_names("X4", 3) == ["zen", "azi", "ufac"]
    assert feature_names("old/X3.npy", 4) == ["zen", "azi", "ufac", "sph_3"]
    assert feature_names("any", 4) == ["x", "y", "z", "ufac"]
    assert feature_names("x3", 2) == ["sph_0", "sph_1"]
    with pytest.raises(ValueError, match="only 2"):
        feature_names("X4", 2)


def test_layer_widths_are_clamped():
    assert Architecture(4, 3, 32, "downward").sizes == [4, 64, 64, 64, 1]
    assert Architecture(4, 3, 700, "upward").sizes == [4, 700, 1400, 2048, 1]
    assert Architecture(4, 5, 900).n_params == 3_249_001


def test_parameter_counts_match_in_spark_and_python(spark):
    shapes = [
        dict(zip(("width", "nhl", "nhu"), shape))
        for shape in product(WIDTHS, (1, 4, 70), (1, 333, 3000))
    ]
    count_expr = count_params(
        lit(4), hidden_widths(col("v.width"), col("v.nhl"), col("v.nhu"))
    )
    actual = evaluate(
        spark, count_expr, shapes, "struct<width: string, nhl: int, nhu: int>"
    )
    assert actual == [Architecture(4, **shape).n_params for shape in shapes]
