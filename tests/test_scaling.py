"""Tests for fitting, saving and inverting scalers."""

import numpy as np
import pandas as pd
import pytest

from hemifit.operators import scaling
from hemifit.plans.scaling import jobs
from hemifit.sources.tables import OverwriteTable
from tests import by_hand
from tests.support import MEASURES, get_executed_plan, read_table

JOBS = {
    "standardScaler": jobs.scale_standard,
    "robustScaler": jobs.scale_robust,
    "minMaxScaler": jobs.scale_min_max,
    "powerTransformer": jobs.scale_power,
}


def apply_yeo_johnson(values, lam):
    return np.array([by_hand.yeo_johnson(value, lam) for value in values])


def max_likelihood_exponent(values, low=-9.0, high=11.1):
    """Find the maximum-likelihood Yeo-Johnson exponent for all values using ternary search."""
    jacobian = np.sum(np.sign(values) * np.log1p(np.abs(values)))

    def log_likelihood(lam):
        return (
            -len(values) / 2 * np.log(apply_yeo_johnson(values, lam).var())
            + (lam - 1) * jacobian
        )

    while high - low > 1e-7:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return low


def read_finite_measures(folder):
    samples = read_table(folder, "samples").set_index("row_id").sort_index()
    return samples[MEASURES].where(np.isfinite), samples.folder == "training"


def check_power_fit(row, values):
    transformed = apply_yeo_johnson(values, row.lam)
    assert row.n == len(values)
    assert row.lam == pytest.approx(max_likelihood_exponent(values), abs=2e-6)
    assert (row.center, row.spread) == pytest.approx(
        (transformed.mean(), transformed.std()), rel=1e-9
    )


def test_power_fit_maximizes_likelihood_over_all_values(spark, any_dir):
    measures, is_training = read_finite_measures(any_dir)
    fit_rows = jobs.fit_power_scaler(spark, any_dir).collect()
    assert sorted(row.column_name for row in fit_rows) == sorted(MEASURES)
    for row in fit_rows:
        check_power_fit(row, measures[row.column_name][is_training].dropna().tolist())


def test_power_fit_finds_exponents_far_from_one(spark):
    rng = np.random.default_rng(2)
    samples = pd.DataFrame(
        {
            "left_skewed": 30 - rng.gamma(3, size=600),
            "right_skewed": rng.gamma(2, 0.06, 600),
            "negative": -rng.lognormal(2, 2, 600),
            "huge": rng.lognormal(0, 12, 600),
            "vanishing": np.append(rng.random(300) * 1e-80, rng.random(300) + 1),
            "two_values": rng.choice([-1.0, 2.0], 600),
        }
    )
    for row in scaling.fit_columns(
        spark.createDataFrame(samples), list(samples), "powerTransformer"
    ).collect():
        check_power_fit(row, samples[row.column_name].tolist())


def test_power_scaling_standardizes_and_preserves_order(spark, any_dir):
    measures, is_training = read_finite_measures(any_dir)
    scaled = (
        jobs.scale_power(spark, any_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()[MEASURES]
    )
    np.testing.assert_allclose(scaled[is_training].mean(), 0, atol=1e-8)
    np.testing.assert_allclose(scaled[is_training].std(ddof=0), 1, atol=1e-8)
    for name in MEASURES:
        assert scaled[name][
            measures[name].dropna().sort_values().index
        ].is_monotonic_increasing


@pytest.mark.parametrize("normalization", JOBS)
def test_saved_scalers_restore_original_values(
    spark, awkward_dir, tmp_path, normalization
):
    scaled_df = JOBS[normalization](spark, awkward_dir, str(tmp_path))
    scalers = scaling.load_scalers(
        OverwriteTable(spark, f"{tmp_path}/scalers/{normalization}").read(), MEASURES
    )
    restored = (
        scaling.invert_scalers(scaled_df, scalers)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        restored[MEASURES], read_finite_measures(awkward_dir)[0], rtol=1e-9, atol=1e-9
    )
    assert "Exchange" not in get_executed_plan(scaled_df)


@pytest.mark.parametrize("normalization", scaling.NORMALIZATIONS)
def test_constant_columns_are_centered_and_empty_columns_are_null(spark, normalization):
    df = spark.createDataFrame(
        [(0.1, None)] * 7 + [(2.1, 5.0)], "constant double, empty double"
    )
    fit_df = scaling.fit_columns(df.where("constant < 1"), df.columns, normalization)
    scaled = sorted(
        scaling.apply_scalers(df, scaling.load_scalers(fit_df, df.columns))
        .distinct()
        .collect()
    )
    shift = 0.0 if normalization == "None" else 0.1
    assert [tuple(row) for row in scaled] == [
        (pytest.approx(value - shift), None) for value in (0.1, 2.1)
    ]


def test_unknown_normalization_error_lists_valid_options(spark):
    with pytest.raises(
        ValueError,
        match="standardScaler, robustScaler, powerTransformer, minMaxScaler, None",
    ):
        scaling.fit_columns(spark.range(1), ["id"], "StandardScaler")


def test_approx_robust_fit_is_within_rank_error(spark, any_dir):
    measures, is_training = read_finite_measures(any_dir)
    fit_rows = jobs.robust_scaler_approx(spark, any_dir).collect()
    assert len(fit_rows) == len(MEASURES)
    for row in fit_rows:
        values = measures[row.column_name][is_training].dropna()
        assert (row.n, row.spread) == (len(values), row.q3 - row.q1 or 1)
        assert all(
            map(
                by_hand.is_close_quantile,
                (row.q1, row.center, row.q3),
                [values] * 3,
                (0.25, 0.5, 0.75),
            )
        )
