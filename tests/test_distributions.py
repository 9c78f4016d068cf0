"""Tests for normal Q-Q plots and approximate profiles against exact in-memory computations."""

from statistics import NormalDist

import numpy as np
import pytest

from hemifit.plans.evaluation import jobs as evaluation
from hemifit.plans.exploration import jobs as exploration
from tests import by_hand
from tests.support import MEASURES, assert_same_rows, finite_rows, read_table


def residuals_by_run(folder):
    rows = finite_rows(
        read_table(folder, "scored_rows"), ["true_value", "predicted_value"]
    )
    rows = rows.assign(
        residual=rows.true_value.astype(float) - rows.predicted_value.astype(float)
    )
    return dict(list(rows.sort_values(["residual", "row_no"]).groupby("run_id")))


def plotting_positions(n):
    positions = [(rank - 0.3175) / (n + 0.365) for rank in range(1, n + 1)]
    positions[0], positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    return positions


def test_qq_points(spark, any_dir):
    expected = [
        {
            "run_id": run_id,
            "row_no": row.row_no,
            "place": rank,
            "residual": row.residual,
            "probability": probability,
            "theoretical": NormalDist().inv_cdf(probability),
        }
        for run_id, rows in residuals_by_run(any_dir).items()
        for rank, (row, probability) in enumerate(
            zip(rows.itertuples(), plotting_positions(len(rows))), 1
        )
    ]
    assert_same_rows(evaluation.qq_points(spark, any_dir), expected)


def test_qq_line(spark, any_dir, as_if_large):
    expected = []
    for run_id, rows in residuals_by_run(any_dir).items():
        if len(rows) >= 2:
            quantiles = [NormalDist().inv_cdf(p) for p in plotting_positions(len(rows))]
            slope, intercept = np.polyfit(quantiles, rows.residual, 1)
            r = (
                np.corrcoef(quantiles, rows.residual)[0, 1]
                if rows.residual.nunique() > 1
                else None
            )
            expected.append(
                {
                    "run_id": run_id,
                    "n": len(rows),
                    "slope": slope,
                    "intercept": intercept,
                    "r": r,
                }
            )
    assert_same_rows(evaluation.qq_fit(spark, any_dir), expected)


def test_approx_qq_percentiles(spark, any_dir):
    runs = residuals_by_run(any_dir)
    estimates = (
        evaluation.qq_quantiles_approx(spark, any_dir).toPandas().sort_values("pct")
    )
    assert set(estimates.run_id) == set(runs)
    for run_id, rows in estimates.groupby("run_id"):
        assert list(rows.pct) == list(range(1, 100))
        assert rows.residual.is_monotonic_increasing
        for row in rows.itertuples():
            assert (row.n, row.theoretical) == (
                len(runs[run_id]),
                pytest.approx(NormalDist().inv_cdf(row.pct / 100)),
            )
            assert by_hand.is_close_quantile(
                row.residual, runs[run_id].residual, row.pct / 100
            )


def test_approx_density_curves(spark, any_dir):
    melted = finite_rows(
        read_table(any_dir, "samples").melt("folder", MEASURES, "column_name"),
        ["value"],
    )
    groups = {
        key: rows.value
        for key, rows in melted.groupby(["folder", "column_name"])
        if rows.value.nunique() > 1
    }
    curves = (
        exploration.density_curves_approx(spark, any_dir)
        .toPandas()
        .sort_values("point")
    )
    assert len(curves) == 200 * len(groups)
    for key, curve in curves.groupby(["folder", "column_name"]):
        values = groups[key].to_numpy()
        expected = by_hand.kernel_density(values, curve.grid_value)
        np.testing.assert_allclose(
            curve.grid_value, np.linspace(values.min(), values.max(), 200), atol=1e-9
        )
        np.testing.assert_allclose(
            curve.bandwidth, values.std(ddof=1) * len(values) ** -0.2
        )
        np.testing.assert_allclose(curve.density, expected, atol=1e-4 * expected.max())
        assert (curve.density >= 0).all()


def test_approx_feature_profile(spark, any_dir):
    exploded = read_table(any_dir, "feature_rows").explode("features")
    exploded = finite_rows(
        exploded.assign(pos=exploded.groupby(level=0).cumcount()), ["features"]
    )
    groups = {
        key: rows.features.astype(float)
        for key, rows in exploded.groupby(["feature_set", "pos"])
    }
    profile = exploration.feature_profile_approx(spark, any_dir).collect()
    assert len(profile) == len(groups)
    for row in profile:
        values = groups[row.feature_set, row.pos]
        assert (row.n, row.n_distinct) == (
            len(values),
            pytest.approx(values.nunique(), rel=0.03),
        )
        assert all(
            map(
                by_hand.is_close_quantile,
                (row.q1, row.median, row.q3),
                [values] * 3,
                (0.25, 0.5, 0.75),
            )
        )
