"""Test that operators return exact results and balance work across tasks on skewed data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from hemifit.operators import joins, metrics, ordering
from hemifit.operators.distributions import density_curves
from hemifit.operators.quantiles import exact_quantiles
from tests import by_hand
from tests.support import get_executed_plan


@pytest.fixture
def lopsided():
    rng = np.random.default_rng(0)
    n = 6000
    return pd.DataFrame(
        {
            "key": rng.choice(
                ["hot", "warm", "b", "c", None], n, p=[0.8, 0.15, 0.02, 0.02, 0.01]
            ),
            "id": rng.permutation(n) * 2**33,
            "value": np.where(rng.random(n) < 0.5, 0.0, rng.normal(size=n)),
        }
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE and automatic broadcast joins so planned partition sizes are observable on small data."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_task_share(df) -> float:
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts(normalize=True)
        .max()
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("rows_per_slice", [1, 200, 10**6])
def test_positions_match_pandas_sort(
    spark, lopsided, monkeypatch, keys, rows_per_slice
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    ranked = ordering.with_position(
        spark.createDataFrame(lopsided), keys, ["value", "id"], size="n"
    ).toPandas()
    ranked = ranked.sort_values(["value", "id"]).assign(everything=0)
    groups = ranked.groupby([*keys, "everything"], dropna=False)
    assert len(ranked) == len(lopsided)
    assert list(ranked.pos) == list(groups.cumcount())
    assert list(ranked.n) == list(groups.id.transform("size"))


def test_running_minimum_propagates_across_slices(spark, lopsided, as_if_large):
    rows = ordering.with_exclusive_running_min(
        spark.createDataFrame(lopsided), ["key"], ["id"], "value", "low"
    ).toPandas()
    for _, group in rows.sort_values("id").groupby("key", dropna=False):
        np.testing.assert_array_equal(group.low, group.value.cummin().shift())


def test_hot_key_with_tied_values_is_sorted_across_tasks(
    spark, lopsided, monkeypatch, uncoalesced
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 100)
    monkeypatch.setattr(ordering, "ROWS_PER_SORT_TASK", 1000)
    ranked_df = ordering.with_position(
        spark.createDataFrame(lopsided), ["key"], ["value", "id"]
    )
    assert largest_task_share(ranked_df) < 0.3
    assert "SinglePartition" not in get_executed_plan(ranked_df)
    assert get_executed_plan(ranked_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_preserves_rows_and_distributes_hot_key(
    spark, lopsided, as_if_large, uncoalesced, how
):
    lookup = pd.DataFrame({"key": ["hot", "b", "b", "absent"], "fact": [1, 2, 3, 4]})
    df = spark.createDataFrame(lopsided).repartition(64, "id")
    joined_df = joins.attach(df, spark.createDataFrame(lookup), ["key"], how)
    actual = joined_df.toPandas()
    expected = lopsided.merge(lookup, how, "key")
    assert sorted(zip(actual.id, actual.fact.fillna(0))) == sorted(
        zip(expected.id, expected.fact.fillna(0))
    )
    assert largest_task_share(joined_df) < 0.3


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, lopsided, as_if_large, uncoalesced
):
    df = spark.createDataFrame(lopsided).repartition(8, "key")
    assert largest_task_share(df) > 0.75
    assert (
        largest_task_share(joins.attach(df, df.groupBy("key").count(), ["key"])) < 0.3
    )


def test_join_is_null_safe_and_handles_hash_collisions(spark, any_size):
    # Spark skips nulls when hashing, so the first two rows collide.
    df = spark.createDataFrame(
        [(1, None), (None, 1), (None, None), (2, 2)], "a bigint, b bigint"
    )
    lookup = [(1, None, "first"), (None, None, "neither"), (2, 2, "both")]
    joined = joins.attach(
        df, spark.createDataFrame(lookup, "a int, b int, f string"), ["a", "b"], "left"
    ).collect()
    assert len(joined) == 4
    assert set(joined) == {
        (1, None, "first"),
        (None, 1, None),
        (None, None, "neither"),
        (2, 2, "both"),
    }


def collect_after_shuffle_loss(df) -> list:
    """Collect half of the partitions, drop all shuffle output to simulate executor loss, then collect the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partitions = range(rdd.getNumPartitions())
    rows_before = sc.runJob(rdd, list, partitions[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    rows_after = sc.runJob(rdd, list, partitions[1::2])
    assert rows_before and rows_after
    return rows_before + rows_after


def test_recomputed_partitions_are_consistent_after_shuffle_loss(
    spark, lopsided, as_if_large, uncoalesced
):
    batches_read = spark.sparkContext.accumulator(0)

    def randomize_row_order(batches):
        for batch in batches:
            batches_read.add(1)
            yield batch.sample(frac=1, random_state=np.random.default_rng())

    source_df = spark.createDataFrame(lopsided[:500].fillna("none")).repartition(
        4, "id"
    )
    reordered_df = source_df.mapInPandas(randomize_row_order, source_df.schema)
    with_counts_df = joins.attach(
        reordered_df, reordered_df.groupBy("key").count(), ["key"]
    )
    ranked_df = ordering.with_position(with_counts_df, ["key"], ["value", "id"])
    reads_during_planning = batches_read.value
    collected = pd.DataFrame(
        collect_after_shuffle_loss(ranked_df), columns=ranked_df.columns
    )
    assert batches_read.value == reads_during_planning + 2 * 4
    for _, group in collected.sort_values(["value", "id"]).groupby("key"):
        assert list(group.pos) == list(range(group["count"].max()))
    assert len(collected) == 500


def test_pooled_r2_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(2)
    y_true = 1e8 + np.sort(rng.normal(size=130))
    pairs = pd.DataFrame(
        {
            "run": 1,
            "batch": np.arange(130) // 64,
            "y": y_true,
            "p": y_true + rng.normal(size=130),
        }
    )
    (epoch,) = metrics.compute_epoch_metrics(
        spark.createDataFrame(pairs), ["run"]
    ).collect()
    assert epoch.r2 == pytest.approx(
        by_hand.epoch_metrics(y_true, pairs.p.to_numpy())["r2"], abs=1e-6
    )


def test_small_lookup_is_broadcast_without_shuffle(spark, lopsided):
    df = spark.createDataFrame(lopsided)
    plan = get_executed_plan(joins.attach(df, df.groupBy("key").count(), ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_compressible_lookup_over_row_limit_is_not_broadcast(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50_000)
    assert "_salt" in get_executed_plan(
        joins.attach(spark.range(10), spark.range(50_001), ["id"])
    )


def make_edge_case_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "pair": np.array([-1.0, 3.0]),
        "mostly_tied": np.where(rng.random(900) < 0.7, 2.5, rng.normal(size=900)),
        "far_from_zero": 1e9 + rng.random(700),
        "all_magnitudes": rng.choice([-1, 0, 1], 800)
        * 10 ** rng.uniform(-100, 100, 800),
        "one_spike": np.append(rng.normal(size=2000), 1e5),
        "tiny": rng.normal(size=300) * 1e-9,
    }


def make_long_table(spark, groups):
    return spark.createDataFrame(
        pd.concat(pd.DataFrame({"key": key, "value": v}) for key, v in groups.items())
    )


def test_quantiles_are_exact_for_any_distribution(spark, any_size):
    groups = {
        **make_edge_case_distributions(),
        "single": np.array([4.0]),
        "subnormal": np.array([5e-324, 0.0, -5e-324]),
    }
    probabilities = {
        "low": 0.0,
        "p01": 0.01,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "high": 1.0,
    }
    rows = exact_quantiles(
        make_long_table(spark, groups), ["key"], probabilities
    ).collect()
    assert {row.key: row.n for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        np.testing.assert_allclose(
            row[2:],
            np.quantile(groups[row.key], list(probabilities.values())),
            rtol=1e-12,
        )


def test_density_series_matches_direct_kernel_sum(spark):
    groups = make_edge_case_distributions()
    curves = density_curves(
        make_long_table(spark, {**groups, "constant": np.full(9, 0.1)}), ["key"]
    ).toPandas()
    assert set(curves.key) == set(groups)
    for key, curve in curves.sort_values("point").groupby("key"):
        values = groups[key] - groups[key].min()
        expected = by_hand.kernel_density(values, np.linspace(0, values.max(), 200))
        tolerance = 1e-6 if key == "far_from_zero" else 1e-10
        np.testing.assert_allclose(
            curve.density, expected, rtol=tolerance, atol=1e-25 * expected.max()
        )
