"""Tests that shuffles, splits and batches are random, cover all rows and are independent of partitioning."""

import struct

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hemifit.operators import splitting
from hemifit.operators.splitting import Shares
from hemifit.plans.preparation import jobs
from tests.support import assert_same_rows, get_executed_plan, read_table


def ids(spark, n):
    return spark.range(n).toDF("row_id")


def get_rows_and_strata(splits_df, data_dir):
    rows = (
        read_table(data_dir, "samples")
        .merge(splits_df.toPandas(), validate="one_to_one")
        .sort_values("row_id")
    )
    deciles = rows.groupby(np.arange(len(rows)) * 10 // len(rows))
    return [rows] + [
        group for _, group in [*deciles, *rows.groupby("ufac")] if len(group) >= 200
    ]


@pytest.mark.parametrize(
    ("n", "shares", "sizes"),
    [
        (1, Shares(), (0, 0, 1)),
        (10, Shares(), (7, 1, 2)),
        (90, Shares(), (63, 9, 18)),
        (1003, Shares(), (702, 100, 201)),
        (10, Shares(1.0, 0.0), (10, 0, 0)),
        (10, Shares(0.7, 0.3), (7, 3, 0)),
    ],
)
def test_exact_split_has_exact_counts(spark, n, shares, sizes):
    counts = dict(
        splitting.split_by_count(ids(spark, n), shares=shares)
        .groupBy("split")
        .count()
        .collect()
    )
    assert tuple(counts.get(name, 0) for name in ("train", "val", "test")) == sizes


@pytest.mark.parametrize(
    ("train", "val"), [(-0.1, 0.5), (0.5, -0.1), (0.8, 0.3), (float("nan"), 0.1)]
)
def test_invalid_split_fractions_are_rejected(train, val):
    with pytest.raises(ValueError, match="Shares"):
        Shares(train, val)


@pytest.mark.parametrize(
    "operator", [splitting.shuffle, splitting.split_by_count, splitting.split_by_chance]
)
def test_output_depends_only_on_row_ids_and_seed(spark, operator):
    df = ids(spark, 500)
    assert_same_rows(operator(df.repartition(13)), operator(df.coalesce(1)))
    assert sorted(operator(df, seed=1).collect()) != sorted(operator(df).collect())


def test_shuffle_and_exact_split_match_sort_by_hash(spark, any_dir, any_size):
    def signed_hash(row_id):
        return np.uint64(
            xxh64_intdigest(struct.pack("<q", row_id), hashed_seed)
        ).astype(np.int64)

    hashed_seed = xxh64_intdigest(struct.pack("<i", 42), 42)
    order = sorted(read_table(any_dir, "samples").row_id, key=signed_hash)
    n_train = len(order) * 7 // 10
    n_val = (len(order) - n_train) // 3
    split_names = (
        ["train"] * n_train
        + ["val"] * n_val
        + ["test"] * (len(order) - n_train - n_val)
    )
    assert list(
        jobs.shuffle_rows(spark, any_dir).toPandas().set_index("row_id").pos[order]
    ) == list(range(len(order)))
    assert sorted(jobs.split_exact(spark, any_dir).collect()) == sorted(
        zip(order, split_names, strict=True)
    )


def test_approx_split_is_stable_when_rows_are_added(spark):
    extended_df = splitting.split_by_chance(ids(spark, 900))
    assert_same_rows(
        extended_df.where("row_id < 300"), splitting.split_by_chance(ids(spark, 300))
    )


def test_exact_split_avoids_shuffle(spark, data_dir):
    assert "hashpartitioning" not in get_executed_plan(
        jobs.split_exact(spark, data_dir)
    )


@pytest.mark.parametrize("job", [jobs.split_exact, jobs.split_approx])
def test_splits_are_balanced_across_factor_levels_and_id_ranges(spark, data_dir, job):
    for stratum in get_rows_and_strata(job(spark, data_dir), data_dir):
        n = len(stratum)
        for name, fraction in (("train", 0.7), ("val", 0.1), ("test", 0.2)):
            assert abs((stratum.split == name).sum() - n * fraction) <= 5 * np.sqrt(
                n * fraction * (1 - fraction)
            )


def test_shuffle_is_permutation_uncorrelated_with_row_ids(spark, data_dir):
    positions = (
        jobs.shuffle_rows(spark, data_dir)
        .toPandas()
        .sort_values("row_id")
        .pos.to_numpy()
    )
    n = len(read_table(data_dir, "samples"))
    assert sorted(positions) == list(range(n))
    assert abs(np.corrcoef(np.arange(n), positions)[0, 1]) < 5 / np.sqrt(n)
    assert 0.4 < np.mean(np.diff(positions) > 0) < 0.6


def test_batches_are_full_and_only_training_rows_are_shuffled(spark, any_dir):
    batches = (
        jobs.epoch_batches(spark, any_dir, size=16).toPandas().sort_values("row_id")
    )
    assert len(batches) == 3 * len(read_table(any_dir, "samples"))
    for (_, folder), rows in batches.groupby(["epoch", "folder"]):
        sequential_batches = list(np.arange(len(rows)) // 16)
        assert sorted(rows.batch) == sequential_batches
        assert (list(rows.batch) == sequential_batches) == (folder != "training")
    training = batches[batches.folder == "training"].pivot(
        index="row_id", columns="epoch", values="batch"
    )
    assert (
        max((training[a] == training[b]).mean() for a, b in ((1, 2), (1, 3), (2, 3)))
        < 0.2
    )
