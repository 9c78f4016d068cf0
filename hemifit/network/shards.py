"""Partition training data once into shards of bounded size that every epoch reads without a shuffle.

A shard is one row holding two single-precision matrices: a random subset of the training rows and a contiguous
range of validation rows, each with the target in its last column. Shard assignment depends only on the row ids,
the row count, the network size and the schedule, so training produces the same network regardless of cluster or
file layout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, pmod, xxhash64, zeroifnull

from hemifit.functions.naming import TARGET
from hemifit.functions.randomness import DEFAULT_SEED, random_key
from hemifit.operators.datasets import Dataset
from hemifit.operators.splitting import BATCH_SIZE, with_batch
from hemifit.session import run_concurrently, ship_package
from hemifit.sources.filesystem import escape_glob
from hemifit.sources.workspace import materialize, scratch_folder, scratch_scope

# Limits each matrix in a shard to about 16 MiB, regardless of the number of features.
MAX_SHARD_CELLS = 2**22
# Target workload (rows times parameters) per worker per epoch, which is under a second of computation.
WORK_PER_WORKER = 2**30
# Large worker counts are rounded down to a multiple of 12 to avoid a nearly idle last task wave on most core counts.
WORKERS_PER_GROUP = 12

_SCHEMA = "shard bigint, train binary, val binary"


@dataclass(frozen=True)
class Schedule:
    """Settings for distributing an epoch of any size across workers.

    A *leg* is one synchronization round: each worker trains on one shard, then their weights are averaged. An epoch
    has enough legs to limit each shard to about ``local_steps`` steps. The worker count starts at ``workers`` and
    scales with the workload up to ``max_workers``. More workers finish an epoch sooner, but the averaged model takes
    fewer steps per epoch.
    """

    workers: int = 4
    local_steps: int = 1024
    max_workers: int = 4096

    def __post_init__(self) -> None:
        if min(self.workers, self.local_steps, self.max_workers) < 1:
            raise ValueError(
                "The numbers of workers and local steps must be at least 1"
            )

    def workers_for(self, n_rows: int, batch_size: int, n_params: int) -> int:
        """Return the number of workers for an epoch of this size.

        Legs run sequentially, so larger workloads get more workers. Scaling stops before the worker count exceeds
        the steps per worker, as averaging a large network would then cost more than it saves.
        """
        target_workers = min(
            n_rows * n_params // WORK_PER_WORKER, math.isqrt(n_rows // batch_size)
        )
        if target_workers > WORKERS_PER_GROUP:
            target_workers -= target_workers % WORKERS_PER_GROUP
        return max(self.workers, min(target_workers, self.max_workers))


# Experiments train many or large networks, so each additional worker is expensive.
EXPERIMENT_SCHEDULE = Schedule(workers=2)


class Shard(NamedTuple):
    """A deserialized shard within a task; either matrix may be empty."""

    number: int
    train: np.ndarray
    val: np.ndarray


@dataclass(frozen=True)
class Shards:
    """Packed shards persisted to shared storage to survive executor loss. ``checksum`` covers all their values."""

    spark: SparkSession = field(repr=False)
    folder: str
    n_inputs: int
    n_train: int
    n_val: int
    checksum: int
    workers: int
    legs: int
    val_shards: int
    batch_multiple: int

    @property
    def count(self) -> int:
        """The number of shards."""
        return max(self.train_shards, self.val_shards)

    @property
    def train_shards(self) -> int:
        """The number of shards with training rows."""
        return self.workers * self.legs

    @cached_property
    def _stored(self) -> DataFrame:
        """The DataFrame of all shards, reused across epochs so that files are listed only once."""
        return self.spark.read.schema(f"{_SCHEMA}, leg bigint").parquet(
            escape_glob(self.folder)
        )

    def scan(self, leg: int | None, with_val: bool) -> DataFrame:
        """Read the training matrices of ``leg``, if given, and optionally the validation matrices of all shards."""
        val_only_exprs = ("shard", "binary(NULL) AS train", "val")
        if leg is None:
            return self._stored.selectExpr(*val_only_exprs)
        val_expr = "val" if with_val else "binary(NULL) AS val"
        leg_df = self._stored.filter(f"leg = {leg}").selectExpr(
            "shard", "train", val_expr
        )
        if with_val and self.count > self.workers:
            return leg_df.union(
                self._stored.filter(f"leg != {leg}").selectExpr(*val_only_exprs)
            )
        return leg_df


def pack_shards(
    train_df: DataFrame,
    val_df: DataFrame,
    features: Sequence[str],
    batch_sizes: Sequence[int] = (BATCH_SIZE,),
    schedule: Schedule = Schedule(),
    n_params: int = 0,
) -> Shards:
    """Pack finite, scaled rows (a unique ``row_id``, features and target) into shards for the given batch sizes.

    If the network's ``n_params`` is provided, the worker count scales with the training workload.
    """
    spark = train_df.sparkSession
    columns = [*features, TARGET]
    batch_multiple = math.lcm(*batch_sizes)
    ship_package(spark)
    train_df, val_df = (
        df.select("row_id", *[col(name).cast("float") for name in columns])
        for df in (train_df, val_df)
    )
    max_rows = math.ceil(MAX_SHARD_CELLS / len(columns))

    def count_and_checksum(df: DataFrame) -> tuple[int, int]:
        return df.agg(F.count("*"), zeroifnull(bit_xor(xxhash64(*df.columns)))).first()

    def assign_shard(df: DataFrame, shard: Column, is_val: bool) -> DataFrame:
        return df.select(
            shard.cast("bigint").alias("shard"),
            lit(is_val).alias("is_val"),
            "row_id",
            *columns,
        )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_id")
        matrix = np.column_stack([table[name] for name in columns])
        is_val = table["is_val"].to_numpy()
        train_bytes = matrix[~is_val].tobytes()
        val_bytes = matrix[is_val].tobytes()
        return pa.table(
            {"shard": table["shard"][:1], "train": [train_bytes], "val": [val_bytes]}
        )

    output_dir = scratch_folder(spark)
    with scratch_scope(spark):
        # Numbering the validation rows takes several passes, so materialize them to avoid rescanning the source.
        (n_train, train_checksum), val_df = run_concurrently(
            spark, [partial(count_and_checksum, train_df), partial(materialize, val_df)]
        )
        n_val, val_checksum = count_and_checksum(val_df)
        train_shard_size = min(schedule.local_steps * min(batch_sizes), max_rows)
        n_workers = schedule.workers_for(n_train, max(batch_sizes), n_params)
        n_legs = max(math.ceil(n_train / (n_workers * train_shard_size)), 1)
        n_train_shards = n_workers * n_legs
        # Keep a validation set no larger than one training shard in a single shard to skip row numbering.
        target_val_size = (
            n_val
            if n_val <= n_train / n_train_shards
            else min(n_val / n_train_shards, max_rows)
        )
        val_shard_size = batch_multiple * max(
            math.ceil(target_val_size / batch_multiple), 1
        )

        random_shard = pmod(
            random_key(DEFAULT_SEED, lit("shard"), "row_id"), lit(n_train_shards)
        )
        batched_val_df = (
            with_batch(val_df, [], ["row_id"], val_shard_size)
            if n_val > val_shard_size
            else val_df.withColumn("batch", lit(0))
        )
        sharded_df = assign_shard(train_df, random_shard, False).unionByName(
            assign_shard(batched_val_df, col("batch"), True)
        )
        (
            sharded_df.groupBy("shard")
            .applyInArrow(pack_shard, _SCHEMA)
            .withColumn("leg", expr(f"shard div {n_workers}"))
            .write.option("maxRecordsPerFile", 1)
            .parquet(output_dir, partitionBy="leg", compression="none")
        )
    layout = n_workers, n_legs, math.ceil(n_val / val_shard_size), batch_multiple
    return Shards(
        spark,
        output_dir,
        len(features),
        n_train,
        n_val,
        train_checksum - val_checksum,
        *layout,
    )


def pack_dataset(
    dataset: Dataset,
    batch_sizes: Sequence[int] = (BATCH_SIZE,),
    schedule: Schedule = Schedule(),
    n_params: int = 0,
) -> Shards:
    """Pack a dataset's scaled train and val splits into shards, excluding the test split."""
    scaled_df = dataset.scaled()
    train_df, val_df = (
        scaled_df.filter(col("split") == name) for name in ("train", "val")
    )
    return pack_shards(
        train_df, val_df, dataset.features, batch_sizes, schedule, n_params
    )


def unpack_shard(batch: pa.RecordBatch, row_index: int, n_inputs: int) -> Shard:
    """Deserialize one row of a scan into a shard without copying its matrices."""

    def read_matrix(column: str) -> np.ndarray:
        return np.frombuffer(
            batch[column][row_index].as_buffer() or b"", np.float32
        ).reshape(-1, n_inputs + 1)

    return Shard(
        batch["shard"][row_index].as_py(), read_matrix("train"), read_matrix("val")
    )
