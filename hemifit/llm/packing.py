"""Best-fit packing of documents into training sequences, with source and duplicate-cluster constraints."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from hemifit.llm.frames import named, prepare_tasks
from hemifit.sources.workspace import materialize

CHUNKS_PER_SHARD = 4096
_BINS_PER_SHARD = 2**32


def pack_documents(
    documents: DataFrame,
    capacity: int,
    size_column: str = "n_tokens",
    id_column: str = "doc_id",
    source_column: str | None = "source",
    cluster_column: str | None = "component_id",
) -> DataFrame:
    """Pack documents into bins of size ``capacity``, with at most one per source or duplicate cluster in each bin.

    Only documents longer than a bin are split, into full chunks and a remainder. Chunks are hash-partitioned into
    shards, which spreads large sources and clusters evenly. Each shard is packed by :func:`best_fit`, longest chunk
    first with ties broken by id. The result does not depend on the input partitioning.

    Returns one row per chunk: ``doc_id``, ``source``, ``cluster``, its ``start`` in the document, its ``length``,
    its ``bin_id`` and its ``offset`` in the bin. Other columns are dropped.

    A document with a null, zero or negative size produces one row of length 0 with no bin. A null source or cluster
    never conflicts, and passing None for either column disables that constraint. Rows with the same id (including
    null), size, source and cluster are deduplicated before packing. Empty input produces an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    prepare_tasks(documents.sparkSession)
    source, cluster = (
        named(name) if name else lit(None).cast("string")
        for name in (source_column, cluster_column)
    )
    size = greatest(named(size_column, "bigint"), lit(0))
    document_sizes = documents.select(named(id_column), source, cluster, size).toDF(
        "doc_id", "source", "cluster", "size"
    )
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    exploded = document_sizes.distinct().withColumn("start", explode(starts))
    length = least(col("size") - col("start"), lit(capacity))
    chunks = materialize(exploded.withColumn("length", length).drop("size"))

    non_empty_chunks = chunks.filter("length > 0")
    n_shards = max(math.ceil(non_empty_chunks.count() / CHUNKS_PER_SHARD), 1)
    shards = non_empty_chunks.withColumn(
        "shard", pmod(xxhash64(*chunks.columns), lit(n_shards))
    ).groupBy("shard")
    schema = StructType(list(chunks.schema)).add("bin_id", "long").add("offset", "long")
    packed = shards.applyInArrow(lambda shard: _pack_shard(shard, capacity), schema)
    return packed.unionByName(chunks.filter("length = 0"), allowMissingColumns=True)


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Pack items in the given order and return the bin id and offset of each.

    Open bins are sorted by free space and track their sources and clusters in two bitmasks. The search scans
    forward from the first bin with enough space until it finds one with no source or cluster conflict. This selects
    the tightest compatible bin, with ties going to the oldest.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    placements, n_bins = [], 0
    for length, source_bit, cluster_bit in zip(
        lengths, _conflict_bitmasks(sources), _conflict_bitmasks(clusters), strict=True
    ):
        for index in range(bisect_left(open_bins, (length,)), len(open_bins)):
            free_space, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            free_space = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        placements.append((bin_id, capacity - free_space))
        if free_space > length:
            insort(
                open_bins,
                (
                    free_space - length,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
    return placements


def _conflict_bitmasks(values: Sequence[Hashable]) -> list[int]:
    """Map each value to a single-bit mask. Nulls and values that occur only once cannot conflict and map to 0."""
    repeated = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    mask_by_value = {value: 1 << position for position, value in enumerate(repeated)}
    return [mask_by_value.get(value, 0) for value in values]


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "source", "cluster")
    ]
    chunks = shard.sort_by([("length", "descending"), *tie_breakers]).drop_columns(
        "shard"
    )
    placements = best_fit(
        *(chunks[name].to_pylist() for name in ("length", "source", "cluster")),
        capacity,
    )
    first_bin_id = shard["shard"][0].as_py() * _BINS_PER_SHARD
    binned = chunks.append_column(
        "bin_id",
        pa.array(
            [first_bin_id + local_bin_id for local_bin_id, _ in placements], pa.int64()
        ),
    )
    return binned.append_column(
        "offset", pa.array([offset for _, offset in placements], pa.int64())
    )
