"""Find near-duplicate embeddings with an epsilon grid order join.

Unit vectors with cosine similarity of at least c lie within ``epsilon = sqrt(2 - 2c)`` of each other, and
orthogonal projection never increases that distance. Vectors are sorted by their cell in an epsilon-wide grid over
the leading principal axes. Pairs of intervals in this order are split and joined recursively, pruning those whose
bounding boxes are more than epsilon apart. Spark runs the recursion down to block pairs; tasks continue it locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from hemifit.functions.numeric import all_finite, indices
from hemifit.llm import components
from hemifit.llm.arrays import concat_ranges
from hemifit.llm.frames import (
    distilled,
    named,
    prepare_tasks,
    stash_columns,
    restore_columns,
    with_arrow_columns,
)
from hemifit.llm.texts import from_lists, to_lists
from hemifit.network.vector_sums import CHUNK_SCHEMA, sum_chunks, to_chunks
from hemifit.operators.joins import attach
from hemifit.operators.ordering import with_position
from hemifit.sources.workspace import materialize

VECTORS_PER_BLOCK = 4096
VECTORS_PER_LEAF = 256
# Subintervals per split above the block level. A wide fan-out reaches the blocks in few Spark jobs.
BRANCHING_FACTOR = 8
# Maximum number of leading vector components used to compute the axes. Affects pruning only, not results.
MAX_PROJECTED_COMPONENTS = 1024
# Prevents rounding errors from pruning pairs exactly at the threshold.
_TOLERANCE = 1e-9
# Vectors are compared only if they match on these columns.
_GROUP_KEY = ("label", "width")


def find_near_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    n_axes: int = 8,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster vectors that share a label and have a double-precision cosine similarity of at least ``min_cosine``.

    Without a ``label_column``, all vectors are compared. The result is exact; pruning efficiency depends on how much
    variance the ``n_axes`` principal axes explain. Matching pairs are counted within tasks and never materialized.

    Adds ``n_links`` (the number of other rows matched directly), ``component_id`` (the minimum id in the connected
    component) and ``kept`` (whether the row has that id).

    A row matches nothing and is kept if its id or label is null, or if its vector is null, empty, all zeros or
    contains a non-finite value. Vectors of different dimensions never match. Identical vectors always match,
    including those in duplicate rows, and are deduplicated before the join.
    """
    vector = named(vector_column, "array<double>")
    label = named(label_column) if label_column else lit(0)
    is_valid = named(id_column).isNotNull() & label.isNotNull() & all_finite(vector)
    is_valid &= (array_max(vector) > 0) | (array_min(vector) < 0)
    digest = when(is_valid, unhex(md5(named(vector_column, "string"))))
    rows = stash_columns(
        embeddings, vec_id=named(id_column), vector=vector, label=label, digest=digest
    )
    clustered = attach(
        rows, _cluster_vectors(rows, min_cosine, n_axes), ["label", "digest"], "left"
    )
    component_id = coalesce("component_id", "vec_id")
    is_canonical = equal_null("vec_id", component_id)
    return restore_columns(
        embeddings,
        clustered,
        n_links=zeroifnull("n_links"),
        component_id=component_id,
        kept=is_canonical,
    )


@distilled
def _cluster_vectors(rows: DataFrame, min_cosine: float, n_axes: int) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct valid vector, keyed by ``label`` and ``digest``."""
    distinct = (
        rows.filter(isnotnull("digest"))
        .groupBy("label", "digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    # Materialize so that the generated node ids stay stable if executors are lost.
    nodes = materialize(
        distinct.withColumns(
            {"width": F.size("vector"), "node": monotonically_increasing_id()}
        )
    )
    epsilon = math.sqrt(max(2 - 2 * min_cosine, 0) + _TOLERANCE)
    leaf_size = VECTORS_PER_LEAF
    axes = _principal_axes(nodes, n_axes)
    ordered = _with_grid_order(nodes, axes, epsilon)
    pairs = _find_candidate_block_pairs(ordered, axes.shape[1], epsilon)
    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tiles = attach(ordered, pair_blocks, [*_GROUP_KEY, "block"]).groupBy(
        *_GROUP_KEY, "left", "right"
    )
    schema = f"{components.EDGE_SCHEMA}, n_links bigint"
    matches = materialize(
        tiles.applyInArrow(
            lambda tile: _join_blocks(tile, min_cosine, epsilon, leaf_size), schema
        )
    )

    roots = components.connect(matches.filter("node != root").select("node", "root"))
    match_counts = matches.groupBy("node").agg(F.sum("n_links").alias("others"))
    labelled = components.with_component_id(nodes.drop("vector"), roots).join(
        match_counts, "node", "left"
    )
    n_links = col("copies") - 1 + zeroifnull("others")
    return labelled.select("label", "digest", n_links.alias("n_links"), "component_id")


def _unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to ``width`` components."""
    flat, offsets = from_lists(column)
    values = flat.to_numpy()
    lengths = np.diff(offsets)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
    )
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets[:-1])), lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], np.minimum(lengths, width))
    ]
    return matrix


def _principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading eigenvectors, as columns, of the covariance matrix of all distinct unit vectors."""
    prepare_tasks(nodes.sparkSession)
    n_vectors, max_width = nodes.agg(count("*"), F.max("width")).first()
    if not n_vectors:
        return np.ones((1, 1))
    width = min(max_width, MAX_PROJECTED_COMPONENTS)

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(width)
        products = np.zeros((width, width))
        for batch in batches:
            normalized = _unit_vectors(batch["vector"], width)
            sums += normalized.sum(axis=0)
            products += normalized.T @ normalized
        yield from to_chunks(
            0,
            TaskContext.get().partitionId(),
            [("sums", sums), ("products", products.ravel())],
        )

    vectors = nodes.select("vector")
    totals = sum_chunks(
        vectors.mapInArrow(compute_moments, CHUNK_SCHEMA),
        vectors.rdd.getNumPartitions(),
        8 * width**2,
    )[0]
    mean = totals["sums"] / n_vectors
    covariance = totals["products"].reshape(width, width) / n_vectors - np.outer(
        mean, mean
    )
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes].copy()


@distilled
def _with_grid_order(nodes: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add each vector's projected ``point``, its grid-order ``position`` within its group, and its ``block``."""

    def project(column: pa.Array) -> list[pa.Array]:
        points = _unit_vectors(column, len(axes)) @ axes
        offsets = np.arange(len(points) + 1) * axes.shape[1]
        return [
            to_lists(points.ravel(), offsets),
            to_lists(np.floor(points / epsilon).astype(np.int32).ravel(), offsets),
        ]

    vectors = nodes.select(*_GROUP_KEY, "node", "copies", "vector")
    projected = materialize(
        with_arrow_columns(
            vectors, project, ["vector"], "point array<double>, cell array<int>"
        )
    )
    ordered = with_position(projected, _GROUP_KEY, ["cell", "node"], "position")
    return ordered.withColumn("block", expr(f"position div {VECTORS_PER_BLOCK}")).drop(
        "cell"
    )


def _find_candidate_block_pairs(
    ordered: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return each group's block pairs (``left <= right``) that remain after top-down bounding box pruning."""
    axes = range(n_axes)
    corners = {
        f"{bound}{axis}": col("point")[axis]
        for bound in ("low", "high")
        for axis in axes
    }
    box_aggs = [
        (F.min if name.startswith("low") else F.max)(name).alias(name)
        for name in corners
    ]
    blocks = materialize(
        ordered.withColumns(corners).groupBy(*_GROUP_KEY, "block").agg(*box_aggs)
    )
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    stride = 1
    while stride <= last_block:
        stride *= BRANCHING_FACTOR

    gaps = [
        f"greatest(0, left_box.low{k} - right_box.high{k}, right_box.low{k} - left_box.high{k})"
        for k in axes
    ]
    is_close = sum(expr(gap) ** 2 for gap in gaps) <= epsilon**2
    pairs = blocks.filter("block = 0").select(
        *_GROUP_KEY, col("block").alias("left"), col("block").alias("right")
    )
    while stride > 1:
        stride //= BRANCHING_FACTOR
        intervals = blocks.groupBy(
            *_GROUP_KEY, expr(f"block div {stride}").alias("interval")
        ).agg(*box_aggs)
        for side in ("left", "right"):
            children = pairs.withColumn("part", explode(indices(BRANCHING_FACTOR)))
            children = children.withColumn(
                side, BRANCHING_FACTOR * col(side) + col("part")
            ).drop("part")
            boxes = intervals.select(
                *_GROUP_KEY,
                col("interval").alias(side),
                struct(*corners).alias(f"{side}_box"),
            )
            pairs = attach(children, boxes, [*_GROUP_KEY, side])
        candidates = pairs.filter((col("left") <= col("right")) & is_close).select(
            *_GROUP_KEY, "left", "right"
        )
        pairs = materialize(candidates.hint("rebalance", *_GROUP_KEY, "left", "right"))
    return pairs


def iter_candidate_interval_pairs(
    points: np.ndarray,
    left_slice: slice,
    right_slice: slice,
    epsilon: float,
    leaf_size: int,
) -> Iterator[tuple[slice, slice]]:
    """Bisect two equal or disjoint intervals down to ``leaf_size``, yielding pairs that may contain matches."""
    left = points[left_slice]
    right = points[right_slice]
    gaps = np.maximum(
        np.maximum(
            left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
        ),
        0,
    )
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left), len(right)) <= leaf_size:
        yield left_slice, right_slice
        return
    if len(left) < len(right):
        left_slice, right_slice = right_slice, left_slice
    middle = (left_slice.start + left_slice.stop) // 2
    first = slice(left_slice.start, middle)
    second = slice(middle, left_slice.stop)
    self_pairs = [(first, first), (first, second), (second, second)]
    cross_pairs = [(first, right_slice), (second, right_slice)]
    for pair in self_pairs if left_slice == right_slice else cross_pairs:
        yield from iter_candidate_interval_pairs(points, *pair, epsilon, leaf_size)


def _join_blocks(
    tile: pa.Table, min_cosine: float, epsilon: float, leaf_size: int
) -> pa.Table:
    """Join a pair of blocks, returning the matching row count and local component root of each matched node."""
    tile = tile.sort_by("position")
    size = len(tile)
    vectors, points = (
        from_lists(tile[name])[0].to_numpy().reshape(size, -1)
        for name in ("vector", "point")
    )
    # Scaling by a power of two is exact and avoids overflow and underflow when squaring components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    n_left = int(np.sum(tile["block"].to_numpy() == tile["left"].to_numpy()))
    n_links = np.zeros(size, np.int64)
    roots = np.arange(size)
    for left_slice, right_slice in iter_candidate_interval_pairs(
        points, slice(0, n_left), slice(n_left % size, size), epsilon, leaf_size
    ):
        cosines = (
            vectors[left_slice]
            @ vectors[right_slice].T
            / np.outer(norms[left_slice], norms[right_slice])
        )
        is_match = cosines >= min_cosine
        left, right = np.nonzero(
            np.triu(is_match, 1) if left_slice == right_slice else is_match
        )
        left = left + left_slice.start
        right = right + right_slice.start
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = components.find_local_roots(roots[left], roots[right], size)[roots]
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )
