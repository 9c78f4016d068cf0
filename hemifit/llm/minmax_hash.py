"""Near-duplicate detection: min-max hashing generates candidates, which are verified on their full shingle sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from hemifit.functions.numeric import indices
from hemifit.llm import components
from hemifit.llm.arrays import (
    GOLDEN,
    CHUNK_SIZE,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    runs,
    window_hashes,
)
from hemifit.llm.frames import (
    distilled,
    named,
    stash_columns,
    text_or_empty,
    restore_columns,
    with_arrow_columns,
)
from hemifit.llm.texts import Texts, find_text_indices, to_lists
from hemifit.operators.joins import attach
from hemifit.sources.workspace import materialize

# Target number of shingles per block (one side of a block pair), including a fixed overhead for each text.
SHINGLES_PER_SIDE = 2**18
SHINGLE_OVERHEAD_PER_TEXT = 2**9
_SHINGLES_PER_PRODUCT = 2**12
# Exact duplicates are salted by id, which spreads the join with their result over up to this many keys.
SALTS_PER_TEXT = 2**16
_PARTITION_KEY = ["digest", "salt"]


@dataclass(frozen=True)
class SketchConfig:
    """Shingling and LSH banding parameters.

    Each permutation yields two values, its minimum and its maximum. Each value matches between two sets with
    probability s, their Jaccard similarity, so the sets collide in at least one band with probability about
    ``1 - (1 - s**(2 * p))**bands`` for p permutations per band. With the defaults, the false negative rate is 3 in
    10 million pairs at s = 0.85, and 6 in 100,000 at 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    permutations_per_band: int = 3
    seed: int = 0

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text as a flat array, with per-text offsets."""
        words = Texts.of(column).lower().words()
        n_words = np.diff(words.bounds)
        # Pad each short text to a single shingle, which cannot occur in a longer text.
        padded_bounds = lengths_to_offsets(np.maximum(n_words, self.shingle_words))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], n_words)] = words.hashes()
        counts = np.where(
            n_words > 0, np.diff(padded_bounds) - self.shingle_words + 1, 0
        )
        shingles = window_hashes(padded, self.shingle_words, self.seed)[
            concat_ranges(padded_bounds[:-1], counts)
        ]
        bounds = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        is_first = run_start_mask(shingles)
        is_first[bounds[:-1][counts > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[bounds]

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute signatures for non-empty sets: a row of minima per permutation, then a row of maxima for each."""
        n_permutations = self.bands * self.permutations_per_band
        random_bits = mix64(
            (np.arange(n_permutations, dtype=np.uint64) + self.seed + 1) * GOLDEN
        )
        multipliers = (random_bits >> 32).astype(np.uint32) | 1
        increments = random_bits.astype(np.uint32)
        values = mix64(shingles).astype(np.uint32)
        minima = np.full(
            (n_permutations, len(bounds) - 1), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for start in range(0, len(values), 2 * CHUNK_SIZE):
            chunk = values[start : start + 2 * CHUNK_SIZE]
            set_slice = slice(
                find_text_indices(bounds, start),
                find_text_indices(bounds, start + len(chunk) - 1) + 1,
            )
            set_starts = np.maximum(bounds[set_slice] - start, 0)
            for multiplier, increment, min_row, max_row in zip(
                multipliers,
                increments,
                minima[:, set_slice],
                maxima[:, set_slice],
                strict=True,
            ):
                permuted = chunk * multiplier + increment
                np.minimum(
                    min_row, np.minimum.reduceat(permuted, set_starts), out=min_row
                )
                np.maximum(
                    max_row, np.maximum.reduceat(permuted, set_starts), out=max_row
                )
        return np.vstack([minima, maxima])

    def sizes_and_buckets(self, column: pa.Array) -> list[np.ndarray | pa.Array]:
        """Return each text's shingle set size and one LSH bucket per band. Empty sets get no buckets."""
        shingles, bounds = self.shingle_sets(column)
        signatures = self.signatures(shingles, np.unique(bounds))
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for values in np.split(signatures, 2 * self.permutations_per_band):
            buckets = mix64(buckets + values)
        sizes = np.diff(bounds)
        return [
            sizes,
            to_lists(
                buckets.T.ravel().view(np.int64),
                self.bands * lengths_to_offsets(sizes > 0),
            ),
        ]


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    sketch: SketchConfig = SketchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a single
    shingle. Exact duplicates are collapsed into one node before any comparison. Candidates are compared in blocks
    of bounded size, first against the leader (most representative member) of their buckets, which resolves a large
    group of near-duplicates in linear time. Candidates that are still disconnected are then compared with each
    other, so bucket sizes are not capped.

    Adds ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept`` (whether the
    row's id equals its ``component_id``).

    Null texts, texts without words and rows with a null id are never linked and are always kept. Rows that share an
    id are each evaluated on their own text, so duplicate rows get identical results.
    """
    grouped = _with_duplicate_groups(
        documents, min_percent, sketch, id_column, text_column
    )
    return restore_columns(documents, grouped, "n_shingles", "component_id", "kept")


def remove_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    sketch: SketchConfig = SketchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` marks as ``kept``, with only their input columns.

    Rows with the same id and text are deduplicated. All other documents with a null id or no words are retained.
    """
    retained = _with_duplicate_groups(
        documents, min_percent, sketch, id_column, text_column
    ).filter("kept")
    # Duplicate rows are already in the same partition, so this does not shuffle the texts again.
    return restore_columns(
        documents, retained.dropDuplicates([*_PARTITION_KEY, "doc_id"])
    )


def _with_duplicate_groups(
    documents: DataFrame,
    min_percent: int,
    sketch: SketchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Stash the input columns and add the deduplication results, partitioned by ``digest`` and ``salt``."""
    doc_id = named(id_column)
    text = text_or_empty(text_column)
    salt = pmod(F.hash(doc_id), lit(SALTS_PER_TEXT))
    rows = stash_columns(
        documents, doc_id=doc_id, text=text, digest=unhex(md5(text)), salt=salt
    )
    grouped = rows.join(
        _group_texts(rows, min_percent, sketch).hint("merge"), _PARTITION_KEY, "left"
    )
    can_link = isnotnull("doc_id") & (col("n_shingles") > 0)
    labelled = grouped.withColumn(
        "component_id", when(can_link, col("component_id")).otherwise(col("doc_id"))
    )
    return labelled.withColumn("kept", equal_null("doc_id", "component_id"))


@distilled
def _group_texts(rows: DataFrame, min_percent: int, sketch: SketchConfig) -> DataFrame:
    """Compute ``n_shingles`` and ``component_id`` for each text ``digest``, with one row per ``salt`` in use."""
    rows = rows.select("doc_id", *_PARTITION_KEY, "text")
    sketched = with_arrow_columns(
        rows,
        sketch.sizes_and_buckets,
        ["text"],
        "n_shingles bigint, buckets array<bigint>",
    )
    sketch_aggs = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    duplicate_aggs = [
        F.min("doc_id").alias("first_id"),
        collect_set("salt").alias("salts"),
    ]
    distinct_texts = sketched.groupBy("digest").agg(*duplicate_aggs, *sketch_aggs)
    # Materialize so the generated node ids stay stable if executors are lost.
    nodes = materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )
    members = _assign_bucket_leaders(nodes.filter(isnotnull("first_id")))
    texts = _get_member_texts(rows, nodes, members)
    roots = components.connect(
        _find_edges_within_blocks(members, texts, min_percent, sketch)
    )
    multi_block_members = members.filter("n_sides > 1 AND node != leader")
    if not multi_block_members.isEmpty():
        roots = components.connect(
            roots.unionByName(
                _find_edges_across_blocks(
                    multi_block_members, roots, texts, min_percent, sketch
                )
            )
        )
    labelled = components.with_component_id(nodes.drop("buckets"), roots)
    return labelled.select(
        "digest", explode("salts").alias("salt"), "n_shingles", "component_id"
    )


def _count_blocks() -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group's members fill."""
    return F.sum(col("n_shingles") + SHINGLE_OVERHEAD_PER_TEXT) / SHINGLES_PER_SIDE


@distilled
def _assign_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` in a shared bucket with its ``leader``, the member with the largest total shared-bucket size.

    Buckets with the same leader are merged into one candidate group, so near-duplicates are compared once rather
    than in every band. Each group is split into ``n_sides`` blocks.
    """
    node_buckets = nodes.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    collisions = materialize(
        attach(
            node_buckets,
            node_buckets.groupBy("bucket").count().filter("count > 1"),
            ["bucket"],
        )
    )
    collision_scores = collisions.groupBy("node").agg(F.sum("count").alias("company"))
    leader = max_by("node", struct("company", "node")).alias("leader")
    with_leaders = attach(
        collisions,
        collisions.join(collision_scores, "node").groupBy("bucket").agg(leader),
        ["bucket"],
    )
    members = materialize(
        with_leaders.select("leader", "node", "n_shingles").distinct()
    )
    return attach(
        members,
        members.groupBy("leader").agg(ceil(_count_blocks()).alias("n_sides")),
        ["leader"],
    )


@distilled
def _get_member_texts(
    rows: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``text`` of each node in a candidate group.

    Shingle sets are twice the size of their texts, so they are recomputed in each block pair.
    """
    member_keys = nodes.join(members, "node", "left_semi").select(
        "node", "digest", col("first_id").alias("doc_id")
    )
    return (
        attach(rows, member_keys, ["doc_id", "digest"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _find_edges_within_blocks(
    members: DataFrame, texts: DataFrame, min_percent: int, sketch: SketchConfig
) -> DataFrame:
    """Find edges within each block of a candidate group, replicating the leader to every block."""
    assigned_block = array(pmod(xxhash64("node"), "n_sides"))
    block_ids = when(col("node") == col("leader"), indices(col("n_sides"))).otherwise(
        assigned_block
    )
    block_members = members.join(texts, "node").select(
        "leader", "node", "text", explode(block_ids).alias("side")
    )
    return _compare_block_pairs(
        block_members.withColumn("other", col("side")), min_percent, sketch
    )


def _find_edges_across_blocks(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    min_percent: int,
    sketch: SketchConfig,
) -> DataFrame:
    """Find edges between components that are still disconnected in large candidate groups.

    Each group's largest component and its remaining members are split into new blocks separately. Each block of
    remaining members is compared with every block. Blocks of the largest component are already connected, so they
    are not compared with each other.
    """
    members = materialize(
        members.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_loads = members.groupBy("leader", "root").agg(
        _count_blocks().alias("load")
    )
    layouts = component_loads.groupBy("leader").agg(
        count("*").alias("n_components"),
        max_by("root", "load").alias("largest"),
        ceil(F.max("load")).alias("settled_sides"),
        ceil(F.sum("load") - F.max("load")).alias("open_sides"),
    )
    in_largest = col("root") == col("largest")
    n_remaining_blocks = col("open_sides")
    node_hash = xxhash64("node")
    block_id = when(
        in_largest, n_remaining_blocks + pmod(node_hash, "settled_sides")
    ).otherwise(pmod(node_hash, n_remaining_blocks))
    other_block_ids = indices(
        when(in_largest, n_remaining_blocks).otherwise(
            n_remaining_blocks + col("settled_sides")
        )
    )
    with_layouts = attach(
        texts, attach(members, layouts.filter("n_components > 1"), ["leader"]), ["node"]
    )
    block_members = with_layouts.select(
        "leader",
        "node",
        "text",
        block_id.alias("side"),
        explode(other_block_ids).alias("other"),
    )
    return _compare_block_pairs(block_members, min_percent, sketch)


def _compare_block_pairs(
    block_members: DataFrame, min_percent: int, sketch: SketchConfig
) -> DataFrame:
    """Compare each (``side``, ``other``) block pair and return a spanning forest of its similar texts."""

    def find_edges(block_pair: pa.Table) -> pa.Table:
        block_ids = block_pair["side"].to_numpy()
        nodes = block_pair["node"].to_numpy()
        left_indices, right_indices = (
            np.flatnonzero(block_ids == block_pair[name][0].as_py())
            for name in ("low", "high")
        )
        shingles, bounds = sketch.shingle_sets(block_pair["text"])
        sizes = np.diff(bounds)
        intersections = _intersection_sizes(
            shingles, bounds, left_indices, right_indices
        )
        left, right = np.nonzero(
            100 * intersections
            >= min_percent
            * (np.add.outer(sizes[left_indices], sizes[right_indices]) - intersections)
        )
        return components.build_spanning_forest(
            nodes[left_indices[left]], nodes[right_indices[right]]
        )

    block_pairs = block_members.withColumns(
        {"low": least("side", "other"), "high": greatest("side", "other")}
    )
    return block_pairs.groupBy("leader", "low", "high").applyInArrow(
        find_edges, components.EDGE_SCHEMA
    )


def _intersection_sizes(
    shingles: np.ndarray,
    bounds: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Count the shingles shared by each pair of different left and right sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    run_starts, counts = runs(run_start_mask(shingles[order]))
    run_starts = run_starts[counts > 1]
    counts = counts[counts > 1]
    set_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[order]
    intersections = np.zeros((len(left_indices), len(right_indices)), np.int64)
    for start in range(0, len(run_starts), _SHINGLES_PER_PRODUCT):
        chunk = slice(start, start + _SHINGLES_PER_PRODUCT)
        columns = np.arange(len(counts[chunk]))
        incidence = np.zeros((len(bounds) - 1, len(columns)), np.float32)
        incidence[
            set_indices[concat_ranges(run_starts[chunk], counts[chunk])],
            np.repeat(columns, counts[chunk]),
        ] = 1
        intersections += (incidence[left_indices] @ incidence[right_indices].T).astype(
            np.int64
        )
    return intersections
