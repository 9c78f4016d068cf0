"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from hemifit.llm.frames import distilled, prepare_tasks
from hemifit.operators.joins import attach
from hemifit.sources.workspace import materialize

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_PER_TASK = 2**19


def find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(n_nodes)``, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce an edge list to at most one outgoing edge per node while preserving connectivity."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_local_roots(inverse[: len(left)], inverse[len(left) :], len(nodes))
    ]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


@distilled
def connect(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, its ``root``.

    ``links`` must follow :data:`EDGE_SCHEMA`. Each task first sparsifies its own edges. Large-star and small-star
    steps then alternate until the graph is a star forest. Both use a partially aggregated minimum and a join that
    salts high-degree nodes, so a node's neighbours are never collected in one place.
    """
    prepare_tasks(links.sparkSession)
    links = materialize(links)
    edges_per_task = LINKS_PER_TASK
    coalesced = links.coalesce(links.count() // edges_per_task + 1)
    links = materialize(
        coalesced.mapInArrow(
            lambda batches: _sparsify_edges(batches, edges_per_task), EDGE_SCHEMA
        )
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def with_component_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the component of each ``node``."""
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = roots.unionByName(
        roots.select(col("root").alias("node"), "root").distinct()
    )
    component_ids = (
        members.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = attach(with_roots, component_ids, ["root"], "left")
    return labelled.withColumn(
        "component_id", coalesce("component_id", "first_id")
    ).drop("root")


def _sparsify_edges(
    batches: Iterable[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    def sparsify(pending: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        edges = pa.Table.from_batches(pending)
        return build_spanning_forest(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= flush_threshold:
            yield from sparsify(pending)
            pending = []
    if pending:
        yield from sparsify(pending)


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = attach(
        links,
        _min_neighbours(links).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = attach(links, _min_neighbours(links), ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, leads_down)"
    )
    checks = endpoints.groupBy("node").agg(
        (bool_or("leads_down") & (count("*") > 1)).alias("is_fault")
    )
    return checks.filter("is_fault").count() == 0
