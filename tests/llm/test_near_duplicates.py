"""Test near-duplicate detection for texts and vectors, and connected components, against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from hemifit.llm import components, grid_join, minmax_hash
from hemifit.llm.grid_join import iter_candidate_interval_pairs, find_near_vectors
from hemifit.llm.minmax_hash import (
    SketchConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from hemifit.session import unless_configured
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    assert_rows,
    apply_random_edits,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    shingles_of,
)
from tests.support import get_executed_plan

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 5)
    rng = random.Random(0)
    path = rng.sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
    ]
    rng.shuffle(edges)
    expected = [
        *((node, 0) for node in range(1, 20)),
        *((node, 100) for node in range(101, 200)),
        (301, 300),
    ]
    assert_rows(
        components.connect(spark.createDataFrame(edges, components.EDGE_SCHEMA)),
        "node root",
        expected,
    )


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    config, errors = SketchConfig(), []
    for seed in range(150):
        texts = [
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed, 5),
        ]
        left, right = map(shingles_of, texts)
        left_signature, right_signature = config.signatures(
            *config.shingle_sets(pa.array(texts))
        ).T
        errors.append(
            (left_signature == right_signature).reshape(2, -1).mean(axis=1)
            - len(left & right) / len(left | right)
        )
    assert np.abs(np.mean(errors, axis=0)).max() < 0.01
    assert np.mean(errors, axis=1).std() < 1.2 * math.sqrt(0.78 * 0.22 / 192)


@pytest.mark.parametrize(
    ("min_percent", "shingles_per_side"), [(85, 2**18), (80, 3000)]
)
def test_text_clusters_match_brute_force(
    spark, monkeypatch, min_percent, shingles_per_side
):
    monkeypatch.setattr(minmax_hash, "SHINGLES_PER_SIDE", shingles_per_side)
    base_text = generate_text("base", 150)
    texts = [base_text] * 30 + [
        apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(40)
    ]
    texts += [
        apply_random_edits(text, f"again {seed}", 1)
        for seed, text in enumerate(texts[30:])
    ]
    texts += [generate_text("limit", n) for n in (104, 89, 71)] + [
        "Few WORDS",
        "few\twords",
        "few",
        "É a",
        "é a",
    ]
    ids = random.Random(0).sample(range(1000), len(texts))
    rows = [
        (doc_id, text, None) for doc_id, text in zip(ids, texts, strict=True)
    ] + make_edge_case_documents()
    ids, shingle_sets = [row[0] for row in rows], [shingles_of(row[1]) for row in rows]
    _, component_ids = find_connected_components(
        ids,
        lambda a, b: shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= min_percent * len(shingle_sets[a] | shingle_sets[b]),
    )
    clustered_df = find_near_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), min_percent
    )
    expected = [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(
            ids, shingle_sets, component_ids, strict=True
        )
    ]
    assert_rows(clustered_df, "doc_id n_shingles component_id kept", expected)


def test_exact_duplicates_do_not_cause_partition_skew(spark):
    duplicates_df = spark.range(2000).select(
        col("id").alias("doc_id"), lit(generate_text("copied", 20)).alias("text")
    )
    clustered_df = find_near_duplicates(duplicates_df)
    with unless_configured(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        partition_counts = (
            clustered_df.groupBy(spark_partition_id(), "component_id").count().collect()
        )
    assert {row.component_id for row in partition_counts} == {0}
    assert (
        sum(row["count"] for row in partition_counts) == 2000
        and max(row["count"] for row in partition_counts) < 400
    )


def test_remove_near_duplicates_shuffles_texts_once(spark):
    text = generate_text("original", 200)
    retained_rows = [(1, text, "a"), (3, "", "a"), (4, None, "a"), (None, text, "a")]
    rows = [
        *retained_rows,
        *retained_rows,
        (2, apply_random_edits(text, 0, 1), "b"),
        (5, text, "b"),
    ]
    deduplicated_df = remove_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string, salt string").coalesce(
            1
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "salt"]
    # One exchange for each side of the join.
    assert get_executed_plan(deduplicated_df).count("Exchange") == 2
    assert_rows(deduplicated_df, "doc_id text salt", retained_rows)


def cosine_similarity(left, right):
    if (
        not left
        or not right
        or len(left) != len(right)
        or None in left + right
        or not (any(left) and any(right))
    ):
        return math.nan
    return sum(
        a / math.hypot(*left) * (b / math.hypot(*right))
        for a, b in zip(left, right, strict=True)
    )


@pytest.mark.parametrize("vectors_per_block", [4096, 16])
def test_vector_clusters_match_brute_force(spark, monkeypatch, vectors_per_block):
    monkeypatch.setattr(grid_join, "VECTORS_PER_BLOCK", vectors_per_block)
    monkeypatch.setattr(grid_join, "VECTORS_PER_LEAF", 6)
    rng = np.random.default_rng(0)
    vectors = [(vector, 0) for vector in rng.normal(size=(250, 5)).tolist()]
    vectors += [
        (vector, 1) for vector in (rng.normal(size=(60, 12)) + 2).tolist()
    ] + vectors[:1] * 20
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vectors += [
        (vector, 0)
        for vector in [
            *invalid_vectors,
            [1e300, 1e300],
            [1e-300, 1e-300],
            [1.0, 1.1],
            [-1.0, -1.0],
        ]
    ]
    rows = [
        (vec_id, *pair)
        for vec_id, pair in zip(
            rng.permutation(len(vectors)).tolist(), vectors, strict=True
        )
    ]
    rows += [
        rows[5],
        (None, [1.0, 1.0], 0),
        (-1, [1.0, 1.0], None),
        (-2, [1.0, 1.0], None),
        (-3, [1.0, 1.0], 2),
    ]
    ids, embeddings, labels = zip(*rows, strict=True)
    degrees, component_ids = find_connected_components(
        ids,
        lambda a, b: labels[a] is not None
        and labels[a] == labels[b]
        and cosine_similarity(embeddings[a], embeddings[b]) >= 0.93,
    )
    expected = [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, component_ids, strict=True
        )
    ]
    clustered_df = find_near_vectors(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert_rows(clustered_df, "vec_id n_links component_id kept", expected)


def test_grid_join_prunes_distant_intervals():
    points = np.random.default_rng(0).random((4096, 2))
    sorted_points = points[np.lexsort(np.floor(points / 0.02).T[::-1])]
    pairs = iter_candidate_interval_pairs(
        sorted_points, slice(0, 4096), slice(0, 4096), 0.02, 32
    )
    assert len(list(pairs)) < 0.1 * math.comb(128, 2)
