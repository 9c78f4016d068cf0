"""Test the jobs on sample tables, and each operator on empty input, conflicting columns and a very long text."""

import hashlib
import os
import struct
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql.functions import array_repeat, col, expr, lit

from hemifit.llm import bpe, jobs
from hemifit.llm.boilerplate import remove_boilerplate
from hemifit.llm.doubling import remove_repeated_passages
from hemifit.llm.grid_join import find_near_vectors
from hemifit.llm.licenses import scan_licenses
from hemifit.llm.minmax_hash import find_near_duplicates
from hemifit.llm.pseudo_likelihood import score_documents, train_model
from hemifit.llm.quality import apply_rules
from hemifit.llm.suffix_dedup import remove_repeated_bytes
from hemifit.plans import get_equivalent_sql
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    assert_rows,
    find_maximal_spans,
    generate_text,
    find_repeated_positions,
    split_words,
)
from tests.support import assert_same_rows, read_records, read_table, run_sql

LONG_TEXT = generate_text("long", 80_000) + " All rights reserved"
N_WORDS = 80_003
# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "Kept",
    "n_words",
    "spans",
    "digest",
    "host",
    "node",
    "start",
    "_stowed0",
    "_salt",
    "licenses",
    "a.b",
]


def round_trip(documents):
    tokenizer = bpe.Tokenizer.from_file()
    return bpe.decode(bpe.encode(documents, tokenizer), tokenizer)


# Each operator, with a SQL predicate that must hold for the second of two copies of LONG_TEXT.
OPERATORS = {
    "bpe": (round_trip, "decoded = text"),
    "quality": (apply_rules, f"n_words = {N_WORDS} AND kept"),
    "licenses": (scan_licenses, "licenses[0].stop = length(text)"),
    "scores": (
        lambda documents: score_documents(documents, train_model(documents)),
        f"n_tokens = {N_WORDS}",
    ),
    "vectors": (find_near_vectors, "n_links = 1 AND NOT kept"),
    "passages": (
        lambda documents: remove_repeated_passages(documents, max_words=13),
        f"n_removed = {N_WORDS}",
    ),
    "near_duplicates": (
        find_near_duplicates,
        f"n_shingles = {N_WORDS - 4} AND NOT kept",
    ),
    "bytes": (remove_repeated_bytes, "n_removed = n_bytes AND size(removed_spans) = 1"),
    "boilerplate": (
        lambda documents: remove_boilerplate(documents, min_pages=2),
        "clean_text = ''",
    ),
}


def with_conflicting_columns(spark, rows):
    vector_columns = {
        "vec_id": col("doc_id"),
        "embedding": array_repeat(lit(1.0), 2000),
        "label": lit(0),
    }
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    return documents.withColumns(
        vector_columns | {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_long_text_conflicting_columns_and_empty_input(spark, name):
    operator, predicate = OPERATORS[name]
    result_df = operator(
        with_conflicting_columns(spark, [(1, LONG_TEXT, None), (2, LONG_TEXT, None)])
    )
    (row,) = (
        result_df.where("doc_id = 2").withColumn("holds", expr(predicate)).collect()
    )
    assert row.holds and all(
        row[column] == "mine"
        for column in CONFLICTING_COLUMNS
        if column not in ("Kept", "n_words", "licenses")
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    empty_df = operator(with_conflicting_columns(spark, []))
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


def test_packing_handles_long_text_conflicting_columns_and_empty_input(spark):
    chunks_df = jobs.pack_by_words(
        with_conflicting_columns(spark, [(1, LONG_TEXT, None)])
    )
    assert_rows(
        chunks_df,
        "start length",
        [(start, min(1024, N_WORDS - start)) for start in range(0, N_WORDS, 1024)],
    )
    assert jobs.pack_by_words(with_conflicting_columns(spark, [])).isEmpty()


@pytest.mark.parametrize("job", [jobs.quality_verdicts, jobs.texts_without_boilerplate])
def test_line_jobs_match_equivalent_sql(spark, data_dir, job):
    actual = job(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(get_equivalent_sql(job), data_dir))
    assert any(actual["n_removed_lines"].to_pylist())


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_token_id_digests_match_reference_tokenizer(spark, tiny_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE))
    )
    expected = []
    for row in read_records(tiny_dir, "documents"):
        ids = reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (row["doc_id"], len(ids), sha256(packed), sha256(row["text"].encode()))
        )
    assert_rows(jobs.token_round_trip(spark, tiny_dir), "*", expected)


def test_deduplicated_text_digests_match_brute_force(spark, tiny_dir):
    documents = read_records(tiny_dir, "documents")
    texts = [(row["doc_id"], row["text"].encode()) for row in documents]
    expected = []
    for (doc_id, text), removed in zip(
        texts, find_repeated_positions(texts, 50), strict=True
    ):
        deduplicated = bytes(
            value for pos, value in enumerate(text) if pos not in removed
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(removed),
                len(find_maximal_spans(removed)),
                sha256(deduplicated),
            )
        )
    assert_rows(jobs.repeated_bytes(spark, tiny_dir), "*", expected)

    texts = [(row["doc_id"], tuple(split_words(row["text"]))) for row in documents]
    expected = []
    for (doc_id, words), removed in zip(
        texts, find_repeated_positions(texts, 13), strict=True
    ):
        deduplicated = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (doc_id, len(words), len(removed), sha256(deduplicated.encode()))
        )
    assert_rows(
        jobs.repeated_passages(spark, tiny_dir),
        "doc_id n_words n_removed kept_sha256",
        expected,
    )


def test_finds_license_notices_in_sample_data(spark, data_dir):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License": "Apache-2.0",
        "This work is licensed under the GNU General": "GPL-3.0",
        "Licensed under CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    expected = []
    for row in read_records(data_dir, "documents"):
        matches = [
            (row["doc_id"], name, row["text"].find(line))
            for line, name in notices.items()
            if line in row["text"]
        ]
        expected += matches or [(row["doc_id"], None, None)]
    assert_rows(jobs.license_matches(spark, data_dir), "doc_id license start", expected)


def test_low_quality_documents_score_farther_from_median(spark, data_dir):
    scores = (
        jobs.masked_model_scores(spark, data_dir)
        .toPandas()
        .merge(read_table(data_dir, "labels"))
    )
    abs_deviation = (scores.bits_per_byte - scores.bits_per_byte.median()).abs()
    low_quality, high_quality = (
        abs_deviation[scores.quality == label].to_numpy() for label in (0, 1)
    )
    assert (low_quality[:, None] > high_quality).mean() > 0.8
