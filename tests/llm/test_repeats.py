"""Test passage-level and byte-level deduplication against brute force."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import least, lit

from hemifit.llm import census, suffix_dedup
from hemifit.llm.doubling import remove_repeated_passages
from hemifit.llm.induced_sorting import permuted_lcp_array, suffix_array
from hemifit.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    assert_rows,
    make_documents_with_repeats,
    find_maximal_spans,
    generate_text,
    find_repeated_positions,
    split_words,
)


def check_suffix_array(text: bytes):
    symbols = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert permuted_lcp_array(symbols, suffixes)[suffixes].tolist() == expected_lcp


@settings(deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab\0", max_size=300).map(str.encode)))
def test_suffix_arrays_of_short_strings(text):
    check_suffix_array(text)


def test_suffix_arrays_of_repetitive_strings_and_prose():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    for text in (
        b"a" * 900,
        b"a" * 500 + b"b",
        b"\xff\0" * 400,
        fibonacci,
        (generate_text(1, 900) + generate_text(1, 50)).encode(),
    ):
        check_suffix_array(text)


def test_hash_count_deduplicates_rows_within_block(spark):
    class SegmentDocumentCounter:
        facts = {"name": np.uint32}

        def sight(self, block):
            hashes = block["text_key"].view(np.uint64)
            return census.HashOccurrences(
                hashes, block["doc_id"], {"name": hashes}, block["start"]
            )

        def judge(self, totals):
            return totals["n_docs"]

        def conclude(self, block, positions, doc_counts):
            return pa.table({"doc_id": block["doc_id"], "n_docs": doc_counts})

    keys = [least("id", lit(2)), lit(7).cast("bigint"), lit(0).cast("bigint")]
    segments_df = (
        spark.range(5000).select(*keys, lit(b"body")).toDF(*census.SEGMENT_KEY, "body")
    )
    counts_df = census.run_hash_count(
        segments_df, 5000, SegmentDocumentCounter(), "doc_id bigint, n_docs bigint"
    )
    assert_rows(counts_df, "doc_id n_docs", [(0, 3), (1, 3), (2, 3)])


@pytest.fixture(params=["small", "large"])
def any_census(request, monkeypatch):
    """Run with default limits, then lower them to force multi-hop routing, segmentation, sharding and frequent anchors on small data."""
    if request.param == "large":
        monkeypatch.setattr(census, "SIGHTINGS_PER_BLOCK", 700)
        monkeypatch.setattr(census, "FAN", 3)
        monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 333)
        monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 5000)
        monkeypatch.setattr(suffix_dedup, "OCCURRENCES_PER_ROUTE", 8)
    return request.param


def test_remove_repeated_bytes_matches_brute_force(spark, any_census):
    rows = make_documents_with_repeats()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    expected = [
        (
            doc_id,
            len(text),
            len(removed),
            find_maximal_spans(removed),
            bytes(b for pos, b in enumerate(text) if pos not in removed),
        )
        for (doc_id, text), removed in zip(
            texts, find_repeated_positions(texts, 50), strict=True
        )
    ]
    deduplicated_df = remove_repeated_bytes(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    assert_rows(
        deduplicated_df, "doc_id n_bytes n_removed removed_spans kept_bytes", expected
    )


def test_whole_characters_option_preserves_partially_repeated_characters(spark):
    shared_text = "0123456789" * 6
    rows = [
        (1, f"é{shared_text}é", None),
        (2, f"ĩ{shared_text}è", None),
        (3, shared_text[:30], None),
        (4, shared_text[30:], None),
    ]
    deduplicated_df = remove_repeated_bytes(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), whole_characters=True
    ).filter("doc_id > 1")
    expected = [
        (2, 60, "ĩè".encode()),
        (3, 0, shared_text[:30].encode()),
        (4, 0, shared_text[30:].encode()),
    ]
    assert_rows(deduplicated_df, "doc_id n_removed kept_bytes", expected)


def test_remove_repeated_passages_matches_brute_force(spark, any_census):
    rows = make_documents_with_repeats()
    texts = [(doc_id, tuple(split_words(text))) for doc_id, text, _ in rows]
    max_words = None if any_census == "small" else 26
    repeats_by_length = {
        n: find_repeated_positions(texts, n)
        for n in (13, 26, 52, 104, 208)
        if n <= (max_words or n)
    }
    expected = []
    for row_index, ((doc_id, words), removed) in enumerate(
        zip(texts, repeats_by_length[13], strict=True)
    ):
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        longest_repeat = max(
            (n for n, positions in repeats_by_length.items() if positions[row_index]),
            default=0,
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed),
                find_maximal_spans(removed),
                kept_text,
                longest_repeat,
            )
        )
    deduplicated_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), max_words=max_words
    )
    normalized_df = deduplicated_df.selectExpr(
        "*", r"replace(kept_text, '\n', ' ') AS spaced"
    )
    assert_rows(
        normalized_df,
        "doc_id n_words n_removed removed_spans spaced longest_repeat",
        expected,
    )


def test_remove_repeated_passages_preserves_line_breaks(spark):
    rows = [(1, "a b c", None), (2, " x\t y a b\nc z \n\n w ", None)]
    deduplicated_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), min_words=3
    )
    assert_rows(deduplicated_df, "kept_text", [("a b c",), ("x y\nz\nw",)])
