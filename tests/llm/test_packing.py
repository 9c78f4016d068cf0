"""Test best-fit bin packing with conflict constraints."""

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from hemifit.llm import jobs, packing
from hemifit.llm.packing import best_fit, pack_documents
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    assert_rows,
    apply_random_edits,
    generate_text,
)

TOKEN_COUNTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, source string, component_id bigint"
)


@given(
    st.lists(
        st.tuples(
            st.integers(1, 20),
            st.sampled_from([None, *"abcde"]),
            st.sampled_from([None, *range(9)]),
        )
    )
)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins, expected = [], []
    for length, *conflict_keys in items:
        candidates = [
            (-used, bin_id)
            for bin_id, bin_items in enumerate(bins)
            if (used := sum(item[0] for item in bin_items)) + length <= 20
            and not any(
                key is not None and key == other_key
                for item in bin_items
                for key, other_key in zip(conflict_keys, item[1:])
            )
        ]
        used, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, *conflict_keys))
        expected.append((bin_id, -used))
    assert (
        best_fit(*([item[field] for item in items] for field in range(3)), 20)
        == expected
    )


def test_packs_all_tokens_without_conflicts(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNKS_PER_SHARD", 500)
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.randint(1, 250),
            "hot" if n % 3 == 0 else f"site{n % 17}",
            0 if n % 3 == 1 else n // 4,
        )
        for n in range(1500)
    ]
    documents = spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA)
    chunks = pack_documents(documents, 100).collect()
    chunks_by_bin = defaultdict(list)
    positions_by_doc = defaultdict(list)
    for chunk in chunks:
        chunks_by_bin[chunk.bin_id].append(chunk)
        positions_by_doc[chunk.doc_id] += range(chunk.start, chunk.start + chunk.length)
    assert all(
        sorted(positions_by_doc[doc_id]) == list(range(n_tokens))
        for doc_id, n_tokens, *_ in rows
    )
    for bin_chunks in chunks_by_bin.values():
        offsets = sorted(
            offset
            for chunk in bin_chunks
            for offset in range(chunk.offset, chunk.offset + chunk.length)
        )
        assert offsets == list(range(len(offsets))) and len(offsets) <= 100
        assert (
            len({chunk.source for chunk in bin_chunks})
            == len({chunk.cluster for chunk in bin_chunks})
            == len(bin_chunks)
        )
    assert len(chunks_by_bin) < 1.06 * sum(row[1] for row in rows) / 100
    assert len({bin_id >> 32 for bin_id in chunks_by_bin}) > 4
    assert sorted(pack_documents(documents.repartition(3), 100).collect()) == sorted(
        chunks
    )


def test_handles_duplicates_nulls_and_empty_documents(spark):
    rows = [(1, 4, None, None)] * 2 + [
        (2, 4, None, None),
        (None, 2, "a", 7),
        (3, 0, "a", 7),
        (4, None, "a", 7),
    ]
    expected = [
        (1, 4, 0, 0),
        (2, 4, 0, 4),
        (None, 2, 0, 8),
        (3, 0, None, None),
        (4, 0, None, None),
    ]
    assert_rows(
        pack_documents(spark.createDataFrame(rows, TOKEN_COUNTS_SCHEMA), 10),
        "doc_id length bin_id offset",
        expected,
    )


def test_job_packs_cross_source_near_duplicates_into_separate_bins(spark, tmp_path):
    original = generate_text("original", 200)
    near_duplicates = [
        (1, original, "a"),
        (2, apply_random_edits(original, 0, 2), "b"),
        (3, original, "c"),
        (None, original, "d"),
    ]
    documents = spark.createDataFrame(
        [*near_duplicates, (4, generate_text("other", 100), "e")], DOCUMENTS_SCHEMA
    ).coalesce(1)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    bin_by_doc = {
        chunk.doc_id: chunk.bin_id
        for chunk in jobs.packed_sequences(spark, str(tmp_path)).collect()
    }
    assert bin_by_doc.pop(4) in bin_by_doc.values()
    assert len(set(bin_by_doc.values())) == len(near_duplicates)
