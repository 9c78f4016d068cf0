"""Tests for the BPE encoder and decoder, using the tokenizers library as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hemifit.llm import bpe
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    assert_rows,
    make_edge_case_documents,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "'s",
    "'LL",
    "'",
    " ",
    "  ",
    "\n",
    " ",
    "࢏",
    "a",
    "é",
    "12",
    ".",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE))
    )


def test_encode_batch_matches_reference(tokenizer, library):
    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.one_of(
                st.none(),
                st.text(),
                st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            ),
            min_size=1,
        )
    )
    def check(texts):
        expected = [
            library.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            tokenizer.encode_batch(pa.array(texts, pa.string())).to_pylist() == expected
        )

    check()


def test_encode_decode_round_trip(spark, tokenizer, library):
    rows = [*make_edge_case_documents(), (1, "I'll say<|endoftext|> it's  over", None)]
    decoded = bpe.decode(
        bpe.encode(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), tokenizer), tokenizer
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text, _ in rows
    ]
    assert_rows(decoded, "doc_id token_ids decoded", expected)


def test_decode_matches_reference_for_malformed_and_unknown_ids(
    spark, tokenizer, library
):
    emoji_ids = library.encode("😀").ids
    sequences = [
        emoji_ids[:1],
        [*emoji_ids[1:], 64, *emoji_ids[:1], 65],
        [64, 99_999, 50_256],
        [],
    ]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in sequences
    ]
    expected += [(None, ""), ([64, None, -1, 65], "ab")]
    encoded = spark.createDataFrame(
        [(ids,) for ids, _ in expected], "token_ids array<bigint>"
    )
    assert_rows(bpe.decode(encoded, tokenizer), "token_ids decoded", expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
