"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass, replace
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from hemifit.llm.frames import (
    named,
    prepare_tasks,
    stash_columns,
    text_or_empty,
    restore_columns,
    with_arrow_columns,
)
from hemifit.llm.texts import Texts, from_lists, to_lists

DEFAULT_FILE = "byte_bpe_50k.json"
# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to their own code point in a vocabulary file; the rest map to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_LENGTH = 48
# Letters below this code point have been in Unicode long enough that Python and all regex engines agree on them.
_STABLE_UNICODE_LIMIT = "\u0530"
# A priority stores the merge rank in its high bits, leaving the low bits for the position.
_RANK_SHIFT = 32
_POSITION_MASK = 2**_RANK_SHIFT - 1
_TOMBSTONE = -1


@dataclass(frozen=True)
class Tokenizer:
    """Byte-level BPE tokenizer holding the vocabulary, merge rules, and ids of single bytes and special tokens.

    ``priorities[left][right]`` is the merge priority of a pair of ids, and ``merged_ids`` maps each rank to the
    resulting id. The last entry of ``priorities`` is empty, so lookups for ``_TOMBSTONE`` find no merges.
    """

    tokens: list[bytes]
    priorities: list[dict[int, int]]
    merged_ids: list[int]
    byte_ids: list[int]
    special_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Load a byte-level BPE ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_bytes()
        )
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        non_printable = [value for value in range(256) if value not in _PRINTABLE]
        byte_to_char = {value: chr(value) for value in _PRINTABLE} | {
            value: chr(256 + i) for i, value in enumerate(non_printable)
        }
        char_to_byte = {char: value for value, char in byte_to_char.items()}
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in special_ids.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        priorities = [{} for _ in range(len(tokens) + 1)]
        merged_ids = [_TOMBSTONE]
        for rank, (left, right) in enumerate(pairs, 1):
            priorities[vocab[left]][vocab[right]] = rank << _RANK_SHIFT
            merged_ids.append(vocab[left + right])
        return cls(
            tokens,
            priorities,
            merged_ids,
            [vocab[byte_to_char[value]] for value in range(256)],
            special_ids,
        )

    def merge(self, word: bytes) -> list[int]:
        """Encode one word by repeatedly merging the lowest-ranked pair, breaking ties by leftmost position.

        Symbols form a doubly linked list, and candidate merges are kept in a priority queue. Each merge leaves stale
        entries for neighbouring pairs, which are skipped when popped. Runs in O(n log n) for n bytes.
        """
        priorities = self.priorities
        merged_ids = self.merged_ids
        byte_ids = self.byte_ids
        length = len(word)
        # The trailing tombstone is a sentinel for both ends of the list, since index -1 wraps around to it.
        symbols = [byte_ids[value] for value in word] + [_TOMBSTONE]
        prev_links = [*range(-1, length)]
        next_links = [*range(1, length + 2)]
        heap = [
            priority | pos
            for pos in range(length - 1)
            if (priority := priorities[symbols[pos]].get(symbols[pos + 1]))
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right = next_links[left]
            if priorities[symbols[left]].get(symbols[right]) != entry - left:
                continue
            merged_id = merged_ids[entry >> _RANK_SHIFT]
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            symbols[left], symbols[right] = merged_id, _TOMBSTONE
            next_links[left], prev_links[next_pos] = next_pos, left
            if priority := priorities[symbols[prev_pos]].get(merged_id):
                heappush(heap, priority | prev_pos)
            if priority := priorities[merged_id].get(symbols[next_pos]):
                heappush(heap, priority | left)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def encode_batch(self, column: pa.Array) -> pa.Array:
        """Return each text's token ids, splitting at guaranteed word boundaries and encoding distinct chunks once."""
        texts = Texts.of(column)
        data = texts.data
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        # Characters with a UTF-8 lead byte from C3 to DF are never whitespace.
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & (
            is_letter | (data - np.uint8(0xC3) <= 0xDF - 0xC3)
        )[1:]
        for special_match in self._packed_ids.specials.finditer(texts.data.data):
            is_boundary[special_match.start() + 1 : special_match.end()] = False
        is_boundary[texts.bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = Texts(texts.data, chunk_offsets).to_arrow().dictionary_encode()
        encoded_chunks = pa.array(
            [self._packed_ids[chunk] for chunk in chunks.dictionary.to_numpy(False)],
            pa.large_binary(),
        )
        packed = Texts.of(encoded_chunks.take(chunks.indices))
        return to_lists(
            packed.data.view(np.int32),
            packed.bounds[np.searchsorted(chunk_offsets, texts.bounds)] // 4,
        )

    @cached_property
    def _packed_ids(self) -> _PackedIdCache:
        return _PackedIdCache(self)


class _PackedIdCache(dict):
    """Bounded, worker-lifetime cache mapping chunks to token ids packed as int32. Encodes the chunk on a miss."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        specials_longest_first = sorted(tokenizer.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            b"(" + (b"|".join(map(re.escape, specials_longest_first)) or b"(?!)") + b")"
        )
        # Regex engines disagree on recently added Unicode letters, so split with the tokenizers library's own engine.
        self.splitter = Split(Regex(WORD_PATTERN), "isolated")

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= MAX_CACHED_CHUNKS:
            self.clear()
        packed = self._encode(chunk)
        if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = packed
        return packed

    def _encode(self, chunk: bytes) -> bytes:
        if self.specials.search(chunk):
            if chunk in self.tokenizer.special_ids:
                return array("i", [self.tokenizer.special_ids[chunk]]).tobytes()
            return b"".join([self[part] for part in self.specials.split(chunk)])
        text = chunk.decode(errors="replace")
        if not (
            text.removeprefix(" ").isalpha()
            and (text.isascii() or max(text) < _STABLE_UNICODE_LIMIT)
        ):
            words = self.splitter.pre_tokenize_str(text)
            if len(words) > 1:
                return b"".join([self[word.encode()] for word, _ in words])
        return array("i", self.tokenizer.merge(text.encode())).tobytes()


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def encode(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without truncating, padding or adding special tokens.

    Special token strings in the text are encoded as those tokens. Null or empty text produces an empty array. Rows
    are encoded independently and without a shuffle, so document ids and duplicate rows do not affect the result.
    """
    prepare_tasks(documents.sparkSession)
    # Broadcast a fresh copy without the caches, which cannot be pickled.
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        replace(tokenizer)
    )
    input_df = stash_columns(documents, text=text_or_empty(text_column))
    encoded_df = with_arrow_columns(
        input_df,
        lambda text: [broadcast_tokenizer.value.encode_batch(text)],
        ["text"],
        "token_ids array<int>",
    )
    return restore_columns(documents, encoded_df, "token_ids")


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` text column, including special tokens.

    Null arrays, null ids and unknown ids decode to empty strings. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    token_bytes = pa.array([*tokenizer.tokens, b""], pa.large_binary())

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        flat_ids, offsets = from_lists(id_lists)
        ids = pc.fill_null(flat_ids, -1).to_numpy()
        empty_token_id = len(token_bytes) - 1
        tokens = Texts.of(
            token_bytes.take(
                np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
            )
        )
        return [Texts(tokens.data, tokens.bounds[offsets]).to_arrow()]

    decoded_df = with_arrow_columns(
        stash_columns(encoded_df, ids=named(ids_column)),
        decode_batch,
        ["ids"],
        "content binary",
    )
    return restore_columns(
        encoded_df, decoded_df, decoded=make_valid_utf8(col("content").cast("string"))
    )
