"""Subword tokenization that gives every word a unique encoding from a vocabulary of bounded size."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemifit.llm.arrays import read_uint64_windows, concat_ranges
from hemifit.llm.texts import Words

FRAGMENT_BYTES = 3
# Two tokens per byte value: one word-internal and one word-final.
N_BYTE_SUBWORDS = 2 * 256


class Fragments(NamedTuple):
    """Word fragments, each with a key that encodes its bytes and whether it ends the word.

    ``left`` is the number of bytes from the start of each fragment to the end of its word.
    """

    keys: np.ndarray
    starts: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, words: Words, mask: np.ndarray) -> Fragments:
        """Split the words selected by ``mask`` into fragments of up to :data:`FRAGMENT_BYTES` bytes."""
        word_starts = words.starts[mask]
        word_stops = words.stops[mask]
        counts = (word_stops - word_starts + FRAGMENT_BYTES - 1) // FRAGMENT_BYTES
        starts = np.repeat(word_starts, counts) + FRAGMENT_BYTES * concat_ranges(
            0, counts
        )
        remaining = np.repeat(word_stops, counts) - starts
        packed = read_uint64_windows(words.data)[starts].view(np.int64) << (
            64 - 8 * np.minimum(remaining, FRAGMENT_BYTES)
        )
        return cls(
            packed + np.minimum(remaining, FRAGMENT_BYTES + 1), starts, remaining
        )


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary of whole-word hashes (``words``) and fragment keys (``fragments``).

    ``ids`` holds the token ids of the words, fragments and single bytes, in that order. Out-of-vocabulary words
    fall back to fragments, and out-of-vocabulary fragments fall back to bytes.
    """

    words: np.ndarray
    fragments: np.ndarray
    ids: np.ndarray

    def cut(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words`` and return the subword ids in order, with the starting byte offset of each."""
        word_idx = lookup_indices(self.words, word_keys(words))
        fragments = Fragments.of(words, word_idx < 0)
        fragment_idx = lookup_indices(self.fragments, fragments.keys)
        starts = fragments.starts[fragment_idx < 0]
        remaining = fragments.left[fragment_idx < 0]
        lengths = np.minimum(remaining, FRAGMENT_BYTES)
        byte_positions = concat_ranges(starts, lengths)
        byte_idx = words.data[byte_positions] + 256 * (
            byte_positions + 1 == np.repeat(starts + remaining, lengths)
        )

        vocab_idx = np.full(len(words.data), -1, np.int32)
        vocab_idx[words.starts] = word_idx
        vocab_idx[fragments.starts] = len(self.words) + fragment_idx
        vocab_idx[byte_positions] = len(self.words) + len(self.fragments) + byte_idx
        token_starts = np.flatnonzero(vocab_idx >= 0)
        return self.ids[vocab_idx[token_starts]], token_starts


def word_keys(words: Words) -> np.ndarray:
    """Return the signed 64-bit hash of each word."""
    return words.hashes().view(np.int64)


def fragment_keys(whole: np.ndarray, words: Words) -> np.ndarray:
    """Return the fragment keys of the words that are not in the whole-word vocabulary ``whole``."""
    return Fragments.of(words, lookup_indices(whole, word_keys(words)) < 0).keys


def lookup_indices(vocab_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``vocab_keys``, or -1 if it is missing."""
    return pc.index_in(keys, pa.array(vocab_keys)).fill_null(-1).to_numpy()
