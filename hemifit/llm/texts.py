"""Text batches stored as one contiguous UTF-8 byte array, with vectorized word splitting and hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hemifit.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    read_uint64_windows,
    mix64,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maps each byte value to a class. A word is a maximal run of bytes of the same non-zero class.
NON_WHITESPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert the texts to an Arrow binary or string array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
            .cast(pa.binary())
            .view(data_type)
        )

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Copy the given byte ranges, which may overlap, into a new batch with one text per range."""
        buffer = self.data.data
        joined = b"".join(
            [
                buffer[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
            ]
        )
        return Texts(
            np.frombuffer(joined, np.uint8), lengths_to_offsets(stops - starts)
        )

    def words(self, class_table: bytes = NON_WHITESPACE_TABLE) -> Words:
        """Split all texts into words; by default, the matches of :data:`WORD_PATTERN`."""
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(class_table), np.uint8
        )
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return Words(
            self.data,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.bounds),
        )


@dataclass(frozen=True)
class Words:
    """The words of a batch. Word ``j`` is ``data[starts[j]:stops[j]]``, and text ``i`` starts at word ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        windows = read_uint64_windows(self.data)
        lengths = self.stops - self.starts

        def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (windows[start] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN
            )

        hashes = hash_chunk(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) >> 3
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes


def find_window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window of ``window_size`` symbols within a single text, and the count per text."""
    counts = np.maximum(np.diff(offsets) - window_size + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Group flat values into one Arrow list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten Arrow lists into values and offsets, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
