"""NumPy building blocks for tasks: hashes of windows, runs and ranges."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Odd multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
# So many 64-bit values, with their temporaries, stay in a core's cache.
CHUNK_SIZE = 2**15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_window_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    length: int,
) -> np.ndarray:
    """A value for every window of ``length``, combined from those of two shorter windows, which may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def apply_in_chunks(
    per_window: Callable[[np.ndarray], np.ndarray], values: np.ndarray, length: int
) -> np.ndarray:
    """``per_window(values)`` for a function with one result per window of ``length``, but faster on long arrays."""
    stride = max(CHUNK_SIZE, 4 * length)
    starts = range(0, max(len(values) - length + 1, 1), stride)
    return np.concatenate(
        [per_window(values[start : start + stride + length - 1]) for start in starts]
    )


def window_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive unsigned symbols. Other seeds give independent hashes."""
    salt = mix64(np.array([seed + 1], np.uint64))
    return apply_in_chunks(
        lambda part: sliding_window_reduce(_hash_pair, mix64(part + salt), length),
        symbols,
        length,
    )


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    paired = left * GOLDEN
    paired ^= paired >> 32
    paired += right
    return paired


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every byte position up to the end, as little-endian numbers padded with zeros."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of all ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of every run, given for each element whether it begins one."""
    firsts = np.flatnonzero(begins)
    return firsts, np.diff(firsts, append=len(begins))


def consecutive(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last member of every run of consecutive numbers among ascending ``positions``."""
    firsts, lengths = runs(run_start_mask(positions - np.arange(len(positions))))
    return positions[firsts], positions[firsts] + lengths - 1


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals, as ascending intervals that neither touch nor overlap."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(stops[order])
    begins = np.ones(len(starts), bool)
    begins[1:] = starts[1:] > reach[:-1]
    firsts, lengths = runs(begins)
    return starts[firsts], reach[firsts + lengths - 1]


def covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` positions lies in one of some ascending intervals that do not overlap."""
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat((np.arange(len(lengths)) & 1).astype(bool), lengths)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """``argsort(kind="stable")`` for 64-bit hashes, several times faster."""
    index_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = (hashes & ~index_bits) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    rough = (packed & index_bits).view(np.int64)
    return rough[np.argsort(hashes[rough], kind="stable")]
