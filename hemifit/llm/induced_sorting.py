"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (PLCP) array."""

from __future__ import annotations

import numpy as np

from hemifit.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    read_uint64_windows,
    runs,
)

_EMPTY_SLOT = -1
# With fewer filled slots ahead than this (e.g. in a long run of one symbol), a scalar loop is faster than NumPy.
_MIN_BATCH_SIZE = 8
_SCALAR_LOOP_SLOTS = 64
_MAX_BATCH_SIZE = 2**14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of small non-negative integers.

    A suffix is *S-type* if it sorts before the next one, and *LMS* (leftmost S-type) if, in addition, its predecessor
    is not S-type. The order of all suffixes is induced from that of the LMS suffixes. These are sorted by ranking
    the LMS substrings and, unless all ranks are unique, recursing on the sequence of ranks.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & run_start_mask(is_s_type)
    is_lms[0] = False
    lms_positions = np.flatnonzero(is_lms)
    if len(lms_positions) > 1:
        initial_order = _induced_sort(symbols, is_s_type, lms_positions)
        lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
            initial_order[is_lms[initial_order]]
        ]
        ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
        lms_positions = lms_positions[
            lms_order if ranks.max() + 1 == len(ranks) else suffix_array(ranks)
        ]
    return _induced_sort(symbols, is_s_type, lms_positions)


def permuted_lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in the suffix array.

    If both are preceded by the same symbol, the value is reducible: it is one less than at the previous position.
    Only irreducible positions are compared directly, which takes at most O(n log n) symbol comparisons.
    """
    size = len(symbols)
    prev_suffix = np.full(size, size, np.int32)
    prev_suffix[suffixes[1:]] = suffixes[:-1]
    prev_symbol = np.roll(symbols, 1)
    is_reducible = (
        (prev_suffix > 0)
        & (prev_suffix < size)
        & (prev_symbol == prev_symbol.take(prev_suffix, mode="clip"))
    )
    is_reducible[:1] = False
    irreducible = np.flatnonzero(~is_reducible)
    predecessors = prev_suffix[irreducible].astype(np.int64)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        symbols, irreducible, predecessors, size - np.maximum(irreducible, predecessors)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes by comparing each symbol with the next different one."""
    run_starts, lengths = runs(run_start_mask(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(np.append(run_symbols[:-1] < run_symbols[1:], False), lengths)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each substring between consecutive LMS positions. The last one is always unique."""
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order]
    is_new_rank = run_start_mask(lengths)
    ties = np.flatnonzero(~is_new_rank)
    is_new_rank[ties] = (
        _common_prefix_lengths(symbols, starts[ties], starts[ties - 1], lengths[ties])
        < lengths[ties]
    )
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Insert the LMS suffixes into their buckets in the given order, then induce the order of all suffixes."""
    size = len(symbols)
    n_buckets = int(symbols.max()) + 1
    offsets = lengths_to_offsets(np.bincount(symbols, minlength=n_buckets))
    s_type_counts = np.bincount(symbols[is_s_type], minlength=n_buckets)
    sub_bucket_sizes = np.column_stack(
        [np.diff(offsets) - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], n_buckets), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so it is safe padding for slots that the first scan will not fill.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_EMPTY_SLOT))
    cursors = offsets[1:] - s_type_counts
    for start in range(0, len(lms_positions), _MAX_BATCH_SIZE):
        batch = lms_positions[start : start + _MAX_BATCH_SIZE]
        _enqueue(slots, cursors, batch, symbols[batch])
    # The empty suffix (the implicit sentinel) sorts first and induces the last suffix.
    cursors = offsets[:-1].copy()
    _enqueue(slots, cursors, np.array([size - 1]), symbols[-1:])
    predecessor_buckets = np.full(size, -1, np.int32)
    predecessor_buckets[1:] = np.where(is_s_type[:-1], np.int32(-1), symbols[:-1])
    _scan(slots, cursors, predecessor_buckets)
    reversed_slots = np.where(is_s_slot, np.int32(_EMPTY_SLOT), slots)[::-1].copy()
    predecessor_buckets[1:] = np.where(is_s_type[:-1], symbols[:-1], np.int32(-1))
    _scan(reversed_slots, size - offsets[1:], predecessor_buckets)
    return reversed_slots[::-1]


def _scan(
    slots: np.ndarray, cursors: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan the slots, inserting each suffix's predecessor at its bucket's cursor unless the bucket is negative.

    All slots up to the next empty one are independent of each other, so they can be processed as one batch.
    """
    slot_view = slots.data
    cursor_view = cursors.data
    bucket_view = predecessor_buckets.data
    pos = 0
    lookahead = _SCALAR_LOOP_SLOTS
    size = len(slots)
    while pos < size:
        batch = slots[pos : pos + lookahead]
        min_idx = batch.argmin()
        if batch[min_idx] == _EMPTY_SLOT:
            batch = batch[:min_idx]
        lookahead = min(4 * len(batch) + 4 * _SCALAR_LOOP_SLOTS, _MAX_BATCH_SIZE)
        if len(batch) >= _MIN_BATCH_SIZE:
            _enqueue(slots, cursors, batch - 1, predecessor_buckets.take(batch))
            pos += len(batch)
            continue
        for index in range(pos, min(pos + _SCALAR_LOOP_SLOTS, size)):
            bucket = bucket_view[slot_view[index]]
            if bucket >= 0:
                slot_view[cursor_view[bucket]] = slot_view[index] - 1
                cursor_view[bucket] += 1
        pos += _SCALAR_LOOP_SLOTS


def _enqueue(
    slots: np.ndarray, cursors: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Insert suffixes at their bucket cursors in input order, skipping those with a negative bucket."""
    indices = np.arange(len(suffixes))
    keys = buckets * np.int64(_MAX_BATCH_SIZE) + indices
    keys.sort()
    keys = keys[keys.searchsorted(0) :]
    buckets = keys // _MAX_BATCH_SIZE
    indices = indices[: len(keys)]
    targets = (
        cursors[buckets]
        + indices
        - np.maximum.accumulate(indices * run_start_mask(buckets))
    )
    slots[targets] = suffixes[keys & (_MAX_BATCH_SIZE - 1)]
    np.add.at(cursors, buckets, 1)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of positions, capped at its limit. Compares eight bytes at a time."""
    windows = read_uint64_windows(symbols)
    itemsize = symbols.itemsize
    lcp_bytes = np.empty(len(left), np.int64)
    for start in range(0, len(left), _MAX_BATCH_SIZE):
        pairs = np.arange(start, min(start + _MAX_BATCH_SIZE, len(left)))
        compared_bytes, stride = 0, 8
        while len(pairs):
            offsets = np.arange(compared_bytes, compared_bytes + stride, 8)[:, None]
            lhs, rhs = (
                windows[np.minimum(side[pairs] * itemsize + offsets, len(windows) - 1)]
                for side in (left, right)
            )
            diff_bits = lhs ^ rhs
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            compared_bytes += stride
            matched_bytes = np.where(
                diff_bits, offsets + equal_bytes, compared_bytes
            ).min(axis=0)
            lcp_bytes[pairs] = matched_bytes
            pairs = pairs[
                (matched_bytes == compared_bytes)
                & (limits[pairs] * itemsize > compared_bytes)
            ]
            stride = min(compared_bytes, 64 * (_MAX_BATCH_SIZE // max(len(pairs), 1)))
    return np.minimum(lcp_bytes // itemsize, limits)
