"""License text and notice detection, using winnowing to find candidates and banded alignment to score them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hemifit.llm.arrays import (
    lengths_to_offsets,
    apply_in_chunks,
    run_start_mask,
    concat_ranges,
    runs,
    sliding_window_reduce,
    window_hashes,
)
from hemifit.llm.frames import (
    stash_columns,
    text_or_empty,
    restore_columns,
    with_arrow_columns,
)
from hemifit.llm.license_templates import TEMPLATES, Template
from hemifit.llm.texts import Texts, Words, find_text_indices

# Texts that share KGRAM_SIZE + WINNOW_WINDOW_SIZE - 1 consecutive letters and digits always share a fingerprint.
KGRAM_SIZE = 10
WINNOW_WINDOW_SIZE = 6
# Maximum distance of an alignment from its diagonal, as a fraction of the template's word count.
BAND_RATIO = 0.2
MIN_BAND = 2
MATCH_SCORE, EDIT_COST = 2, 1
_WORD_BYTES = bytes(value >= 0x80 or bytes([value]).isalnum() for value in range(256))
_NON_WORD_BYTES = bytes(value for value in range(256) if not _WORD_BYTES[value])
_MATCHES_SCHEMA = "array<struct<license: string, coverage: double, matched_words: bigint, start: bigint, stop: bigint>>"


class Alignment(NamedTuple):
    """Score and match counts of a template aligned to the word range ``[start, stop)``."""

    score: int = 0
    matched: int = 0
    matched_keywords: int = 0
    start: int = 0
    stop: int = 0


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    min_fingerprint_share: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Add ``licenses``, the text spans that contain at least ``min_coverage`` of a template's words in order.

    Templates are (license name, text) pairs; words in braces are required keywords. Matching ignores ASCII case,
    punctuation and line breaks. Only regions with at least ``min_fingerprint_share`` of the template's fingerprints
    are aligned. Overlapping matches are resolved by highest score, then highest coverage, then template order.

    Each match contains ``license``, ``coverage``, ``matched_words`` and the zero-based character offsets ``start``
    and ``stop``. Null and empty texts have no matches. Each row is scanned in full, independently and without a
    shuffle, so ids and duplicate rows do not affect the result.
    """
    index = _FingerprintIndex(templates, min_coverage, min_fingerprint_share)
    rows = stash_columns(documents, text=text_or_empty(text_column))
    return restore_columns(
        documents,
        with_arrow_columns(rows, index.scan, ["text"], f"licenses {_MATCHES_SCHEMA}"),
        "licenses",
    )


def winnow(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of the k-grams that have the minimum hash in at least one window."""
    hashes = window_hashes(letters, KGRAM_SIZE)

    def max_of_window_minima(chunk: np.ndarray) -> np.ndarray:
        return sliding_window_reduce(
            np.maximum,
            sliding_window_reduce(np.minimum, chunk, WINNOW_WINDOW_SIZE),
            WINNOW_WINDOW_SIZE,
        )

    positions = np.flatnonzero(
        hashes
        == apply_in_chunks(
            max_of_window_minima,
            np.pad(hashes, WINNOW_WINDOW_SIZE - 1),
            2 * WINNOW_WINDOW_SIZE - 1,
        )
    )
    return hashes[positions], positions


def align(
    template: Sequence[int],
    is_keyword: Sequence[bool],
    words: Sequence[int],
    diagonal: int,
    band: int,
) -> Alignment:
    """Return the best local alignment that puts template word i within ``band`` words of ``words[diagonal + i]``.

    Each cell packs the score, match count, keyword count and start into one mixed-radix integer, so comparisons are
    vectorised over a whole row of the band. This matters because long licenses have millions of cells.
    """
    width, origin = 2 * band + 1, diagonal - band
    keyword_unit = len(template) + width
    match_unit = keyword_unit * (sum(is_keyword) + 1)
    score_unit = match_unit * (len(template) + 1)
    dtype = (
        np.int64
        if score_unit * (MATCH_SCORE + EDIT_COST) * keyword_unit < 2**63
        else object
    )
    words = np.asarray(words, np.uint64)
    gap_costs = np.arange(width).astype(dtype) * (EDIT_COST * score_unit)
    previous_row = np.zeros(width + 1, dtype)
    best = (0, 0)
    for row, (template_word, is_required) in enumerate(
        zip(template, is_keyword, strict=True)
    ):
        current_row = np.zeros(width + 1, dtype)
        band_start = origin + row
        low = max(-band_start, 0)
        high = min(width, len(words) - band_start)
        if low < high:
            cells = (
                np.maximum(previous_row[low:high], previous_row[low + 1 : high + 1])
                - EDIT_COST * score_unit
            )
            hits = np.flatnonzero(
                words[band_start + low : band_start + high] == template_word
            )[::-1]
            if len(hits):
                predecessors = previous_row[low + hits]
                gain = (
                    MATCH_SCORE * score_unit + match_unit + is_required * keyword_unit
                )
                extended = (
                    np.where(predecessors > 0, predecessors, row + low + hits) + gain
                )
                cells[hits] = np.maximum(cells[hits], extended)
                best_hit = extended.argmax()
                best = max(
                    best,
                    (
                        int(extended[best_hit]),
                        band_start + low + int(hits[best_hit]) + 1,
                    ),
                )
            cells = (
                np.maximum.accumulate(cells + gap_costs[low:high]) - gap_costs[low:high]
            )
            current_row[low:high] = np.where(cells >= score_unit, cells, 0)
        previous_row = current_row
    cell, stop = best
    counts = (
        cell // score_unit,
        cell % score_unit // match_unit,
        cell % match_unit // keyword_unit,
    )
    return (
        Alignment(*counts, origin + cell % keyword_unit, stop) if cell else Alignment()
    )


def _fingerprint_texts(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the texts' words, their fingerprints, and each fingerprint's offset in the concatenated word bytes."""
    texts = Texts.of(column).lower()
    data = np.append(texts.data, np.zeros(2, np.uint8))
    # U+0080 to U+00BF and U+2000 to U+2FFF cover the common Unicode spaces, quotation marks, dashes and bullets.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = ord(" ")
    letters = np.frombuffer(data.tobytes().translate(None, _NON_WORD_BYTES), np.uint8)
    return Texts(data[:-2], texts.bounds).words(_WORD_BYTES), *winnow(letters)


def _locate_words(
    words: Words, letter_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each letter position to its text index and its word index within that text."""
    word_indices = find_text_indices(
        lengths_to_offsets(words.stops - words.starts), letter_positions
    )
    text_indices = find_text_indices(words.bounds, word_indices)
    return text_indices, word_indices - words.bounds[text_indices]


class _FingerprintIndex:
    """An inverted index from each fingerprint to the templates and word positions where it starts."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        min_fingerprint_share: float,
    ) -> None:
        self.names = [name for name, _ in templates]
        self.min_coverage = min_coverage
        self.words, self.is_keyword, postings = [], [], []
        for template_id, (name, template_text) in enumerate(templates):
            words, fingerprints, positions = _fingerprint_texts(
                pa.array(re.split("[{}]", template_text))
            )
            if not len(fingerprints):
                raise ValueError(
                    f"A template of {name} has fewer than {KGRAM_SIZE + WINNOW_WINDOW_SIZE - 1} letters and digits"
                )
            self.words.append(words.hashes().tolist())
            self.is_keyword.append(
                (
                    find_text_indices(words.bounds, np.arange(len(words.starts))) % 2
                    == 1
                ).tolist()
            )
            segment_indices, word_indices = _locate_words(words, positions)
            postings.append(
                (
                    fingerprints,
                    np.full(len(word_indices), template_id),
                    words.bounds[segment_indices] + word_indices,
                )
            )
        fingerprints, template_ids, word_indices = map(
            np.concatenate, zip(*postings, strict=True)
        )
        order = np.argsort(fingerprints)
        self.firsts, self.counts = runs(run_start_mask(fingerprints[order]))
        self.fingerprints = pa.array(fingerprints[order][self.firsts])
        self.posted_template = template_ids[order]
        self.posted_word = word_indices[order]
        self.min_hits = np.maximum(
            np.ceil(min_fingerprint_share * np.bincount(template_ids)), 1
        )

    def scan(self, column: pa.Array) -> list[list[list[dict]]]:
        words, fingerprints, positions = _fingerprint_texts(column)
        candidates_by_text = defaultdict(list)
        for text_index, template_id, diagonals in self._candidates(
            words, fingerprints, positions
        ):
            candidates_by_text[text_index].append((template_id, diagonals))
        matches = [[] for _ in range(len(column))]
        texts = Texts.of(column)
        for text_index, candidates in candidates_by_text.items():
            word_slice, (start, stop) = (
                slice(*words.bounds[text_index : text_index + 2]),
                texts.bounds[text_index : text_index + 2],
            )
            bounds = np.array([0, word_slice.stop - word_slice.start])
            text_words = Words(
                words.data[start:stop],
                words.starts[word_slice] - start,
                words.stops[word_slice] - start,
                bounds,
            )
            matches[text_index] = self._matches(
                texts.data[start:stop], text_words, candidates
            )
        return [matches]

    def _candidates(
        self, words: Words, fingerprints: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, template id, diagonals) for each text and template that share enough fingerprints.

        A diagonal is the word offset at which a shared fingerprint implies that the template starts.
        """
        entries = pc.index_in(fingerprints, self.fingerprints)
        text_indices, word_indices = _locate_words(
            words, positions[entries.is_valid().to_numpy(False)]
        )
        entries = entries.drop_null().to_numpy()
        counts = self.counts[entries]
        posting_indices = concat_ranges(self.firsts[entries], counts)
        text_indices = np.repeat(text_indices, counts)
        template_ids = self.posted_template[posting_indices]
        diagonals = np.repeat(word_indices, counts) - self.posted_word[posting_indices]
        order = np.lexsort([diagonals, template_ids, text_indices])
        text_indices = text_indices[order]
        template_ids = template_ids[order]
        diagonals = diagonals[order]
        run_starts, n_hits = runs(
            run_start_mask(text_indices) | run_start_mask(template_ids)
        )
        is_candidate = n_hits >= self.min_hits[template_ids[run_starts]]
        for start, count in zip(
            run_starts[is_candidate], n_hits[is_candidate], strict=True
        ):
            yield int(text_indices[start]), int(template_ids[start]), diagonals[
                start : start + count
            ]

    def _alignments(
        self, template_id: int, diagonals: np.ndarray, words: np.ndarray
    ) -> Iterator[Alignment]:
        """Align a template in each band with enough fingerprint hits, trying the diagonals with the most hits first."""
        template_words = self.words[template_id]
        is_keyword = self.is_keyword[template_id]
        band = max(int(BAND_RATIO * len(template_words)), MIN_BAND)
        centres, diagonal_hits = np.unique(diagonals, return_counts=True)
        band_hits = np.searchsorted(
            diagonals, centres + band, "right"
        ) - np.searchsorted(diagonals, centres - band)
        order = np.lexsort([-band_hits, -diagonal_hits])
        visited = set()
        for centre in centres[order][
            band_hits[order] >= self.min_hits[template_id]
        ].tolist():
            if centre not in visited:
                visited.update(range(centre - band, centre + band + 1))
                alignment = align(template_words, is_keyword, words, centre, band)
                if alignment.matched / len(
                    template_words
                ) >= self.min_coverage and alignment.matched_keywords == sum(
                    is_keyword
                ):
                    yield alignment

    def _matches(
        self,
        text_bytes: np.ndarray,
        words: Words,
        candidates: list[tuple[int, np.ndarray]],
    ) -> list[dict]:
        hashes = words.hashes()
        alignments = [
            (template_id, alignment)
            for template_id, diagonals in candidates
            for alignment in self._alignments(template_id, diagonals, hashes)
        ]
        alignments.sort(
            key=lambda item: (
                -item[1].score,
                -item[1].matched / len(self.words[item[0]]),
            )
        )
        char_offsets = lengths_to_offsets(text_bytes & 0xC0 != 0x80)
        is_matched = np.zeros(len(hashes), bool)
        matches = []
        for template_id, alignment in alignments:
            if (
                alignment.matched
                and not is_matched[alignment.start : alignment.stop].any()
            ):
                is_matched[alignment.start : alignment.stop] = True
                match = {
                    "license": self.names[template_id],
                    "coverage": alignment.matched / len(self.words[template_id]),
                    "matched_words": alignment.matched,
                    "start": char_offsets[words.starts[alignment.start]],
                    "stop": char_offsets[words.stops[alignment.stop - 1]],
                }
                matches.append(match)
        return sorted(matches, key=lambda match: match["start"])
