"""Deduplicate passages across documents by repeatedly doubling the length of matching word windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from hemifit.llm import spans
from hemifit.llm.arrays import lengths_to_offsets, consecutive, covered, window_hashes
from hemifit.llm.census import SegmentBlock, HashOccurrences, HashStats, run_hash_count
from hemifit.llm.frames import (
    distilled,
    join_results,
    restore_columns,
    with_arrow_columns,
)
from hemifit.llm.texts import Texts, find_window_starts
from hemifit.session import union_all
from hemifit.sources.workspace import materialize

# Used to size the first level's blocks, before word counts are available.
ESTIMATED_BYTES_PER_WORD = 6


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    max_words: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word in a ``min_words``-word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. The first level counts
    all windows of half that length, rounded up. Only passages whose windows all occur in multiple documents advance
    to the next level, where the window length doubles, until no candidates remain. Levels beyond ``min_words`` only
    measure repeat length; levels with windows longer than ``max_words`` are skipped. Windows are compared by hash,
    with a collision rate of about one in 10**13 regardless of corpus size.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based, half-open word ranges), ``kept_text`` (the
    remaining words, joined by a newline where the input had one between them and a space otherwise) and
    ``longest_repeat`` (the longest window at any level that is shared with an earlier document, or 0).

    Nothing is removed from texts that are null, empty or shorter than ``min_words``. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Rows with a null id are excluded from
    matching. Each text must fit in a single task's memory.
    """
    if min_words < 3 or (max_words is not None and max_words < min_words):
        raise ValueError("Windows need 3 <= min_words <= max_words")
    rows = spans.with_text_key(documents, id_column, text_column)
    repeats = _find_repeats(rows.filter(isnotnull("doc_id")), min_words, max_words)
    schema = f"n_words bigint, n_removed bigint, removed_spans {spans.SPANS_SCHEMA}, kept_text string"
    deduped = with_arrow_columns(
        join_results(rows, repeats, spans.TEXT_KEY),
        _remove_word_spans,
        ["text", "spans"],
        schema,
    )
    outputs = ("n_words", "n_removed", "removed_spans", "kept_text")
    return restore_columns(
        documents, deduped, *outputs, longest_repeat=zeroifnull("longest")
    )


@distilled
def _find_repeats(rows: DataFrame, min_words: int, max_words: int | None) -> DataFrame:
    """Return the duplicate ``spans`` and ``longest`` window length for each text that repeats an earlier document."""
    body = col("text").cast("binary")
    segments = rows.select(
        *spans.TEXT_KEY, lit(0).cast("bigint").alias("start"), body.alias("body")
    )
    n_words = (
        rows.agg(F.sum(octet_length("text"))).first()[0] or 1
    ) / ESTIMATED_BYTES_PER_WORD
    query = _WindowCountQuery((min_words + 1) // 2, min_words, is_exact=False)
    repeats = []
    while n_words and (max_words is None or query.length <= max_words):
        matches = materialize(
            run_hash_count(segments, n_words, query, spans.MATCH_SCHEMA)
        )
        repeats.append(
            matches.filter(isnull("body")).withColumn(
                "length", lit(query.length).cast("bigint")
            )
        )
        segments, n_words = spans.get_unresolved_segments(matches)
        query = _WindowCountQuery(
            query.next_length, 2 * query.next_length, is_exact=True
        )
    removed = collect_list(when(col("length") == min_words, struct("start", "stop")))
    return (
        union_all(repeats)
        .groupBy(*spans.TEXT_KEY)
        .agg(removed.alias("spans"), F.max("length").alias("longest"))
    )


@dataclass(frozen=True)
class _WindowCountQuery:
    """Hash count query over all word windows of a given length.

    The first level only generates candidates, so it sends 32-bit fingerprints and no document ids. False positives
    are filtered out at the next level.
    """

    length: int
    next_length: int
    is_exact: bool

    @property
    def facts(self) -> dict[str, type]:
        return (
            {"name": np.uint64, "least": np.int64}
            if self.is_exact
            else {"name": np.uint32}
        )

    def sight(self, block: SegmentBlock) -> HashOccurrences:
        words = block.texts.words()
        starts, counts = find_window_starts(words.bounds, self.length)
        word_hashes = words.hashes()
        doc_ids = np.repeat(block["doc_id"], counts)
        fingerprints = window_hashes(word_hashes, self.length)[starts]
        if not self.is_exact:
            return HashOccurrences(
                fingerprints, doc_ids, {"name": fingerprints}, starts
            )
        routing_hashes = window_hashes(word_hashes, self.length, seed=1)[starts]
        return HashOccurrences(
            routing_hashes, doc_ids, {"name": fingerprints, "least": doc_ids}, starts
        )

    def judge(self, totals: HashStats) -> np.ndarray:
        return (
            totals["least"]
            if self.is_exact
            else np.zeros(len(totals["name"]), np.int64)
        )

    def conclude(
        self, block: SegmentBlock, positions: np.ndarray, results: np.ndarray
    ) -> pa.Table:
        words = block.texts.words()
        first_pos, last_pos = consecutive(positions)
        is_candidate = last_pos + self.length - first_pos >= self.next_length
        starts = first_pos[is_candidate]
        stops = last_pos[is_candidate] + self.length
        bodies = block.texts.excerpts(words.starts[starts], words.stops[stops - 1])
        candidates = spans.build_match_table(block, words.bounds, starts, stops, bodies)
        if not self.is_exact:
            return candidates
        doc_ids = np.repeat(block["doc_id"], np.diff(words.bounds))
        first_pos, last_pos = consecutive(positions[results < doc_ids[positions]])
        return pa.concat_tables(
            [
                candidates,
                spans.build_match_table(
                    block, words.bounds, first_pos, last_pos + self.length
                ),
            ]
        )


def _remove_word_spans(
    column: pa.Array, repeats: pa.Array
) -> list[pa.Array | np.ndarray]:
    texts = Texts.of(column)
    words = texts.words()
    is_removed, removed_spans, n_removed = spans.merge_spans(repeats, words.bounds)
    n_words = np.diff(words.bounds)
    starts = words.starts[~is_removed]
    stops = words.stops[~is_removed]
    offsets = lengths_to_offsets(n_words - n_removed)

    # Reuse the byte after each retained word as its separator, except for the last word of each text.
    needs_separator = np.ones(len(starts), bool)
    needs_separator[offsets[offsets > 0] - 1] = False
    follows_newline = np.zeros(len(starts) + 1, bool)
    follows_newline[
        np.searchsorted(starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    data = texts.data.copy()
    data[stops[needs_separator]] = np.where(
        follows_newline[1:][needs_separator], ord("\n"), ord(" ")
    )
    stops = stops + needs_separator
    kept_texts = Texts(
        data[covered(starts, stops, len(data))],
        lengths_to_offsets(stops - starts)[offsets],
    )
    return [n_words, n_removed, removed_spans, kept_texts.to_arrow(pa.string())]
