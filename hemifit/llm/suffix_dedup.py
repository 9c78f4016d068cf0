"""Exact substring deduplication across documents, using sharded suffix arrays.

Identical byte windows must land in the same shard, so data is partitioned by content. A window's *anchor* is its
minimizer: the substring with the smallest hash. A window whose anchor appears in no other document cannot be a
duplicate and is skipped. All other windows are partitioned by their anchor's *route* (partition key). Anchors that
are adjacent in some text share a route, so a duplicated passage is shuffled as one segment. Hashes are used only
for partitioning; the suffix arrays compare the actual bytes.

To limit skew, a frequent anchor is salted by document across several routes. The first occurrence in each route
remains unresolved and is repartitioned in another pass with whole windows as anchors, which also separates
different windows that share a common phrase.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
)

from hemifit.llm import spans
from hemifit.llm.arrays import (
    lengths_to_offsets,
    apply_in_chunks,
    run_start_mask,
    consecutive,
    mix64,
    concat_ranges,
    runs,
    sliding_window_reduce,
    window_hashes,
)
from hemifit.llm.census import SegmentBlock, HashOccurrences, HashStats, run_hash_count
from hemifit.llm.frames import (
    distilled,
    join_results,
    restore_columns,
    with_arrow_columns,
)
from hemifit.llm.induced_sorting import permuted_lcp_array, suffix_array
from hemifit.llm.texts import Texts, find_window_starts
from hemifit.session import union_all
from hemifit.sources.workspace import materialize

PIECE_BYTES = 2**19
SHARD_BYTES = 3 * 2**19
# Size of the text chunks whose anchors share a route, and the target number of occurrences of an anchor per route.
ROUTE_BYTES = 1024
OCCURRENCES_PER_ROUTE = 256
# Maximum salt bits per pass. Each pass leaves one document per salt value unresolved; the last pass resolves all.
SALT_BITS = (24, 16, 8, 0)
_ROUTED_SCHEMA = f"{spans.MATCH_SCHEMA}, route bigint, is_split boolean"


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Windows may overlap, never cross document boundaries, and are matched against the original input. With
    ``whole_characters``, a character is removed only if all its bytes are, so the output stays valid UTF-8.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (merged, half-open, zero-based) and ``kept_bytes``.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Very long texts are searched in
    overlapping segments. Rows with the same id are not deduplicated against each other, so duplicate rows get
    identical results. Rows with a null id are excluded from matching.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    rows = spans.with_text_key(documents, id_column, text_column)
    joined_df = join_results(rows, _find_repeats(rows, min_bytes), spans.TEXT_KEY)
    schema = f"n_bytes bigint, n_removed bigint, removed_spans {spans.SPANS_SCHEMA}, kept_bytes binary"
    deduped_df = with_arrow_columns(
        joined_df,
        partial(_remove_byte_spans, whole_characters=whole_characters),
        ["text", "spans"],
        schema,
    )
    return restore_columns(
        documents, deduped_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )


@distilled
def _find_repeats(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Return the possibly overlapping ``spans`` of each text that also occur in an earlier document."""
    size = octet_length("text").cast("bigint")
    texts_df = rows.filter(isnotnull("doc_id") & (size >= min_bytes))
    starts = explode(sequence(lit(0), size - min_bytes, lit(PIECE_BYTES))).alias(
        "start"
    )
    body = substring(
        col("text").cast("binary"),
        col("start").cast("int") + 1,
        PIECE_BYTES + min_bytes - 1,
    )
    segments_df = (
        texts_df.select(*spans.TEXT_KEY, "text", starts)
        .withColumn("body", body)
        .drop("text")
    )
    n_bytes = texts_df.agg(F.sum(size)).first()[0] or 1
    shard_bytes = SHARD_BYTES

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield from _search_shard(SegmentBlock.of(shard), min_bytes).to_batches()

    duplicate_dfs = []
    for salt_bits in SALT_BITS:
        router = _AnchorRouter(
            min_bytes,
            min_bytes if duplicate_dfs else min_bytes // 2,
            OCCURRENCES_PER_ROUTE,
            salt_bits,
        )
        routed_df = run_hash_count(
            segments_df, 2 * n_bytes / (router.choices + 1), router, _ROUTED_SCHEMA
        )
        partitioned_df = routed_df.repartition("route").sortWithinPartitions("route")
        matches_df = materialize(
            partitioned_df.mapInArrow(search_partition, spans.MATCH_SCHEMA)
        )
        duplicate_dfs.append(matches_df.filter(isnull("body")))
        segments_df, n_bytes = spans.get_unresolved_segments(matches_df)
        if not n_bytes:
            break
    return (
        union_all(duplicate_dfs)
        .groupBy(*spans.TEXT_KEY)
        .agg(collect_list(struct("start", "stop")).alias("spans"))
    )


@dataclass(frozen=True)
class _AnchorRouter:
    """Counts anchors and splits segments by route. An occurrence is a run of windows with the same anchor."""

    min_bytes: int
    anchor_bytes: int
    occurrences_per_route: int
    salt_bits: int

    facts = {"name": np.uint32, "least": np.uint32, "weight": np.uint32}

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.min_bytes - self.anchor_bytes + 1

    def sight(self, block: SegmentBlock) -> HashOccurrences:
        def compute_anchors(data: np.ndarray) -> np.ndarray:
            return sliding_window_reduce(
                np.minimum, window_hashes(data, self.anchor_bytes), self.choices
            )

        offsets = block.texts.bounds
        anchors = apply_in_chunks(compute_anchors, block.texts.data, self.min_bytes)
        start_limits = offsets[1:] - self.min_bytes + 1
        is_run_start = run_start_mask(anchors)
        is_run_start[offsets[:-1]] = is_run_start[start_limits[:-1]] = True
        run_starts, lengths = runs(is_run_start)
        segment_idx = np.repeat(
            np.arange(len(start_limits)), np.diff(np.searchsorted(run_starts, offsets))
        )
        in_segment = run_starts < start_limits[segment_idx]
        run_starts = run_starts[in_segment]
        lengths = lengths[in_segment]
        segment_idx = segment_idx[in_segment]

        anchor_hashes = mix64(anchors[run_starts])
        doc_ids = block["doc_id"][segment_idx]
        chunk_idx = (
            run_starts + (block["start"] - offsets[:-1])[segment_idx]
        ) // ROUTE_BYTES
        candidate_routes = mix64(doc_ids.view(np.uint64)) + chunk_idx.view(np.uint64)
        values = {
            "name": anchor_hashes,
            "least": candidate_routes,
            "weight": -(-lengths // self.choices),
        }
        return HashOccurrences(
            anchor_hashes,
            doc_ids,
            values,
            np.column_stack([run_starts, run_starts + lengths, doc_ids]),
        )

    def judge(self, stats: HashStats) -> np.ndarray:
        """Return each anchor's route, with the number of salt bits packed into the low byte.

        The salt is sized to the anchor's load, but capped so that there are fewer salt values than documents.
        """
        required_bits = np.ceil(
            np.log2(np.maximum(stats["weight"] / self.occurrences_per_route, 1))
        )
        salt_bits = np.minimum(
            required_bits, np.floor(np.log2(stats["n_docs"] / 2))
        ).clip(max=self.salt_bits)
        return stats["least"].astype(np.int64) << 8 | salt_bits.astype(np.int64)

    def conclude(
        self, block: SegmentBlock, locations: np.ndarray, packed_routes: np.ndarray
    ) -> pa.Table:
        anchor_starts, anchor_stops, doc_ids = locations.T
        salt_bits = (packed_routes & 0xFF).view(np.uint64)
        routes = mix64(packed_routes.view(np.uint64)) + (
            mix64(doc_ids.astype(np.uint64)) & ((1 << salt_bits) - 1)
        )
        is_run_start = run_start_mask(routes)
        is_run_start[1:] |= anchor_starts[1:] != anchor_stops[:-1]
        run_starts, lengths = runs(is_run_start)
        starts = anchor_starts[run_starts]
        stops = anchor_stops[run_starts + lengths - 1] + self.min_bytes - 1
        segments = spans.build_match_table(
            block,
            block.texts.bounds,
            starts,
            stops,
            block.texts.excerpts(starts, stops),
        )
        routed = segments.append_column(
            "route", pa.array(routes[run_starts].view(np.int64))
        )
        return routed.append_column("is_split", pa.array(salt_bits[run_starts] > 0))


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Group segments, already sorted by route, into shards of about ``shard_bytes`` without splitting a route."""
    buffer, buffered_bytes, last_route = [], 0, None
    for batch in batches:
        routes = batch["route"].to_numpy()
        offsets = Texts.of(batch["body"]).bounds
        consumed = 0
        for start in np.flatnonzero(run_start_mask(routes)).tolist():
            if (
                buffered_bytes + offsets[start] - offsets[consumed] >= shard_bytes
                and routes[start] != last_route
            ):
                yield pa.Table.from_batches([*buffer, batch[consumed:start]])
                buffer, buffered_bytes, consumed = [], 0, start
            last_route = routes[start]
        buffer.append(batch[consumed:])
        buffered_bytes += offsets[-1] - offsets[consumed]
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)


def _search_shard(shard: SegmentBlock, min_bytes: int) -> pa.Table:
    """Return spans that duplicate an earlier document in the shard, plus unresolved spans.

    A span is unresolved if its route is salted, since another shard may hold an earlier occurrence.
    """
    offsets = shard.texts.bounds
    doc_ids = shard["doc_id"]
    doc_ranks = np.cumsum(run_start_mask(doc_ids), dtype=np.int32)
    encoded = shard.texts.to_arrow().dictionary_encode()
    distinct_texts = Texts.of(encoded.dictionary)
    dictionary_idx = encoded.indices.to_numpy()
    first_occurrences = np.unique(dictionary_idx, return_index=True)[1]
    min_ranks = _find_earliest_documents(
        distinct_texts, doc_ranks[first_occurrences], min_bytes
    )

    starts, counts = find_window_starts(offsets, min_bytes)
    is_duplicate = min_ranks[
        concat_ranges(distinct_texts.bounds[dictionary_idx], counts)
    ] < np.repeat(doc_ranks, counts)
    first_starts, last_starts = consecutive(starts[is_duplicate])
    duplicates = spans.build_match_table(
        shard, offsets, first_starts, last_starts + min_bytes
    )
    first_starts, last_starts = consecutive(
        starts[~is_duplicate & np.repeat(shard["is_split"], counts)]
    )
    bodies = shard.texts.excerpts(first_starts, last_starts + min_bytes)
    return pa.concat_tables(
        [
            duplicates,
            spans.build_match_table(
                shard, offsets, first_starts, last_starts + min_bytes, bodies
            ),
        ]
    )


def _find_earliest_documents(
    texts: Texts, doc_ranks: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return, for each position, the lowest rank of any document containing the window that starts there.

    Windows that cross a text boundary do not count as occurrences.
    """
    suffixes = suffix_array(texts.data)
    run_starts, lengths = runs(
        (permuted_lcp_array(texts.data, suffixes) < min_bytes)[suffixes]
    )
    ranks = np.repeat(doc_ranks, np.diff(texts.bounds))
    ranks[
        concat_ranges(
            texts.bounds[1:] - min_bytes + 1, np.full(len(doc_ranks), min_bytes - 1)
        )
    ] = np.iinfo(np.int32).max
    ranks[suffixes] = np.repeat(
        np.minimum.reduceat(ranks[suffixes], run_starts), lengths
    )
    return ranks


def _remove_byte_spans(
    column: pa.Array, repeats: pa.Array, whole_characters: bool
) -> list[pa.Array | np.ndarray]:
    texts = Texts.of(column)
    char_boundaries = (
        np.append(np.flatnonzero(texts.data & 0xC0 != 0x80), len(texts.data))
        if whole_characters
        else None
    )
    is_removed, removed_spans, n_removed = spans.merge_spans(
        repeats, texts.bounds, char_boundaries
    )
    n_bytes = np.diff(texts.bounds)
    deduped_texts = Texts(
        texts.data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
    )
    return [n_bytes, n_removed, removed_spans, deduped_texts.to_arrow()]
