"""Schemas and helpers for reporting duplicate text spans and mapping them back to their documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, xxhash64

from hemifit.llm.arrays import covered, merge_intervals
from hemifit.llm.census import SegmentBlock
from hemifit.llm.frames import named, stash_columns, text_or_empty
from hemifit.llm.texts import Texts, from_lists, find_text_indices, to_lists

TEXT_KEY = ("doc_id", "text_key")
SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"
# A match with a null body duplicates an earlier document. One with a body is unresolved and needs another pass.
MATCH_SCHEMA = "doc_id bigint, text_key bigint, start bigint, stop bigint, body binary"


def with_text_key(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Stash the input columns and add ``text`` and :data:`TEXT_KEY`, which also distinguishes texts sharing an id."""
    text = text_or_empty(text_column)
    return stash_columns(
        documents, doc_id=named(id_column, "bigint"), text=text, text_key=xxhash64(text)
    )


def build_match_table(
    block: SegmentBlock,
    offsets: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    bodies: Texts | None = None,
) -> pa.Table:
    """Build :data:`MATCH_SCHEMA` rows for spans of a block whose segments are delimited by ``offsets``."""
    segment_idx = find_text_indices(offsets, starts)
    shift = block["start"][segment_idx] - offsets[segment_idx]
    body = pa.nulls(len(starts), pa.binary()) if bodies is None else bodies.to_arrow()
    key_columns = {name: block[name][segment_idx] for name in TEXT_KEY}
    return pa.table(
        {**key_columns, "start": starts + shift, "stop": stops + shift, "body": body}
    )


def get_unresolved_segments(matches_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the segments that need another pass, and their total length."""
    segments_df = matches_df.filter(isnotnull("body"))
    return (
        segments_df.drop("stop"),
        segments_df.agg(F.sum(col("stop") - col("start"))).first()[0] or 0,
    )


def merge_spans(
    spans: pa.Array, offsets: np.ndarray, split_points: np.ndarray | None = None
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Merge each text's spans and return a per-symbol coverage mask, the merged spans and their length per text.

    If ``split_points`` is given, both ends of each merged span snap inward to the nearest split point.
    """
    flat_spans, span_offsets = from_lists(spans)
    # Pad each text by one position so that spans of adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    shift = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    starts, stops = merge_intervals(
        flat_spans.field("start").to_numpy() + shift,
        flat_spans.field("stop").to_numpy() + shift,
    )
    text_idx = find_text_indices(padded_offsets, starts)
    starts, stops = starts - text_idx, stops - text_idx
    if split_points is not None:
        starts, stops = split_points[np.searchsorted(split_points, starts)], np.minimum(
            split_points[find_text_indices(split_points, stops)], stops
        )
        text_idx, starts, stops = (
            values[starts < stops] for values in (text_idx, starts, stops)
        )
    merged = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], stops - offsets[text_idx]], ["start", "stop"]
    )
    lengths = np.bincount(text_idx, stops - starts, len(spans)).astype(np.int64)
    return (
        covered(starts, stops, offsets[-1]),
        to_lists(merged, np.searchsorted(starts, offsets)),
        lengths,
    )
