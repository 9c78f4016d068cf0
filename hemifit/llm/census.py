"""Distributed hash counting to find which hashes in a corpus occur in more than one document.

One row per hash would shuffle many times the corpus size, so texts are hash-partitioned into blocks instead. Each
block pre-aggregates its hashes and sends them as packed arrays to groups chosen by hash value. Responses are
returned for shared hashes only. With more than ``FAN`` blocks, partial aggregates are routed over several hops and
merged at each one, so no group has more than ``FAN`` senders, even for a hash that occurs in every document.

A document is counted once per block that contains one of its segments. A hash may therefore be reported as shared
when only one document contains it, but there are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from hemifit.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    run_start_mask,
    runs,
    stable_argsort,
)
from hemifit.llm.frames import prepare_tasks
from hemifit.llm.texts import Texts

SIGHTINGS_PER_BLOCK = 2**18
FAN = 1024
# A segment is a slice of the document text whose hash is ``text_key``; its ``body`` begins at offset ``start``.
SEGMENT_KEY = ("doc_id", "text_key", "start")
_RESPONSE_SCHEMA = "sender int, receiver int, entry binary, answer binary"

HashStats = dict[str, np.ndarray]


@dataclass(frozen=True)
class SegmentBlock:
    """A block of segments sorted by segment key, together with their text bodies."""

    pieces: pa.Table
    texts: Texts

    @classmethod
    def of(cls, segments: pa.Table) -> SegmentBlock:
        """Build a block, sorting the segments so that the result is independent of input order."""
        segments = segments.sort_by([(name, "ascending") for name in SEGMENT_KEY])
        return cls(segments, Texts.of(segments["body"]))

    def __getitem__(self, name: str) -> np.ndarray:
        return self.pieces[name].to_numpy()


@dataclass(frozen=True)
class HashOccurrences:
    """The hash occurrences in a block, in text order.

    A hash consists of the upper 32 bits of ``home``, which select a group, and ``facts["name"]``, a fingerprint
    that identifies it within that group. Groups grow in number rather than size, so the collision rate does not
    increase with the corpus. ``places`` holds one row of query-specific location data per occurrence.
    """

    home: np.ndarray
    doc_ids: np.ndarray
    facts: HashStats
    places: np.ndarray


class HashCountQuery(Protocol):
    """Defines which hashes to count and how to process the responses."""

    @property
    def facts(self) -> Mapping[str, type]:
        """The dtypes of ``name`` and the optional aggregates ``weight`` (sum) and ``least`` (minimum)."""

    def sight(self, block: SegmentBlock) -> HashOccurrences:
        """Extract the hash occurrences from a block."""

    def judge(self, totals: HashStats) -> np.ndarray:
        """Compute a 64-bit result for each shared hash from its corpus-wide ``facts`` and ``n_docs``."""

    def conclude(
        self, block: SegmentBlock, positions: np.ndarray, results: np.ndarray
    ) -> pa.Table:
        """Build a block's output from the positions of its shared hashes and their results."""


def run_hash_count(
    segments: DataFrame, n_occurrences: float, query: HashCountQuery, schema: str
) -> DataFrame:
    """Run ``query`` on all blocks. ``n_occurrences`` is an estimate used only to size the blocks."""
    prepare_tasks(segments.sparkSession)
    target_blocks = max(math.ceil(n_occurrences / SIGHTINGS_PER_BLOCK), 2)
    hops = math.ceil(math.log(target_blocks, FAN))
    exchange = _HashExchange(query, math.ceil(target_blocks ** (1 / hops)), hops)
    partitioned = segments.withColumn(
        "block", pmod(F.hash(*SEGMENT_KEY), lit(exchange.n_groups))
    ).repartition("block")
    # Each block is held in memory, so deduplicate to keep repeated rows from inflating it.
    blocks = partitioned.dropDuplicates(["block", *SEGMENT_KEY])

    def run_hop(stats: DataFrame, hop: int) -> DataFrame:
        received = stats.repartition("receiver").groupBy("receiver")
        if hop == hops:
            return received.applyInArrow(
                lambda messages: exchange.decide(messages), _RESPONSE_SCHEMA
            )
        forwarded = received.applyInArrow(
            lambda messages: exchange.forward(messages, hop), exchange.tally_schema
        )
        cogrouped = received.cogroup(run_hop(forwarded, hop + 1).groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda messages, responses: exchange.relay(messages, responses, hop),
            _RESPONSE_SCHEMA,
        )

    stats = blocks.groupBy("block").applyInArrow(
        lambda rows: exchange.report(rows), exchange.tally_schema
    )
    with_responses = blocks.groupBy("block").cogroup(
        run_hop(stats, 1).groupBy("sender")
    )
    return with_responses.applyInArrow(
        lambda rows, responses: exchange.conclude(rows, responses), schema
    )


@dataclass(frozen=True)
class _HashExchange:
    """Executor-side steps of a hash count. Group ids have ``hops`` digits; each hop routes on one digit of ``home``."""

    inquiry: HashCountQuery
    base: int
    hops: int

    @property
    def n_groups(self) -> int:
        return self.base**self.hops

    @property
    def fields(self) -> dict[str, type]:
        return {"home": np.uint32, "n_docs": np.uint32, **self.inquiry.facts}

    @property
    def tally_schema(self) -> str:
        return "sender int, receiver int, " + ", ".join(
            f"{name} binary" for name in self.fields
        )

    def report(self, segments: pa.Table) -> pa.Table:
        stats, _ = self._tally(self.inquiry.sight(SegmentBlock.of(segments)))
        return self._send(stats, segments["block"][0].as_py(), 0)

    def forward(self, messages: pa.Table, hop: int) -> pa.Table:
        stats, _ = _merge_entries(self._open(messages))
        return self._send(stats, messages["receiver"][0].as_py(), hop)

    def decide(self, messages: pa.Table) -> pa.Table:
        totals, inverse = _merge_entries(self._open(messages))
        is_shared = totals["n_docs"] > 1
        results = np.zeros(len(is_shared), np.int64)
        results[is_shared] = self.inquiry.judge(
            {name: values[is_shared] for name, values in totals.items()}
        )
        return _build_responses(messages, inverse, is_shared, results)

    def relay(self, messages: pa.Table, responses: pa.Table, hop: int) -> pa.Table:
        stats, inverse = _merge_entries(self._open(messages))
        return _build_responses(
            messages, inverse, *self._read_replies(stats, responses, hop)
        )

    def conclude(self, segments: pa.Table, responses: pa.Table) -> pa.Table:
        block = SegmentBlock.of(segments)
        occurrences = self.inquiry.sight(block)
        stats, inverse = self._tally(occurrences)
        is_shared, results = self._read_replies(stats, responses, 0)
        shared_idx = np.flatnonzero(is_shared[inverse])
        return self.inquiry.conclude(
            block, occurrences.places[shared_idx], results[inverse[shared_idx]]
        )

    def _tally(self, occurrences: HashOccurrences) -> tuple[HashStats, np.ndarray]:
        entries = {
            "home": (occurrences.home >> 32) * self.n_groups >> 32,
            **occurrences.facts,
        }
        return _merge_entries(
            {
                name: values.astype(self.fields[name])
                for name, values in entries.items()
            },
            occurrences.doc_ids,
        )

    def _unit(self, hop: int) -> int:
        return self.base ** (self.hops - 1 - hop)

    def _sort_out(self, stats: HashStats, hop: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition entries by this hop's routing digit, returning the send order and partition offsets."""
        digits = (stats["home"] // self._unit(hop) % self.base).astype(np.uint16)
        return np.argsort(digits, kind="stable"), lengths_to_offsets(
            np.bincount(digits, minlength=self.base)
        )

    def _send(self, stats: HashStats, sender: int, hop: int) -> pa.Table:
        order, offsets = self._sort_out(stats, hop)
        receivers = sender + (
            np.arange(self.base) - sender // self._unit(hop) % self.base
        ) * self._unit(hop)
        payload = {name: stats[name][order] for name in self.fields}
        return _pack_messages(
            np.full(self.base, sender, np.int32),
            receivers.astype(np.int32),
            payload,
            offsets,
        )

    def _open(self, messages: pa.Table) -> HashStats:
        return {
            name: Texts.of(messages[name]).data.view(dtype)
            for name, dtype in self.fields.items()
        }

    def _read_replies(
        self, stats: HashStats, responses: pa.Table, hop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode responses into a shared-hash mask and results, both aligned with the ``stats`` that were sent."""
        order, offsets = self._sort_out(stats, hop)
        entries = Texts.of(responses["entry"])
        partition_starts = offsets[
            responses["receiver"].to_numpy() // self._unit(hop) % self.base
        ]
        shared_idx = order[
            np.repeat(partition_starts, np.diff(entries.bounds) // 4)
            + entries.data.view(np.uint32)
        ]
        is_shared = np.zeros(len(order), bool)
        results = np.zeros(len(order), np.int64)
        is_shared[shared_idx], results[shared_idx] = True, Texts.of(
            responses["answer"]
        ).data.view(np.int64)
        return is_shared, results


def _merge_entries(
    entries: HashStats, doc_ids: np.ndarray | None = None
) -> tuple[HashStats, np.ndarray]:
    """Aggregate by hash and also return inverse indices. Pass ``doc_ids`` with raw occurrences to count documents."""
    keys = (entries["name"] + (entries["home"].astype(np.uint64) << 32)) * GOLDEN
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys[order])
    run_starts, lengths = runs(is_run_start)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.repeat(np.arange(len(run_starts)), lengths)
    merged = {name: values[order[run_starts]] for name, values in entries.items()}
    if "least" in entries:
        duplicate_idx = order[~is_run_start]
        np.minimum.at(
            merged["least"], inverse[duplicate_idx], entries["least"][duplicate_idx]
        )
    terms = {
        name: entries[name][order] for name in ("n_docs", "weight") if name in entries
    }
    if doc_ids is not None:
        terms["n_docs"] = is_run_start | run_start_mask(doc_ids[order])
    for name, values in terms.items():
        sums = np.diff(
            np.cumsum(values, dtype=np.int64)[run_starts + lengths - 1], prepend=0
        )
        merged[name] = np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32)
    return merged, inverse


def _build_responses(
    messages: pa.Table, inverse: np.ndarray, is_shared: np.ndarray, results: np.ndarray
) -> pa.Table:
    """Build a response for each sender with the indices and results of its shared entries."""
    sent_offsets = Texts.of(messages["home"]).bounds // 4
    shared_idx = np.flatnonzero(is_shared[inverse])
    offsets = np.searchsorted(shared_idx, sent_offsets)
    entries = (shared_idx - np.repeat(sent_offsets[:-1], np.diff(offsets))).astype(
        np.uint32
    )
    return _pack_messages(
        messages["sender"],
        messages["receiver"],
        {"entry": entries, "answer": results[inverse[shared_idx]]},
        offsets,
    )


def _pack_messages(
    senders: np.ndarray, receivers: np.ndarray, payload: HashStats, offsets: np.ndarray
) -> pa.Table:
    """Serialize the payload into one row per sender-receiver pair, dropping empty messages."""
    columns = {
        name: Texts(arr.view(np.uint8), offsets * arr.itemsize).to_arrow()
        for name, arr in payload.items()
    }
    return pa.table({"sender": senders, "receiver": receivers, **columns}).filter(
        np.diff(offsets) > 0
    )
