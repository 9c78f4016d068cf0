"""Helpers for starting streaming queries that incrementally update a table.

Each query stores its offsets and state in ``<folder>/checkpoint``, so restarting it with the same folder resumes
from the checkpoint. Spark may replay the last micro-batch on restart, so every sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hemifit.sources.tables import KeyedTable
from hemifit.sources.workspace import scratch_scope


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a callable that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate, then read the output table."""
        self.query.awaitTermination()
        return self.read()


def create_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    interval: str | None,
    sink: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start an update-mode query that calls ``sink`` with each micro-batch's new or changed rows and batch id."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            sink(batch, batch_id)

    return (
        create_stream_writer(stream, folder, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], folder: str, interval: str | None
) -> LiveTable:
    """Upsert a streaming aggregate into ``<folder>/table``, rewriting only the buckets that change."""
    table = KeyedTable(
        aggregate.sparkSession, f"{folder}/table", aggregate.schema, keys
    )
    query = start_foreach_batch(
        aggregate, folder, interval, lambda batch, _: table.upsert(batch)
    )
    return LiveTable(query, table.read)
