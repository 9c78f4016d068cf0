"""Distributed summation of vectors produced by many tasks, such as gradients or locally trained weights.

Vectors are split into chunks and summed by tree aggregation, so no task holds more than ``FAN_IN`` chunks.
Chunks are summed in source order, which makes the result independent of task completion order. Small sums
are collected to the driver; large ones stay in the shared folder, where later tasks read them.
With only a few sources, large vectors are staged in that folder instead and summed on read.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from hemifit.sources.filesystem import get_arrow_fs_and_path, publish
from hemifit.sources.workspace import LeasedFolder

VALUES_PER_CHUNK = 2**17
FAN_IN = 64
BATCH_BYTES = 2**22
MAX_FETCHED_BYTES = 2**25
# Up to this many sources, reading staged vectors is faster than shuffling them.
MAX_STAGED_SOURCES = 4

_ARROW_SCHEMA = pa.schema(
    {
        "owner": pa.int32(),
        "name": pa.string(),
        "length": pa.int64(),
        "start": pa.int64(),
        "source": pa.int64(),
        "dtype": pa.string(),
        "values": pa.binary(),
    }
)
CHUNK_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)
# Chunks are large and incompressible, so write them uncompressed with only a few per row group.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class StoredVector:
    """A lightweight reference to a vector sum in the shared folder; load it with ``np.asarray``.

    For a staged sum, ``terms`` holds the file name and dtype of each input vector.
    """

    folder: LeasedFolder
    owner: int
    name: str
    terms: tuple[tuple[str, str], ...] = ()
    divisor: float = 1.0

    def __truediv__(self, divisor: float) -> StoredVector:
        return replace(self, divisor=self.divisor * divisor)

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        if self.terms:
            terms = (
                _read_staged_vector(f"{self.folder.path}/{file}", term_dtype)
                for file, term_dtype in self.terms
            )
            vector = reduce(operator.iadd, terms)
        else:
            chunks = _read_parquet(
                self.folder, [("owner", "=", self.owner), ("name", "=", self.name)]
            )
            vector = _assemble_vectors(chunks)[self.owner][self.name]
        vector /= self.divisor
        return vector.astype(dtype or vector.dtype, copy=False)


Vector = np.ndarray | StoredVector


def to_chunks(
    owner: int,
    source: int,
    vectors: Iterable[tuple[str, np.ndarray]],
    staging_folder: LeasedFolder | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield :data:`CHUNK_SCHEMA` batches for an owner's named vectors from one zero-indexed source.

    If ``staging_folder`` is set, each multi-chunk vector is written there and emits one row with null ``values``.
    """
    batch_rows, batch_bytes = [], 0
    for name, vector in vectors:
        if staging_folder and len(vector) > VALUES_PER_CHUNK:
            publish(
                f"{staging_folder.path}/{owner}-{name}-{source}", [pa.py_buffer(vector)]
            )
            batch_rows.append(
                {
                    "owner": owner,
                    "name": name,
                    "source": source,
                    "dtype": vector.dtype.str,
                }
            )
            continue
        for start in range(0, len(vector), VALUES_PER_CHUNK):
            values = vector[start : start + VALUES_PER_CHUNK].tobytes()
            row = (owner, name, len(vector), start, source, vector.dtype.str, values)
            batch_rows.append(dict(zip(_ARROW_SCHEMA.names, row, strict=True)))
            batch_bytes += len(values)
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch_rows, _ARROW_SCHEMA)
                batch_rows, batch_bytes = [], 0
    if batch_rows:
        yield pa.RecordBatch.from_pylist(batch_rows, _ARROW_SCHEMA)


def sum_chunks(
    pieces: DataFrame, n_sources: int, bytes_per_source: int
) -> dict[int, dict[str, Vector]]:
    """Run the aggregation job and return the summed vectors, keyed by owner and name."""
    while n_sources > FAN_IN or (
        n_sources > 1 and n_sources * bytes_per_source > MAX_FETCHED_BYTES
    ):
        siblings = pieces.withColumn("parent", expr(f"source div {FAN_IN}"))
        pieces = siblings.groupBy("owner", "name", "start", "parent").applyInArrow(
            _merge_partial_sums, CHUNK_SCHEMA
        )
        n_sources = math.ceil(n_sources / FAN_IN)
    if bytes_per_source <= MAX_FETCHED_BYTES:
        return _assemble_vectors(pieces.toArrow())

    folder = LeasedFolder(pieces.sparkSession)
    pieces.write.options(**_WRITE_OPTIONS).parquet(folder.path)
    sums = _assemble_vectors(
        _read_parquet(folder, [("length", "<=", VALUES_PER_CHUNK)])
    )
    for row in _read_parquet(
        folder, [("start", "=", VALUES_PER_CHUNK)], ["owner", "name"]
    ).to_pylist():
        sums[row["owner"]][row["name"]] = StoredVector(folder, **row)
    return sums


def sum_staged_chunks(
    pieces: DataFrame, staging_folder: LeasedFolder
) -> dict[int, dict[str, Vector]]:
    """Sum vectors like :func:`sum_chunks`, for a few sources that used a ``staging_folder``."""
    chunks = pieces.toArrow().sort_by("source")
    terms = defaultdict(tuple)
    for row in chunks.filter(chunks["values"].is_null()).to_pylist():
        terms[row["owner"], row["name"]] += (
            ("{owner}-{name}-{source}".format(**row), row["dtype"]),
        )
    sums = _assemble_vectors(chunks.filter(chunks["values"].is_valid()))
    for (owner, name), files in terms.items():
        sums[owner][name] = StoredVector(staging_folder, owner, name, files)
    return sums


def _read_staged_vector(file: str, dtype: str) -> np.ndarray:
    fs, path = get_arrow_fs_and_path(file)
    with fs.open_input_file(path) as stream:
        buffer = np.empty(stream.size(), np.uint8)
        stream.readinto(buffer)
    return buffer.view(dtype)


def _read_parquet(
    folder: LeasedFolder, filters: list[tuple], columns: list[str] | None = None
) -> pa.Table:
    fs, path = get_arrow_fs_and_path(folder.path)
    return pq.read_table(
        path, filesystem=fs, filters=filters, columns=columns, partitioning=None
    )


def _assemble_vectors(pieces: pa.Table) -> dict[int, dict[str, Vector]]:
    chunks_by_vector = defaultdict(list)
    sums = defaultdict(dict)
    for (owner, name, _), chunk_sum in sorted(_sum_by_chunk_key(pieces).items()):
        chunks_by_vector[owner, name].append(chunk_sum)
    for (owner, name), chunk_sums in chunks_by_vector.items():
        sums[owner][name] = np.concatenate(chunk_sums)
    return sums


@np.errstate(invalid="ignore", over="ignore")
def _sum_by_chunk_key(pieces: pa.Table) -> dict[tuple[int, str, int], np.ndarray]:
    metadata_rows = pieces.drop_columns("values").to_pylist()
    payloads = list(pieces["values"])
    sums = {}
    for metadata, payload in sorted(
        zip(metadata_rows, payloads, strict=True), key=lambda chunk: chunk[0]["source"]
    ):
        chunk_key = (metadata["owner"], metadata["name"], metadata["start"])
        values = np.frombuffer(payload.as_buffer(), metadata["dtype"])
        sums[chunk_key] = sums[chunk_key] + values if chunk_key in sums else values
    return sums


def _merge_partial_sums(siblings: pa.Table) -> pa.Table:
    (total,) = _sum_by_chunk_key(siblings).values()
    metadata = siblings.drop_columns("values").to_pylist()[0]
    return pa.Table.from_pylist(
        [{**metadata, "source": metadata["parent"], "values": total.tobytes()}],
        _ARROW_SCHEMA,
    )
