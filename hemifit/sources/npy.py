"""Parallel reader for numeric NPY arrays.

The header determines every row's byte offset, so a file of any size can be split into row ranges that tasks read
independently. Data is never unpickled: object arrays are rejected based on the header alone.
"""

from __future__ import annotations

import ast
import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from hemifit.functions.naming import TARGET, feature_names
from hemifit.functions.numeric import indices
from hemifit.operators.reshape import array_to_columns
from hemifit.session import ship_package, create_small_dataframe
from hemifit.sources import filesystem

MAGIC = b"\x93NUMPY"
# Size in bytes of the header length field, by format version.
LENGTH_BYTES = {b"\x01\x00": 2, b"\x02\x00": 4, b"\x03\x00": 4}
MAX_HEADER_BYTES = 2**20
SUPPORTED_TYPE = re.compile(r"[<>=|]?[fi][48]")
OK = "ok"
# Base name of the shared target file. Matrix files are named after their feature set.
TARGET_NAME = "y"
SUFFIX = ".npy"

CELLS_PER_RANGE = 2**20
CELLS_PER_TASK = 2**24
# Opening a file costs about as much as decoding this many cells.
CELLS_PER_OPEN = 2**14

HEADER_TYPE = pa.struct(
    {
        "status": pa.string(),
        "dtype": pa.string(),
        "column_major": pa.bool_(),
        "n_rows": pa.int64(),
        "n_cols": pa.int32(),
        "data_start": pa.int64(),
    }
)
# Location and parsed header of an NPY file.
FILE_TYPE = pa.struct({"location": pa.string(), "header": HEADER_TYPE})


class Header(NamedTuple):
    """Parsed NPY header metadata. The optional fields are set only when ``status`` is 'ok'."""

    status: str
    dtype: str | None = None
    column_major: bool | None = None
    n_rows: int | None = None
    n_cols: int | None = None
    data_start: int | None = None


def read_header(stream: BinaryIO, n_bytes: int) -> Header:
    """Parse and validate the header of a file of size ``n_bytes``. A 1-D array is treated as a single column."""
    fields = _parse_header_fields(stream)
    if fields is None:
        return Header("not_npy")
    dtype, column_major, shape = fields
    if not (isinstance(dtype, str) and SUPPORTED_TYPE.fullmatch(dtype)):
        return Header("unsupported_type")
    if len(shape) not in (1, 2):
        return Header("unsupported_shape")
    if n_bytes - stream.tell() < math.prod(shape) * np.dtype(dtype).itemsize:
        return Header("truncated")
    n_rows, n_cols = (*shape, 1)[:2]
    if n_rows >= 2**63 or n_cols >= 2**31:
        return Header("unsupported_shape")
    return Header(OK, dtype, column_major, n_rows, n_cols, stream.tell())


def _parse_header_fields(
    stream: BinaryIO,
) -> tuple[object, bool, tuple[int, ...]] | None:
    """Return the dtype, column-major flag and shape, or None if the header is incomplete or invalid."""
    magic = stream.read(len(MAGIC))
    version = stream.read(2)
    if magic != MAGIC or version not in LENGTH_BYTES:
        return None
    length = int.from_bytes(stream.read(LENGTH_BYTES[version]), "little")
    raw_header = stream.read(min(length, MAX_HEADER_BYTES - stream.tell()))
    try:
        fields = (
            ast.literal_eval(raw_header.decode("latin-1"))
            if len(raw_header) == length
            else None
        )
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        return None
    match fields:
        case {
            "descr": dtype,
            "fortran_order": bool(column_major),
            "shape": tuple(shape),
        } if (
            len(fields) == 3
        ):
            if all(type(dim) is int and dim >= 0 for dim in shape):
                return dtype, column_major, shape
    return None


def with_header(files: DataFrame) -> DataFrame:
    """Add ``n_bytes`` and the parsed ``header`` struct to a DataFrame with a binary ``content`` column."""
    ship_package(files.sparkSession)

    def parse_headers(prefixes: pa.Array, sizes: pa.Array) -> pa.Array:
        headers = map(
            read_header, map(io.BytesIO, prefixes.to_pylist()), sizes.to_pylist()
        )
        return pa.array([header._asdict() for header in headers], HEADER_TYPE)

    parse_udf = arrow_udf(parse_headers, from_arrow_type(HEADER_TYPE))
    files_with_size = files.withColumn(
        "n_bytes", octet_length("content").cast("bigint")
    )
    return files_with_size.withColumn(
        "header", parse_udf(substring("content", 1, MAX_HEADER_BYTES), "n_bytes")
    )


def inspect_file(location: str) -> dict:
    """Read the header of the file at a fully qualified path and return a :data:`FILE_TYPE` record."""
    fs, path = filesystem.get_arrow_fs_and_path(location)
    with fs.open_input_file(path) as stream:
        return {
            "location": location,
            "header": read_header(stream, stream.size())._asdict(),
        }


def _read_rows(file: dict, start: int, stop: int) -> np.ndarray:
    """Read rows ``[start, stop)`` as doubles, clipping the range to the file's row count."""
    header = Header(**file["header"])
    count = max(min(stop, header.n_rows) - start, 0)
    itemsize = np.dtype(header.dtype).itemsize
    if count * header.n_cols == 0:
        return np.empty((count, header.n_cols))
    if header.column_major and count < header.n_rows:
        spans = [
            (column * header.n_rows + start, count) for column in range(header.n_cols)
        ]
    else:
        spans = [(start * header.n_cols, count * header.n_cols)]
    fs, path = filesystem.get_arrow_fs_and_path(file["location"])
    with fs.open_input_file(path) as stream:
        data = b"".join(
            stream.read_at(n_cells * itemsize, header.data_start + offset * itemsize)
            for offset, n_cells in spans
        )
    values = np.frombuffer(data, header.dtype).astype(np.float64)
    return values.reshape(
        (count, header.n_cols), order="F" if header.column_major else "C"
    )


def _decode_range(split: dict) -> dict[str, pa.Array]:
    start, stop = split["start"], split["stop"]
    matrix = _read_rows(split["matrix"], start, stop)
    row_offsets = np.arange(stop - start + 1, dtype=np.int32)
    features = pa.ListArray.from_arrays(
        pa.array(np.minimum(row_offsets, len(matrix)) * matrix.shape[1]),
        pa.array(matrix.ravel(), from_pandas=True),
        mask=pa.array(row_offsets[:-1] >= len(matrix)),
    )
    target = np.full(stop - start, np.nan)
    if split["target"]:
        target_rows = _read_rows(split["target"], start, stop)
        target[: len(target_rows)] = target_rows[:, 0]
    row_numbers = pa.array(np.arange(start, stop))
    return {
        "row_no": row_numbers,
        "features": features,
        TARGET: pa.array(target, from_pandas=True),
    }


def decode_pairs(pairs: DataFrame) -> DataFrame:
    """Decode each ``matrix`` file and its nullable ``target`` file into rows.

    Returns the remaining columns of ``pairs`` plus ``row_no``, ``features`` and the target, for every row index
    in either file. NaNs and values past the end of a file become null. Each task reads the same row range from
    both files, so features and targets are aligned without a shuffle.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    passthrough = pairs.drop("matrix", "target").schema
    n_rows = greatest("matrix.header.n_rows", "target.header.n_rows")
    cells_per_row = col("matrix.header.n_cols").cast("bigint") + 1
    rows_per_split = ceil(CELLS_PER_RANGE / cells_per_row)
    splits = (
        pairs.withColumn("start", explode(indices(ceil(n_rows / rows_per_split))))
        .withColumn("start", col("start") * rows_per_split)
        .withColumn("stop", least(col("start") + rows_per_split, n_rows))
    )
    estimated_cost = (
        pairs.agg(F.sum(n_rows * cells_per_row + CELLS_PER_OPEN)).first()[0] or 0
    )
    n_tasks = max(
        math.ceil(estimated_cost / CELLS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, split in enumerate(batch.to_pylist()):
                repeated = {
                    name: pa.repeat(batch[name][i], split["stop"] - split["start"])
                    for name in passthrough.names
                }
                yield pa.RecordBatch.from_pydict({**repeated, **_decode_range(split)})

    decoded_schema = StructType.fromDDL(
        f"row_no bigint, features array<double>, {TARGET} double"
    )
    return splits.repartition(n_tasks, "matrix.location", "start").mapInArrow(
        decode, StructType([*passthrough, *decoded_schema])
    )


def _read_pair(
    spark: SparkSession, matrix_path: str, target_path: str | None
) -> tuple[DataFrame, int]:
    paths = (
        {"matrix": matrix_path, "target": target_path}
        if target_path
        else {"matrix": matrix_path}
    )
    filesystem.require_files(spark, *paths.values())
    files = {
        role: inspect_file(filesystem.qualify_path(spark, path))
        for role, path in paths.items()
    }
    for role, file in files.items():
        if file["header"]["status"] != OK:
            raise ValueError(f"Cannot read {paths[role]}: {file['header']['status']}")
    if target_path and files["target"]["header"]["n_cols"] != 1:
        raise ValueError(f"The target {target_path} must have exactly one column")
    pair = create_small_dataframe(
        spark,
        [files],
        from_arrow_type(pa.struct({"matrix": FILE_TYPE, "target": FILE_TYPE})),
    )
    return (
        decode_pairs(pair).withColumnRenamed("row_no", "row_id"),
        files["matrix"]["header"]["n_cols"],
    )


def read_arrays(
    spark: SparkSession, matrix_path: str, target_path: str | None = None
) -> DataFrame:
    """Read a matrix file as ``row_id`` and named feature columns, plus the target if ``target_path`` is given."""
    df, width = _read_pair(spark, matrix_path, target_path)
    wide_df = df.select(
        "row_id",
        *array_to_columns("features", feature_names(matrix_path, width)),
        TARGET,
    )
    return wide_df if target_path else wide_df.drop(TARGET)


def read_feature_set(spark: SparkSession, folder: str, feature_set: str) -> DataFrame:
    """Read ``<feature_set>.npy`` and ``y.npy`` from ``folder`` as labelled rows with a ``features`` array."""
    df, _ = _read_pair(
        spark, f"{folder}/{feature_set}{SUFFIX}", f"{folder}/{TARGET_NAME}{SUFFIX}"
    )
    return df.withColumn("feature_set", lit(feature_set))
