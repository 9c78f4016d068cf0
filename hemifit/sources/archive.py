"""Extract files from a table of paths and contents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    replace,
    split,
    when,
)

from hemifit.session import ship_package
from hemifit.sources import filesystem


def is_safe_relative_path(path_col: str) -> Column:
    """Check that a relative path has no empty, ``.`` or ``..`` segments, to prevent path traversal."""
    return ~arrays_overlap(split(path_col, "/"), lit(["", ".", ".."]))


def as_folder_name(text: str) -> Column:
    """Escape a string column for use as a single path segment, leaving valid segments unchanged."""
    return regexp_replace(replace(text, lit("/"), lit("%2F")), r"\A\.{0,2}\z", "%$0")


def write_files(files: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to its relative ``path`` under ``output_dir``, from the executors.

    Fails on any path that could escape the directory. Writes are idempotent, so task retries are safe.
    """
    spark = files.sparkSession
    ship_package(spark)
    output_uri = filesystem.qualify_path(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                filesystem.publish(f"{output_uri}/{path}", [content.as_buffer()])
            yield batch.select(["path"])

    path_error = raise_error(concat("path", lit(" is not a plain relative path")))
    validated_path = (
        when(is_safe_relative_path("path"), col("path"))
        .otherwise(path_error)
        .alias("path")
    )
    contents = files.select(validated_path, col("content").cast("binary"))
    contents.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
