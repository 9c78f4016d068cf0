"""Storage-agnostic file access, using Hadoop on the driver and Arrow on the executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode

_SCHEME_AND_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
# Arrow filesystem types on which a file becomes visible only once it is fully written.
_OBJECT_STORES = ("s3", "gcs", "abfs")


class MissingFolderError(FileNotFoundError):
    """Raised when an input directory does not exist."""


class MissingFileError(FileNotFoundError):
    """Raised when an input is missing but its parent directory exists."""


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, so that it resolves the same way on every node."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directories. Fails if the file already exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parents. Fails if the target already exists."""
    fs, target_path = get_hadoop_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        get_hadoop_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``MissingFolderError`` if the directory does not exist."""
    if not exists(spark, folder):
        raise MissingFolderError(f"There is no folder {folder}")


def require_files(spark: SparkSession, *paths: str) -> None:
    """Fail fast if any path does not exist, distinguishing a missing directory from a missing file."""
    for path in paths:
        if not exists(spark, path):
            folder, name = posixpath.split(path)
            require_folder(spark, folder or ".")
            raise MissingFileError(
                f"There is no {name} in {folder or 'the working folder'}"
            )


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def relative_path(spark: SparkSession, file_uri: Column, root: str) -> Column:
    """Convert a ``_metadata.file_path`` URI to a path relative to ``root``."""
    # Escape plus signs first, as URL decoding would convert them to spaces.
    decoded = url_decode(replace(file_uri, lit("+"), lit("%2B")))
    root_length = len(
        re.sub(_SCHEME_AND_HOST, "", qualify_path(spark, root)).rstrip("/")
    )
    return substr(regexp_replace(decoded, _SCHEME_AND_HOST, ""), lit(root_length + 2))


def get_arrow_fs_and_path(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem for a qualified path, and the path within that filesystem."""
    scheme_and_host = re.match(_SCHEME_AND_HOST, path).group()
    fs, root = _get_arrow_filesystem(scheme_and_host)
    return fs, root.rstrip("/") + path.removeprefix(scheme_and_host)


def publish(path: str, chunks: Iterable[pa.Buffer | bytes]) -> None:
    """Atomically write ``chunks`` to a qualified path from a task, so a failure never leaves a partial file there."""
    fs, final_path = get_arrow_fs_and_path(path)
    parent_dir = posixpath.dirname(final_path)
    staging_path = (
        final_path
        if fs.type_name in _OBJECT_STORES
        else f"{parent_dir}/.{uuid.uuid4().hex}.part"
    )
    fs.create_dir(parent_dir)
    with fs.open_output_stream(
        staging_path, compression=None, buffer_size=2**16
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    if staging_path != final_path:
        fs.move(staging_path, final_path)


@cache
def _get_arrow_filesystem(scheme_and_host: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", scheme_and_host) + "/"
    )
