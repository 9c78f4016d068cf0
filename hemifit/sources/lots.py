"""Delivered lots of array files: ``data_training/<lot>/<name>.npy``.

A file is named after its feature set, or ``y`` if it is the target that the lot's matrices share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from hemifit.functions.naming import TARGET, feature_name, layout_feature_names
from hemifit.functions.numeric import indices
from hemifit.operators.datasets import FEATURE_WIDTHS
from hemifit.operators.joins import attach
from hemifit.operators.ordering import with_exclusive_running_sum
from hemifit.session import ship_package, create_small_dataframe, spread
from hemifit.sources import filesystem, npy
from hemifit.sources.archive import is_safe_relative_path, write_files
from hemifit.sources.npy import SUFFIX, TARGET_NAME
from hemifit.sources.workspace import materialize, scratch_folder

LOTS_FOLDER = "data_training"
LOT_PATH_PATTERN = rf"\A{LOTS_FOLDER}/([^/]+)/([^/]+)\.npy\z"
CATALOG_SCHEMA = from_arrow_schema(
    pa.schema(
        {
            "path": pa.string(),
            "lot": pa.string(),
            "name": pa.string(),
            "file": npy.FILE_TYPE,
        }
    )
)


def filter_lot_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``path`` matches the lot layout, and extract ``lot`` and ``name`` from it."""
    parts = {
        "lot": regexp_extract("path", LOT_PATH_PATTERN, 1),
        "name": regexp_extract("path", LOT_PATH_PATTERN, 2),
    }
    return files.where(col("path").rlike(LOT_PATH_PATTERN)).withColumns(parts)


def unpack_archive(archive: DataFrame, root: str) -> DataFrame:
    """Extract the lot files from a DataFrame of paths and contents to ``root``, and return each ``path``."""
    filesystem.make_folder(archive.sparkSession, f"{root}/{LOTS_FOLDER}")
    files = filter_lot_files(archive).where(is_safe_relative_path("path"))
    write_files(files, root)
    return files.select("path")


def check_readiness(
    files: DataFrame, feature_sets: Sequence[str] = tuple(FEATURE_WIDTHS)
) -> DataFrame:
    """Report whether and when both matrix and target arrived, per lot and feature set, without reading contents."""

    def arrival_time(name: str) -> Column:
        return F.max(when(col("name") == name, col("modified_at")))

    matrices = [
        struct(lit(name).alias("feature_set"), arrival_time(name).alias("matrix_at"))
        for name in feature_sets
    ]
    lots = (
        filter_lot_files(files)
        .groupBy("lot")
        .agg(
            arrival_time(TARGET_NAME).alias("target_at"), array(*matrices).alias("sets")
        )
    )
    status = (
        when(isnull("matrix_at"), "no_features")
        .when(isnull("target_at"), "no_target")
        .otherwise("ready")
    )
    return lots.select("lot", "target_at", inline("sets")).select(
        "lot",
        "feature_set",
        status.alias("status"),
        when(status == "ready", greatest("matrix_at", "target_at")).alias("ready_at"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return the status, dtype, shape and column names of each file in a DataFrame of paths and contents."""
    path, width = col("path"), col("n_cols")
    matrix_names = transform(
        indices(width), lambda index: feature_name(path, width, index)
    )
    is_target = substring_index(path, "/", -1) == TARGET_NAME + SUFFIX
    column_names = when(is_target, when(width == 1, lit([TARGET]))).when(
        width >= size(layout_feature_names(path, width)), matrix_names
    )
    headers = (
        npy.with_header(files).select("path", "n_bytes", "header.*").drop("data_start")
    )
    return headers.withColumn("column_names", column_names)


def list_lots(spark: SparkSession, root: str) -> DataFrame:
    """Return the lot names under ``root`` using a single directory listing."""
    fs, path = filesystem.get_arrow_fs_and_path(
        filesystem.qualify_path(spark, f"{root}/{LOTS_FOLDER}")
    )
    lots = (
        {"lot": entry.base_name}
        for entry in fs.get_file_info(FileSelector(path))
        if not entry.is_file
    )
    return create_small_dataframe(spark, lots, "lot string")


def list_files(lots: DataFrame, root: str) -> DataFrame:
    """List the given lots on the executors and return the ``path`` of each file."""
    ship_package(lots.sparkSession)
    root_uri = filesystem.qualify_path(lots.sparkSession, root)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = filesystem.get_arrow_fs_and_path(root_uri)
        for batch in batches:
            paths = [
                f"{LOTS_FOLDER}/{lot}/{entry.base_name}"
                for lot in batch["lot"].to_pylist()
                for entry in fs.get_file_info(
                    FileSelector(f"{root_path}/{LOTS_FOLDER}/{lot}")
                )
                if entry.is_file
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return spread(lots.select("lot"), "lot").mapInArrow(list_partition, "path string")


def build_catalog(files: DataFrame, root: str) -> DataFrame:
    """Build a catalog of lot files and their headers from paths relative to ``root``.

    Work is partitioned by file rather than by lot, so even a single large lot is inspected across the cluster.
    """
    ship_package(files.sparkSession)
    root_uri = filesystem.qualify_path(files.sparkSession, root)

    def inspect_files(paths: pa.Array) -> pa.Array:
        return pa.array(
            [npy.inspect_file(f"{root_uri}/{path}") for path in paths.to_pylist()],
            npy.FILE_TYPE,
        )

    inspect_udf = arrow_udf(inspect_files, from_arrow_type(npy.FILE_TYPE))
    return spread(filter_lot_files(files.select("path")), "path").withColumn(
        "file", inspect_udf("path")
    )


def defect() -> Column:
    """Return a catalog file's validation error, or null if it is valid. Other files in its lot are not considered."""
    status = col("file.header.status")
    has_invalid_target_width = (col("name") == TARGET_NAME) & (
        col("file.header.n_cols") != 1
    )
    return when(status != npy.OK, status).when(
        has_invalid_target_width, "target_not_one_column"
    )


def pair(catalog: DataFrame) -> DataFrame:
    """Join each valid ``matrix`` to its lot's valid ``target``, giving one row per ``lot`` and ``feature_set``."""
    valid_files = catalog.where(defect().isNull())
    is_target = col("name") == TARGET_NAME
    matrices = valid_files.where(~is_target).selectExpr(
        "lot", "name AS feature_set", "file AS matrix"
    )
    return attach(
        matrices,
        valid_files.where(is_target).selectExpr("lot", "file AS target"),
        ["lot"],
    )


def stack_lots(catalog: DataFrame, feature_set: str) -> DataFrame:
    """Concatenate a feature set's labelled rows across all lots in the catalog, assigning a global ``row_id``.

    Lots are ordered by name, and each reserves as many ids as its longest valid file has rows. Ids therefore depend
    only on the headers, and a row position has the same id (and downstream digest) in every feature set.
    """
    lengths = (
        catalog.where(defect().isNull())
        .groupBy("lot")
        .agg(F.max("file.header.n_rows").alias("length"))
    )
    offsets = with_exclusive_running_sum(
        materialize(lengths), [], ["lot"], "length", "first_id"
    ).drop("length")
    pairs = materialize(
        pair(catalog)
        .where(col("feature_set") == feature_set)
        .join(offsets, "lot")
        .drop("lot")
    )
    return npy.decode_pairs(pairs).selectExpr(
        "first_id + row_no AS row_id", "feature_set", "features", TARGET
    )


def find_rejected_files(catalog: DataFrame) -> DataFrame:
    """Return the ``path`` and rejection ``reason`` of each invalid or unpaired file in the catalog."""
    is_target = col("name") == TARGET_NAME
    valid_by_lot = catalog.where(defect().isNull()).groupBy("lot")
    lot_flags = valid_by_lot.agg(
        bool_or(is_target).alias("has_target"), bool_or(~is_target).alias("has_matrix")
    )
    unpaired_reason = when(~col("has_target"), "no_target").when(
        ~col("has_matrix"), "no_features"
    )
    reasons = attach(catalog, lot_flags, ["lot"], "left").select(
        "path", coalesce(defect(), unpaired_reason).alias("reason")
    )
    return reasons.where(col("reason").isNotNull())


def catalog_folder(
    spark: SparkSession, root: str, required: Sequence[str] = ()
) -> DataFrame:
    """Build and materialize the catalog of all lots under ``root``.

    Fails before reading if the lots folder or any ``required`` path (relative to ``root``) is missing.
    """
    _require_paths(spark, root, required)
    return materialize(build_catalog(list_files(list_lots(spark, root), root), root))


def catalog_archive(archive: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Extract a DataFrame of paths and contents to a shared scratch folder, and return its lot file catalog."""
    root = scratch_folder(archive.sparkSession)
    paths = unpack_archive(archive, root)
    _require_paths(archive.sparkSession, root, required)
    return materialize(build_catalog(paths, root))


def _require_paths(spark: SparkSession, root: str, paths: Sequence[str]) -> None:
    filesystem.require_folder(spark, f"{root}/{LOTS_FOLDER}")
    filesystem.require_files(spark, *(f"{root}/{path}" for path in paths))
