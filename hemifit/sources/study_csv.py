"""Study results as CSV files: ``tuning_results/<feature_set>/<study_name>/study_results.csv``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    to_csv,
    transform,
    when,
)

from hemifit.functions.numeric import parse_double, parse_integer
from hemifit.session import ship_package, unless_configured
from hemifit.sources import filesystem
from hemifit.sources.archive import as_folder_name, is_safe_relative_path, write_files
from hemifit.sources.tables import OverwriteTable
from hemifit.sources.workspace import scratch_folder

RESULTS_FOLDER = "tuning_results"
# CSV header of the interchange format, followed by the internal column name and type of each field.
HEADER = ",st,trial_number,Nparams,nhu,nhl,lr,bs,wd,do,nMAE,R2,val_loss,duration"
FIELDS = {
    "line_index": "bigint",
    "st": "string",
    "trial_number": "bigint",
    "n_params": "bigint",
    "nhu": "int",
    "nhl": "int",
    "lr": "double",
    "bs": "int",
    "wd": "double",
    "dropout": "double",
    "nmae": "double",
    "r2": "double",
    "val_loss": "double",
    "duration": "double",
}
STUDY_COLUMNS = ("feature_set", "normalization", "iteration")

RESULTS_FILE_PATTERN = (
    rf"\A{RESULTS_FOLDER}/([^/]+)/\1Model_([^/]+)_([0-9]+)/study_results\.csv\z"
)
LISTING_PARALLELISM_OPTION = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_results(results: DataFrame, path: str) -> None:
    """Export results to ``path/current`` by ``feature_set`` and ``study_name``, overwriting any previous export.

    Writes one file per study, with rows sorted by trial and indexed from 0. Spark sorts the rows and a task
    streams them to the file, so only one batch is held in memory regardless of study size.
    """
    spark = results.sparkSession
    study_folders = map(as_folder_name, ["feature_set", "study_name"])
    ship_package(spark)
    csv_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "",
    }
    lines = results.select(
        format_string(
            f"{RESULTS_FOLDER}/%s/%s/study_results.csv", *study_folders
        ).alias("file"),
        "trial_number",
        to_csv(struct(*list(FIELDS)[1:]), csv_options).alias("line"),
    )
    sorted_lines = lines.repartition("file").sortWithinPartitions(
        "file", "trial_number"
    )
    with OverwriteTable(spark, path).replacement() as staging_path:
        root = filesystem.qualify_path(spark, staging_path)
        written_files = sorted_lines.mapInArrow(
            lambda batches: _write_csv_files(batches, root), "file string"
        )
        written_files.write.format("noop").mode("append").save()


def _write_csv_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for file, file_rows in groupby(rows, itemgetter("file")):
        lines = chain(
            [f"{HEADER}\n"],
            (f"{index},{row['line']}\n" for index, row in enumerate(file_rows)),
        )
        filesystem.publish(f"{root}/{file}", map(str.encode, lines))
        yield pa.record_batch({"file": [file]})


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read and parse the result files under ``root``, skipping headers and blank lines.

    Returns ``path``, the study columns, the raw ``line``, its ``line_order`` within the file, the typed
    :data:`FIELDS`, and ``defect`` (the parse error, or null). Large files are read in splits.
    """
    folder = f"{root}/{RESULTS_FOLDER}"
    filesystem.require_folder(spark, folder)
    options = {
        "lineSep": "\n",
        "pathGlobFilter": "study_results.csv",
        "recursiveFileLookup": True,
    }
    # Cap listing parallelism: Spark would launch one task per study folder, which costs far more than the listing.
    with unless_configured(
        spark, LISTING_PARALLELISM_OPTION, spark.sparkContext.defaultParallelism
    ):
        raw_lines = spark.read.text(filesystem.escape_glob(folder), **options)
    lines = raw_lines.select(
        filesystem.relative_path(spark, col("_metadata.file_path"), root).alias("path"),
        regexp_replace("value", r"\r\z", "").alias("line"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("line_order"),
    )
    study_keys = [
        regexp_extract("path", RESULTS_FILE_PATTERN, group) for group in (1, 2, 3)
    ]
    parse_error = when(size("fields") != len(FIELDS), "wrong_field_count").when(
        isnull("trial_number"), "no_whole_trial_number"
    )
    return (
        lines.withColumns(
            dict(
                zip(
                    STUDY_COLUMNS,
                    [*study_keys[:2], study_keys[2].try_cast("int")],
                    strict=True,
                )
            )
        )
        .filter(col("iteration").isNotNull() & ~col("line").isin("", HEADER))
        .withColumn("fields", split("line", ","))
        .withColumn("numbers", transform("fields", lambda text: parse_double(text)))
        .withColumns(
            {
                name: _parse_field(index, dtype)
                for index, (name, dtype) in enumerate(FIELDS.items())
            }
        )
        .withColumn("defect", parse_error)
        .drop("fields", "numbers")
    )


def read_archive(archive: DataFrame) -> DataFrame:
    """Lay out the ``study_results.csv`` files of a table of paths and contents, and :func:`read_lines`."""
    spark = archive.sparkSession
    root = scratch_folder(spark)
    filesystem.make_folder(spark, f"{root}/{RESULTS_FOLDER}")
    write_files(
        archive.filter(
            col("path").rlike(RESULTS_FILE_PATTERN) & is_safe_relative_path("path")
        ),
        root,
    )
    return read_lines(spark, root)


def _parse_field(index: int, dtype: str) -> Column:
    text = get("fields", index)
    if dtype == "string":
        return when(text != "", text)
    return get("numbers", index) if dtype == "double" else parse_integer(text, dtype)


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully as trial results."""
    return lines.filter(isnull("defect")).drop("defect")


def filter_malformed(lines: DataFrame) -> DataFrame:
    """Return the malformed lines as ``path``, ``line`` and ``reason``."""
    return lines.filter(isnotnull("defect")).select(
        "path", "line", col("defect").alias("reason")
    )
