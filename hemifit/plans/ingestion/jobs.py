"""Jobs that ingest source array files, result files and matrices into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hemifit.operators import datasets
from hemifit.sources import lots, npy, study_csv
from hemifit.sources.inputs import read_input, read_inputs
from hemifit.sources.reports import save_reports
from hemifit.sources.tables import save_tables
from hemifit.sources.workspace import materialize, output_folder


def check_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which lots have the files required by each feature set, without reading any arrays."""
    return lots.check_readiness(read_input(spark, data_dir, "array_files"))


def audit_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every array file's header, and derive its data type, shape and column names."""
    return lots.audit_files(read_input(spark, data_dir, "array_files"))


def ingest_array_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    required_paths: Sequence[str] = (),
) -> DataFrame:
    """Extract the archived lots, and pair each matrix with its target row by row in one labelled table.

    Writes ``labelled``, plus a ``quarantine`` table with the rejection reason for each unreadable or unpaired
    file. Fails before reading any array if one of ``required_paths`` is missing.
    """
    files = lots.catalog_archive(
        read_input(spark, data_dir, "array_files"), required_paths
    )
    tables = {
        "labelled": lambda: npy.decode_pairs(materialize(lots.pair(files))),
        "quarantine": lambda: lots.find_rejected_files(files),
    }
    return save_reports(spark, tables, output_folder(spark, output_dir))["labelled"]


def read_study_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived study results into one typed table, deriving the study from each file path.

    Writes ``study_results``, plus a ``malformed_lines`` table with each line's source path.
    """
    lines = materialize(
        study_csv.read_archive(read_input(spark, data_dir, "result_files"))
    )
    tables = {
        "study_results": study_csv.filter_well_formed(lines).select(
            *study_csv.STUDY_COLUMNS, *study_csv.FIELDS
        ),
        "malformed_lines": study_csv.filter_malformed(lines),
    }
    return save_tables(tables, output_folder(spark, output_dir))["study_results"]


def align_features_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each feature matrix to the target by row position, including unmatched positions from either side."""
    return datasets.align_features_with_target(
        *read_inputs(spark, data_dir, "feature_rows", "target_rows")
    )
