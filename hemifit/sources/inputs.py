"""Input table schemas and their batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemifit.sources import filesystem

SPLITS = ("train", "val")
METRICS = ("loss", "acc", "smape", "nmae", "mse", "r2")
METRIC_COLUMNS = tuple(f"{split}_{metric}" for metric in METRICS for split in SPLITS)
# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1000

_SCALER_TYPE = "struct<center: double, spread: double, lam: double>"
_TRIAL_SCHEMA = (
    "trial_id bigint, study_id bigint, trial_number bigint, state string, value double, "
    "start_ts timestamp, end_ts timestamp, "
    "params struct<lr: double, bs: int, wd: double, nhl: int, nhu: int, width: string, dropout: double>"
)

SCHEMAS = {
    "samples": "row_id bigint, folder string, zen double, azi double, ufac double, f_1 double",
    "feature_rows": "row_id bigint, feature_set string, features array<double>",
    "target_rows": "row_id bigint, f_1 double",
    "array_files": "path string, modified_at timestamp, content binary",
    "scored_rows": (
        "run_id bigint, row_no bigint, scored_at timestamp, zen double, azi double, ufac double, "
        "f_1 double, y_pred_original string, true_value float, predicted_value float"
    ),
    "studies": (
        "study_id bigint, study_name string, feature_set string, normalization string, "
        "iteration int, n_inputs int"
    ),
    "trials": _TRIAL_SCHEMA,
    "trial_updates": f"update_id bigint, updated_at timestamp, {_TRIAL_SCHEMA}",
    "epoch_reports": (
        "trial_id bigint, epoch int, reported_at timestamp, "
        + ", ".join(f"{name} double" for name in METRIC_COLUMNS)
    ),
    "result_files": "path string, modified_at timestamp, content string",
    "models": (
        "model_id bigint, model_name string, stage string, trial_id bigint, feature_set string, "
        "normalization string, width string, nhl int, nhu int, dropout double, n_inputs int, "
        f"x_scalers array<{_SCALER_TYPE}>, y_scaler {_SCALER_TYPE}"
    ),
    "model_weights": "model_id bigint, layer int, kind string, chunk int, cells array<float>",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory), failing fast if it does not exist."""
    path = f"{data_dir}/{table_name}.parquet"
    filesystem.require_files(spark, path)
    return spark.read.schema(SCHEMAS[table_name]).parquet(filesystem.escape_glob(path))


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables. Reads are lazy, so all paths are checked before any rows are scanned."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up new files added to its directory."""
    filesystem.require_files(spark, f"{data_dir}/{table_name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    return reader.parquet(
        f"{filesystem.escape_glob(data_dir)}/{{{table_name}}}.parquet"
    )
