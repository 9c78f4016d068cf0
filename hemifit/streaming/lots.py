"""Streaming ingestion of NPY lot files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, lit
from pyspark.sql.types import StructType

from hemifit.functions.naming import TARGET
from hemifit.functions.numeric import all_finite, is_finite
from hemifit.operators.joins import attach
from hemifit.sources import filesystem, lots, npy
from hemifit.sources.inputs import FILES_PER_BATCH
from hemifit.sources.tables import KeyedTable, Log
from hemifit.sources.workspace import materialize
from hemifit.streaming.runner import LiveTable, start_foreach_batch

PAIR_KEYS = ["lot", "feature_set"]
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
LEDGER_SCHEMA = StructType([*lots.CATALOG_SCHEMA]).add("batch_id", "long")
LABELLED_SCHEMA = (
    "lot string, feature_set string, row_no bigint, features array<double>, f_1 double"
)
SUMMARY_SCHEMA = "lot string, feature_set string, n_feature_rows bigint, n_target_rows bigint, n_usable bigint, mean_f_1 double"


class LotIngestion:
    """Joins each matrix arriving under ``root`` to its target, regardless of arrival order or delay.

    Each micro-batch first records its new files in a ledger table and derives all outputs from it, so
    replaying a micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str) -> None:
        self._spark = spark
        self._root = root
        self._folder = folder
        self._ledger = KeyedTable(
            spark, f"{folder}/ledger", LEDGER_SCHEMA, keys=["lot", "path"]
        )
        self._labelled = Log(spark, f"{folder}/labelled", LABELLED_SCHEMA)
        self._summary = Log(spark, f"{folder}/table", SUMMARY_SCHEMA)
        self._quarantine = Log(
            spark, f"{folder}/quarantine", "path string, reason string"
        )

    def labelled_rows(self) -> DataFrame:
        """Return the valid rows of all matrix-target pairs ingested so far."""
        return self._labelled.read()

    def quarantined(self) -> DataFrame:
        """Return the files that failed validation, with the rejection reason."""
        return self._quarantine.read()

    def follow_archive(
        self, archive: DataFrame, trigger_interval: str | None = None
    ) -> LiveTable:
        """Unpack and ingest a stream of paths and contents.

        The returned live table has one row per matrix-target pair, with its row counts and mean target.
        """

        def unpack_and_ingest(batch_df: DataFrame, batch_id: int) -> None:
            self._ingest(lots.unpack_archive(batch_df, self._root).distinct(), batch_id)

        return LiveTable(
            start_foreach_batch(
                archive, self._folder, trigger_interval, unpack_and_ingest
            ),
            self._summary.read,
        )

    def watch_folder(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> LiveTable:
        """Ingest files that upstream producers deliver to the root. Files must be moved into place atomically."""
        source_path = f"{self._root}/{lots.LOTS_FOLDER}"
        filesystem.require_folder(self._spark, source_path)
        # Raise maxFileAge: by default the file source ignores files over a week older than the newest it has seen.
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": f"*{npy.SUFFIX}",
            "maxFileAge": "36500d",
        }
        options["maxFilesPerTrigger"] = files_per_batch
        files = self._spark.readStream.load(
            source_path, "binaryFile", BINARY_FILE_SCHEMA, **options
        )
        path = filesystem.relative_path(
            self._spark, col("_metadata.file_path"), self._root
        )
        lot_files = lots.filter_lot_files(files.select(path.alias("path")))

        def list_and_ingest(batch_df: DataFrame, batch_id: int) -> None:
            # The file source skips empty files, so use it only to detect which lots need listing.
            self._ingest(
                lots.list_files(batch_df.select("lot").distinct(), self._root), batch_id
            )

        return LiveTable(
            start_foreach_batch(
                lot_files, self._folder, trigger_interval, list_and_ingest
            ),
            self._summary.read,
        )

    def _ingest(self, paths: DataFrame, batch_id: int) -> None:
        paths = materialize(paths)
        lot_files = lots.filter_lot_files(paths.select("path"))
        is_current_batch = col("batch_id") == batch_id
        ledger_entries = self._ledger.read(near=lot_files)
        if ledger_entries.filter(is_current_batch).isEmpty():
            new_files = lots.build_catalog(
                paths.join(ledger_entries, "path", "left_anti"), self._root
            )
            self._ledger.upsert(
                new_files.withColumn("batch_id", lit(batch_id).cast("bigint"))
            )
            ledger_entries = self._ledger.read(near=lot_files)
        batch_entries = ledger_entries.filter(is_current_batch)
        if batch_entries.isEmpty():
            return
        self._quarantine.append(
            batch_entries.select("path", lots.defect().alias("reason")).dropna(),
            batch_id,
        )

        files = materialize(
            attach(ledger_entries, batch_entries.select("lot").distinct(), ["lot"])
        )
        # A pair is new if the later of its two files arrived in this micro-batch.
        files_with_batch_id = files.withColumn(
            "file", col("file").withField("batch_id", col("batch_id"))
        )
        pairs = lots.pair(files_with_batch_id).filter(
            greatest("matrix.batch_id", "target.batch_id") == batch_id
        )
        valid_rows = npy.decode_pairs(pairs).filter(
            all_finite("features") & is_finite(TARGET)
        )
        self._summary.append(
            _summarize_pairs(pairs, self._labelled.append(valid_rows, batch_id)),
            batch_id,
        )


def _summarize_pairs(pairs: DataFrame, valid_rows: DataFrame) -> DataFrame:
    stats = valid_rows.groupBy(*PAIR_KEYS).agg(
        count("*").alias("n_usable"), avg(TARGET).alias("mean_f_1")
    )
    row_counts = pairs.selectExpr(
        *PAIR_KEYS,
        "matrix.header.n_rows AS n_feature_rows",
        "target.header.n_rows AS n_target_rows",
    )
    return row_counts.join(stats, PAIR_KEYS, "left").fillna({"n_usable": 0})
