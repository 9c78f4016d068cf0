"""Output tables on plain Parquet, with overwrite, append-only and upsert semantics.

Data is staged in an underscore-prefixed folder, which readers ignore, and committed once the write completes.
Readers therefore never see stale or partial data, and no files need to be deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hemifit.session import run_concurrently, create_small_dataframe
from hemifit.sources import filesystem
from hemifit.sources.workspace import materialize

VERSION = "version"
# Session config key for the number of buckets in new keyed tables.
BUCKETS_OPTION = "spark.hemifit.tableBuckets"
DEFAULT_BUCKETS = 8


def _new_staging_path(path: str) -> str:
    return f"{path}/_drafts/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class OverwriteTable:
    """A table that each write fully overwrites. Data is in ``path/current``; old versions move to ``_replaced``."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    @property
    def current(self) -> str:
        """Path to the current version's data files."""
        return f"{self.path}/current"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return filesystem.exists(self.spark, self._complete_folder())

    def read(self) -> DataFrame:
        """Read the table. The returned DataFrame is valid only until the next overwrite."""
        if not self.exists():
            raise filesystem.MissingFileError(f"Nothing has been saved in {self.path}")
        return self.spark.read.load(
            filesystem.escape_glob(self._complete_folder()), "parquet", self.schema
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``."""
        with self.replacement() as staging_path:
            rows.write.parquet(staging_path, partitionBy=list(partition_by) or None)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path, and commit it as the current version if the block exits without an error."""
        staging_path = _new_staging_path(self.path)
        yield staging_path
        filesystem.make_folder(self.spark, staging_path)
        self._switch_to_next()
        filesystem.move(self.spark, staging_path, f"{self.path}/_next")
        self._switch_to_next()

    def _switch_to_next(self) -> None:
        if filesystem.exists(self.spark, f"{self.path}/_next"):
            if filesystem.exists(self.spark, self.current):
                filesystem.move(
                    self.spark,
                    self.current,
                    f"{self.path}/_replaced/{uuid.uuid4().hex}",
                )
            filesystem.move(self.spark, f"{self.path}/_next", self.current)

    def _complete_folder(self) -> str:
        """Return the current folder, falling back to ``_next`` if a writer was interrupted mid-swap."""
        return (
            self.current
            if filesystem.exists(self.spark, self.current)
            else f"{self.path}/_next"
        )


@dataclass(frozen=True)
class Log:
    """An append-only table. Each write adds a ``version`` partition, and versions sort chronologically."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_versions().drop(VERSION)

    def read_versions(self) -> DataFrame:
        """Read all committed rows, including the ``version`` column."""
        return self._scan(self.path, f"{self.schema}, {VERSION} string")

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``rows`` and read them back. Idempotent per ``batch_id``, so a replayed micro-batch adds nothing."""
        if batch_id is None:
            version = f"{len(filesystem.list_names(self.spark, self.path)):010d}-{uuid.uuid4().hex[:8]}"
        else:
            version = f"{batch_id:010d}-batch"
        version_path = f"{self.path}/{VERSION}={version}"
        staging_path = _new_staging_path(self.path)
        if not filesystem.exists(self.spark, version_path):
            rows.write.parquet(
                staging_path, partitionBy=list(self.partition_by) or None
            )
            filesystem.move(self.spark, staging_path, version_path)
        return self._scan(version_path, self.schema)

    def _scan(self, folder: str, schema: str) -> DataFrame:
        return _scan(
            self.spark,
            [folder] if filesystem.exists(self.spark, folder) else [],
            schema,
        )


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with primary key ``keys``, hash-bucketed on the first key column.

    An upsert reads and rewrites only the affected buckets, each sorted by ``sort_by``. It then commits atomically
    with a small numbered index file that maps each bucket to its folder. The table is readable only via this class.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    sort_by: Sequence[str] = ()

    def bucket(self) -> Column:
        """Return an expression for a row's bucket id."""
        return pmod(
            xxhash64(col(self.keys[0]).cast("string")), lit(len(self._newest()[1]))
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot. If ``near`` is given, prune to the buckets that its rows hash to."""
        folders = self._newest()[1]
        return self._scan(
            folders
            if near is None
            else [folders[bucket] for bucket in self._buckets_of(near)]
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._rewrite(rows, range(len(self._newest()[1])))

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace rows by key. Columns missing from ``rows`` are set to null."""
        folders = self._newest()[1]
        if not any(folders):
            # An empty table needs no merge, so the input is read only once and need not be materialized.
            self.replace(self._scan([]).unionByName(rows, allowMissingColumns=True))
            return
        rows = materialize(rows)
        if affected := self._buckets_of(rows):
            unchanged = self._scan(folders[bucket] for bucket in affected).join(
                rows, list(self.keys), "left_anti"
            )
            self._rewrite(
                unchanged.unionByName(rows, allowMissingColumns=True), affected
            )

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return [bucket for (bucket,) in rows.select(self.bucket()).distinct().collect()]

    def _scan(self, folders: Iterable[str | None]) -> DataFrame:
        return _scan(
            self.spark,
            [f"{self.path}/{folder}" for folder in folders if folder],
            self.schema,
        )

    def _index_file(self, version: int) -> str:
        return f"{self.path}/_index/{version}.json"

    def _newest(self) -> tuple[int, list[str | None]]:
        """Return the commit count and each bucket's folder (None if empty), without listing the index files."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._index_file(version))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        n_commits = bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_missing
        )
        if not n_commits:
            return 0, [None] * int(
                self.spark.conf.get(BUCKETS_OPTION, str(DEFAULT_BUCKETS))
            )
        return n_commits, json.loads(
            filesystem.read_bytes(self.spark, self._index_file(n_commits - 1))
        )

    def _rewrite(self, rows: DataFrame, buckets: Iterable[int]) -> None:
        (n_commits, folders), data_folder = (
            self._newest(),
            f"_buckets/{uuid.uuid4().hex}",
        )
        bucketed_df = rows.withColumn("bucket", self.bucket()).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("bucket", *self.sort_by)
        sorted_df.write.parquet(f"{self.path}/{data_folder}", partitionBy="bucket")
        written_names = set(
            filesystem.list_names(self.spark, f"{self.path}/{data_folder}")
        )
        for bucket in buckets:
            folders[bucket] = (
                f"{data_folder}/bucket={bucket}"
                if f"bucket={bucket}" in written_names
                else None
            )
        staging_path = _new_staging_path(self.path)
        filesystem.write_bytes(self.spark, staging_path, json.dumps(folders).encode())
        filesystem.move(self.spark, staging_path, self._index_file(n_commits))


def _scan(
    spark: SparkSession, folders: Sequence[str], schema: StructType | str
) -> DataFrame:
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(filesystem.escape_glob, folders))


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame backed by the saved files."""
    table = OverwriteTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, partition_by)
    return table.read().select(*rows.columns)


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite several tables under ``folder`` concurrently and return the saved DataFrames by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(save_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))


def save_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Files are written with headers to ``path/current``."""
    with OverwriteTable(rows.sparkSession, path).replacement() as staging_path:
        rows.write.csv(
            staging_path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
