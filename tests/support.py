"""Helpers for reading, writing and comparing tables without Spark."""

import io
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemifit.sources.inputs import SCHEMAS

MEASURES = ["zen", "azi", "ufac", "f_1"]


def read_table(folder, name) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def read_records(folder, name) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_records(path, name, records) -> None:
    """Write records to a Parquet file using the schema of the input table ``name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ),
        path,
    )


def write_tables(folder, **tables) -> str:
    for name, records in tables.items():
        write_records(f"{folder}/{name}.parquet", name, records)
    return str(folder)


def npy_bytes(array, version=None) -> bytes:
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, np.asanyarray(array), version)
    return buffer.getvalue()


def finite_rows(df: pd.DataFrame, columns) -> pd.DataFrame:
    return df[np.isfinite(df[columns].astype(float)).all(axis=1)]


def run_sql(statement, folder) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(record):
    """Build a sort key with exactly compared fields first, so floating-point error cannot change the order."""
    exact_values = [
        repr(value) for value in record.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in record.values() if isinstance(value, float)
    ]


def _is_close(left, right, rel, margin) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, rel, margin) for pair in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=rel, abs_tol=margin) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _to_sorted_records(rows) -> list[dict]:
    table = rows.toArrow() if hasattr(rows, "toArrow") else rows
    records = table.to_pylist() if isinstance(table, pa.Table) else table
    return sorted(
        (
            {name: _to_utc(value) for name, value in record.items()}
            for record in records
        ),
        key=_sort_key,
    )


def assert_same_rows(actual, expected, rel=1e-9, margin=1e-11) -> None:
    """Assert that DataFrames, Arrow tables or record lists match as multisets, with the same column order."""
    actual = _to_sorted_records(actual)
    expected = _to_sorted_records(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), rel, margin
        ), f"\n{actual_row}\n{expected_row}"
