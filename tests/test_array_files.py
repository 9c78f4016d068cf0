"""Tests for reading and ingesting .npy files, using NumPy's reader as the reference."""

import io
import os
import re
from collections import Counter
from itertools import accumulate, product, zip_longest

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hemifit.plans import get_equivalent_sql
from hemifit.plans.ingestion import jobs
from hemifit.plans.preparation.jobs import prepare_dataset, prepare_delivered_lots
from hemifit.plans.streams.jobs import stream_array_files
from hemifit.session import create_small_dataframe
from hemifit.sources import lots, npy
from hemifit.sources.archive import write_files
from hemifit.sources.filesystem import MissingFileError, MissingFolderError
from hemifit.sources.tables import OverwriteTable
from tests.support import (
    assert_same_rows,
    npy_bytes,
    read_records,
    run_sql,
    write_tables,
)


def load(content):
    """Parse .npy bytes into a matrix of doubles, or return None if they are not a supported array."""
    try:
        array = np.load(io.BytesIO(content), allow_pickle=False)
    except (ValueError, EOFError):
        return None
    if array.dtype.kind not in "fi" or array.itemsize < 4 or array.ndim not in (1, 2):
        return None
    return (array[:, None] if array.ndim == 1 else array).astype(float)


def load_lot_arrays(folder):
    return {
        path_match.groups(): load(file["content"])
        for file in read_records(folder, "array_files")
        if (
            path_match := re.fullmatch(
                r"data_training/([^/]+)/([^/]+)\.npy", file["path"]
            )
        )
    }


def load_matrix_target_pairs(folder):
    arrays = load_lot_arrays(folder)
    for (lot, name), matrix in arrays.items():
        target = arrays.get((lot, "y"))
        if (
            name != "y"
            and matrix is not None
            and target is not None
            and target.shape[1] == 1
        ):
            yield lot, name, matrix, target[:, 0]


def nan_to_none(array):
    return np.where(np.isnan(array), None, array).tolist()


def test_ingestion_pairs_rows_by_position_and_is_idempotent(spark, any_dir, tmp_path):
    expected = [
        {
            "lot": lot,
            "feature_set": name,
            "row_no": row_no,
            "features": features,
            "f_1": value,
        }
        for lot, name, matrix, target in load_matrix_target_pairs(any_dir)
        for row_no, (features, value) in enumerate(
            zip_longest(nan_to_none(matrix), nan_to_none(target))
        )
    ]
    jobs.ingest_array_files(spark, any_dir, str(tmp_path))
    assert_same_rows(
        jobs.ingest_array_files(spark, any_dir, str(tmp_path)),
        expected,
        rel=0,
        margin=0,
    )


def test_lots_are_concatenated_split_and_scaled(spark, any_dir, tmp_path):
    lengths = Counter()
    for (lot, name), array in load_lot_arrays(any_dir).items():
        if array is not None and (name != "y" or array.shape[1] == 1):
            lengths[lot] = max(lengths[lot], len(array))
    offsets = dict(
        zip(sorted(lengths), accumulate(map(lengths.get, sorted(lengths)), initial=0))
    )
    rows = [
        {
            "row_id": offsets[lot] + row_no,
            "feature_set": name,
            "features": features,
            "f_1": value,
        }
        for lot, name, matrix, target in load_matrix_target_pairs(any_dir)
        for row_no, (features, value) in enumerate(zip(matrix, target))
        if name == "X4"
    ]
    tables_dir = write_tables(tmp_path, feature_rows=rows, target_rows=rows)
    assert_same_rows(
        prepare_delivered_lots(spark, any_dir),
        run_sql(get_equivalent_sql(prepare_dataset), tables_dir),
    )


def test_streaming_ingestion_summarizes_every_pair(spark, any_dir):
    expected = []
    for lot, name, matrix, target in load_matrix_target_pairs(any_dir):
        usable = [
            value
            for row, value in zip(matrix, target)
            if np.isfinite([*row, value]).all()
        ]
        counts = {
            "n_feature_rows": len(matrix),
            "n_target_rows": len(target),
            "n_usable": len(usable),
        }
        expected.append(
            {
                "lot": lot,
                "feature_set": name,
                **counts,
                "mean_f_1": np.mean(usable) if usable else None,
            }
        )
    assert_same_rows(stream_array_files(spark, any_dir), expected)


def test_unreadable_and_unpaired_files_are_quarantined(spark, awkward_dir, tmp_path):
    jobs.ingest_array_files(spark, awkward_dir, str(tmp_path))
    quarantined = OverwriteTable(spark, f"{tmp_path}/quarantine").read().collect()
    assert {
        path.removeprefix("data_training/").removesuffix(".npy"): reason
        for path, reason in quarantined
    } == {
        "broken/X1": "truncated",
        "broken/X2": "not_npy",
        "broken/X3": "unsupported_type",
        "broken/X4": "unsupported_shape",
        "broken/half": "unsupported_type",
        "broken/scalar": "unsupported_shape",
        "broken/empty": "not_npy",
        "broken/text": "not_npy",
        "broken/y": "no_features",
        "wide_target/y": "target_not_one_column",
        "wide_target/X3": "no_target",
        "no_target/X4": "no_target",
    }


def test_audit_matches_numpy(spark, any_dir):
    audit_by_path = {
        row.path: row for row in jobs.audit_array_files(spark, any_dir).collect()
    }
    for file in read_records(any_dir, "array_files"):
        row, matrix = audit_by_path.pop(file["path"]), load(file["content"])
        assert (row.n_bytes, row.status == "ok") == (
            len(file["content"]),
            matrix is not None,
        )
        if matrix is None:
            assert row[3:] == (None,) * 5
        else:
            assert (row.n_rows, row.n_cols) == matrix.shape
            assert (
                f"'descr': '{row.dtype}', 'fortran_order': {row.column_major}".encode()
                in file["content"]
            )
    assert not audit_by_path


def test_audit_infers_column_names(spark, awkward_dir):
    columns_by_path = {
        row.path: row.column_names
        for row in jobs.audit_array_files(spark, awkward_dir).collect()
    }
    expected = {
        "a/y": ["f_1"],
        "wide_target/y": None,
        "a/X3": ["zen", "azi", "ufac"],
        "a/X4": ["x", "y", "z", "ufac"],
        "a/flat": ["sph_0"],
        "a/Y": [],
        "lot ü+%20/X3": ["zen", "azi", "ufac", "sph_3"],
        "lot ü+%20/X4": None,
    }
    assert {
        name: columns_by_path[f"data_training/{name}.npy"] for name in expected
    } == expected


@pytest.mark.parametrize(("dtype", "order"), list(product(["<f8", ">f4", ">i8"], "CF")))
def test_large_file_is_read_in_ranges(spark, tmp_path, monkeypatch, dtype, order):
    monkeypatch.setattr(npy, "CELLS_PER_RANGE", 30)
    matrix = np.arange(300).reshape(100, 3).astype(dtype, order=order)
    target = np.arange(90.0)
    np.save(tmp_path / "angles.npy", matrix)
    np.save(tmp_path / "y.npy", target)
    df = npy.read_arrays(spark, f"{tmp_path}/angles.npy", f"{tmp_path}/y.npy")
    assert df.columns == ["row_id", "zen", "azi", "ufac", "f_1"]
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    expected = np.column_stack(
        [np.arange(100), matrix, np.append(target, [np.nan] * 10)]
    )
    np.testing.assert_array_equal(df.toPandas().sort_values("row_id"), expected)


def test_reads_matrix_without_target(spark, tmp_path):
    np.save(tmp_path / "pairs.npy", [[1.5, np.nan]])
    assert_same_rows(
        npy.read_arrays(spark, f"{tmp_path}/pairs.npy"),
        [{"row_id": 0, "sph_0": 1.5, "sph_1": None}],
    )


def test_missing_folder_and_missing_file_raise_different_errors(spark, tmp_path):
    (tmp_path / "data_training" / "a").mkdir(parents=True)
    with pytest.raises(MissingFolderError):
        lots.catalog_folder(spark, f"{tmp_path}/nowhere")
    with pytest.raises(MissingFileError):
        lots.catalog_folder(spark, str(tmp_path), required=["data_training/a/y.npy"])
    with pytest.raises(MissingFolderError):
        npy.read_arrays(spark, f"{tmp_path}/nowhere/X4.npy")


def test_object_arrays_are_rejected_without_unpickling(spark, tmp_path):
    # Test-only payload: unpickling this object would create a folder.
    class PicklePayload:
        def __reduce__(self):
            return os.mkdir, (f"{tmp_path}/unpickled",)

    np.save(tmp_path / "objects.npy", np.array([PicklePayload()], dtype=object))
    with pytest.raises(ValueError, match="unsupported_type"):
        npy.read_arrays(spark, f"{tmp_path}/objects.npy")
    assert not (tmp_path / "unpickled").exists()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_small_dataframe(
        spark, [{"path": "../escaped", "content": "x"}], "path string, content string"
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        write_files(files_df, f"{tmp_path}/inside")
    assert not (tmp_path / "escaped").exists()


@pytest.mark.parametrize("version", [(1, 0), (2, 0), (3, 0)])
def test_truncation_is_detected_at_every_offset(version):
    content = npy_bytes(np.ones((2, 3)), version)
    statuses = [
        npy.read_header(io.BytesIO(content[:length]), length).status
        for length in range(len(content) + 1)
    ]
    assert statuses == ["not_npy"] * (len(content) - 48) + ["truncated"] * 48 + ["ok"]


@given(st.integers(0, 127), st.binary(min_size=1, max_size=4))
def test_corrupt_header_never_raises(offset, noise):
    content = npy_bytes(np.ones((2, 3)))
    corrupted = content[:offset] + noise + content[offset + len(noise) :]
    header = npy.read_header(io.BytesIO(corrupted), len(corrupted))
    assert (
        header.status != "ok"
        or header.data_start + 4 * header.n_rows * header.n_cols <= len(corrupted)
    )
