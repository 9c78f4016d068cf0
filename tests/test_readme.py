"""Test that the README example runs as written."""

import re
from pathlib import Path

import numpy as np


def test_readme_example_trains_model_from_two_array_files(spark, tmp_path):
    rng = np.random.default_rng(0)
    matrix = np.column_stack([rng.random((1500, 2)), rng.choice([50.0, 100.0], 1500)])
    np.save(tmp_path / "X3.npy", matrix)
    np.save(tmp_path / "y.npy", np.cos(matrix[:, 0]) * matrix[:, 2])
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {}
    exec(example.replace('"arrays"', repr(str(tmp_path))), namespace)
    assert {row.ufac for row in namespace["errors"].collect() if row.r2 > 0.9} == {
        50.0,
        100.0,
    }
