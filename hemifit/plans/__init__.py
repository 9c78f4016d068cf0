"""Ready-to-run jobs over a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. If a job can be expressed in plain SQL, its
package contains a DuckDB SQL file of the same name, and the tests check that their results match.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions of all ``jobs`` modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{subpackage.name}.jobs")
        for subpackage in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job, or ``None`` if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
