"""Save reports (the source data for figures), organized by experiment and name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hemifit.session import run_concurrently
from hemifit.sources.tables import save_table

logger = logging.getLogger(__name__)

ReportBuilders = Mapping[str, Callable[[], DataFrame]]


def report_path(base_path: str, name: str, experiment: str = "") -> str:
    """Return ``base_path/experiment/name``, or ``base_path/name`` if ``experiment`` is blank."""
    return (
        f"{base_path}/{experiment}/{name}"
        if experiment.strip()
        else f"{base_path}/{name}"
    )


def save_report(
    report: DataFrame | None, base_path: str, name: str, experiment: str = ""
) -> DataFrame:
    """Save a report, overwriting any previous version, and return a DataFrame backed by the saved files."""
    if report is None:
        raise ValueError(f"Report '{name}' is missing, so it cannot be saved")
    path = report_path(base_path, name, experiment)
    saved_report = save_table(report, path)
    logger.info("Saved report %s", path)
    return saved_report


def save_reports(
    spark: SparkSession, builders: ReportBuilders, base_path: str, experiment: str = ""
) -> dict[str, DataFrame]:
    """Build and save independent reports concurrently."""

    def build_and_save(name: str) -> DataFrame:
        return save_report(builders[name](), base_path, name, experiment)

    saved_reports = run_concurrently(
        spark, [partial(build_and_save, name) for name in builders]
    )
    return dict(zip(builders, saved_reports, strict=True))
