"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, count_distinct, lit, size, split

from hemifit.llm import lines
from hemifit.llm.frames import distilled, join_results, restore_columns
from hemifit.operators.joins import attach


def remove_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 4,
    id_column: str = "doc_id",
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that more than ``max_ratio`` of its host's pages contain, from all of these pages.

    Lines are compared without the white space around them, and blank ones stay. A line on fewer than ``min_pages``
    pages stays too, since on a small site every line has a high ratio.

    Adds ``n_lines``, ``n_removed_lines``, ``n_removed_chars`` and ``clean_text``.

    A null or empty text is a page with one blank line. Pages without a host form one host. A line counts once per
    page, and rows that agree in id (null or not), host and text are one page and get equal results.
    """
    rows = lines.with_host_and_document_key(pages, id_column, host_column, text_column)
    marked = join_results(
        rows, _find_boilerplate(rows, max_ratio, min_pages), lines.DOCUMENT_KEY
    )
    return restore_columns(
        pages,
        marked,
        n_lines=size(split("text", "\n")).cast("bigint"),
        **lines.removal_columns(),
    )


@distilled
def _find_boilerplate(rows: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    hashed = lines.hash_lines(rows, lambda line: btrim(line, lit(" \t\v\f\r")))
    totals = (
        hashed.filter("position = 0")
        .groupBy("host")
        .agg(count_distinct("doc_key").alias("n_pages"))
    )
    repeated = lines.count_documents(hashed).filter(col("n_docs") >= min_pages)
    ratios = attach(repeated, totals, ["host"])
    return lines.aggregate_removals(
        hashed, ratios.filter(col("n_docs") / col("n_pages") > max_ratio)
    )
