"""Per-host line frequency counting and line removal, using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count_distinct,
    isnull,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hemifit.functions.numeric import indices
from hemifit.llm.frames import (
    named,
    with_columns_no_inline,
    stash_columns,
    text_or_empty,
)
from hemifit.operators.joins import attach
from hemifit.sources.workspace import materialize

# Rows with the same id, host and text are treated as one document.
DOCUMENT_KEY = ("doc_id", "doc_key")
LINE_KEY = ("host", "line_hash")


def with_host_and_document_key(
    documents: DataFrame, id_column: str, host_column: str, text_column: str
) -> DataFrame:
    """Stash the input columns and add ``host``, ``text`` and the :data:`DOCUMENT_KEY` columns."""
    doc_id = named(id_column)
    host = named(host_column)
    text = text_or_empty(text_column)
    return stash_columns(
        documents,
        doc_id=doc_id,
        host=host,
        text=text,
        doc_key=xxhash64(doc_id, host, text),
    )


def hash_lines(
    documents: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Materialize one row per line with its ``position``, ``n_chars``, and normalised hash and length."""
    lines = documents.select(
        *DOCUMENT_KEY, "host", posexplode(split("text", "\n")).alias("position", "line")
    )
    line_columns = {
        "n_chars": length("line"),
        "line_hash": xxhash64("normal"),
        "normal_chars": length("normal"),
    }
    return materialize(
        with_columns_no_inline(lines, normal=normalise(col("line")))
        .withColumns(line_columns)
        .drop("line", "normal")
    )


def count_documents(lines: DataFrame) -> DataFrame:
    """Count distinct documents per host and line as ``n_docs``, ignoring lines that are empty after normalisation.

    Spark first partitions by line and document, then sums partial counts, so frequent lines and hosts cause no skew.
    """
    grouped = lines.filter("normal_chars > 0").groupBy(*LINE_KEY, "normal_chars")
    return grouped.agg(count_distinct("doc_key").alias("n_docs"))


def aggregate_removals(lines: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Return the ``positions`` and total ``removed_chars`` of ``lines_to_remove`` for each affected document."""
    matched_lines = attach(lines, lines_to_remove.select(*LINE_KEY), LINE_KEY)
    hits_by_document = matched_lines.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("position", "n_chars")).alias("hits")
    )
    removed_chars = aggregate(
        "hits.n_chars", lit(0), lambda acc, n_chars: acc + n_chars
    ).alias("removed_chars")
    return hits_by_document.select(
        *DOCUMENT_KEY, col("hits.position").alias("positions"), removed_chars
    )


def removal_columns() -> dict[str, Column]:
    """Build the ``n_removed_lines``, ``n_removed_chars`` and ``clean_text`` expressions.

    They expect documents joined with the output of :func:`aggregate_removals`.
    """

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(indices(size(lines)), "positions")
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once rather than once per line.
    clean_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return {
        "n_removed_lines": zeroifnull(array_size("positions")).cast("bigint"),
        "n_removed_chars": zeroifnull("removed_chars").cast("bigint"),
        "clean_text": when(isnull("positions"), col("text")).otherwise(clean_text),
    }
