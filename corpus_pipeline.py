"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the document schema and keep ``text`` and ``n_chars`` up to date.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hemifit.llm.boilerplate import remove_boilerplate
from hemifit.llm.frames import (
    named,
    with_columns_no_inline,
    stash_columns,
    restore_columns,
)
from hemifit.llm.jobs import pack_by_words, read_table
from hemifit.llm.minmax_hash import remove_near_duplicates
from hemifit.llm.quality import apply_rules
from hemifit.llm.suffix_dedup import remove_repeated_bytes
from hemifit.llm.texts import WORD_PATTERN
from hemifit.sources.workspace import materialize_and_clean_up


def reject_poor_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated too often per source, and drop null, short, repetitive or heavily stripped documents."""
    return _replace_text_and_drop_empty(
        docs, apply_rules(_select_input_columns(docs)).filter("kept"), col("clean_text")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in too large a fraction of a source's documents, and drop documents left without words."""
    return _replace_text_and_drop_empty(
        docs, remove_boilerplate(_select_input_columns(docs)), col("clean_text")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80% similar, keeping the lowest id.

    Rows with the same id and text are reduced to one. Otherwise, documents with a null id or no words are all kept.
    """
    return remove_near_duplicates(docs, min_percent=80)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, on character boundaries. Drop documents with no words."""
    deduped_df = remove_repeated_bytes(
        _select_input_columns(docs), min_bytes=50, whole_characters=True
    )
    return _replace_text_and_drop_empty(
        docs, deduped_df, col("kept_bytes").cast("string")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document, or each chunk of a long one, a sequence position. Documents without words get none."""
    return pack_by_words(docs)


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_strings),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _select_input_columns(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and stash the rest to avoid name collisions with their output columns."""
    return stash_columns(
        docs, **{name: col(name) for name in ("doc_id", "source", "text")}
    )


def _replace_text_and_drop_empty(
    docs: DataFrame, processed_df: DataFrame, text: Column
) -> DataFrame:
    """Update ``text`` and ``n_chars``, and drop documents with no words left."""
    non_empty_df = with_columns_no_inline(processed_df, new_text=text).filter(
        col("new_text").rlike(WORD_PATTERN)
    )
    updates = {"text": col("new_text"), "n_chars": length("new_text").cast("bigint")}
    return restore_columns(docs, non_empty_df, **updates).select(
        *map(named, docs.columns)
    )
