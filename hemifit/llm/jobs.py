"""Jobs that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    inline_outer,
    lit,
    regexp_count,
    replace,
    sha2,
    size,
    xxhash64,
)

from hemifit.llm import bpe, quality
from hemifit.llm.boilerplate import remove_boilerplate
from hemifit.llm.doubling import remove_repeated_passages
from hemifit.llm.frames import with_columns_no_inline, with_arrow_columns
from hemifit.llm.grid_join import find_near_vectors
from hemifit.llm.licenses import scan_licenses
from hemifit.llm.minmax_hash import find_near_duplicates
from hemifit.llm.packing import pack_documents
from hemifit.llm.pseudo_likelihood import score_documents, train_model
from hemifit.llm.suffix_dedup import remove_repeated_bytes
from hemifit.llm.texts import WORD_PATTERN, from_lists
from hemifit.sources import filesystem

WORDS_PER_SEQUENCE = 1024


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory), failing fast if it is missing."""
    path = f"{data_dir}/{table_name}.parquet"
    filesystem.require_files(spark, path)
    return spark.read.parquet(filesystem.escape_glob(path))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token IDs and decoded text."""
    tokenizer = bpe.Tokenizer.from_file(tokenizer_path)
    encoded_df = bpe.encode(read_table(spark, data_dir), tokenizer).select(
        "doc_id", "token_ids"
    )
    return with_arrow_columns(
        bpe.decode(encoded_df, tokenizer),
        _digest_ids,
        ["token_ids"],
        "ids_sha256 string",
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _digest_ids(lists: pa.Array) -> list[list[str]]:
    """Compute the SHA-256 digest of each token ID list, serialized as little-endian uint32 values."""
    token_ids, offsets = from_lists(lists)
    return [
        [
            hashlib.sha256(ids).hexdigest()
            for ids in np.split(token_ids.to_numpy().astype("<u4"), offsets[1:-1])
        ]
    ]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, filter result and removal stats for lines repeated within its source."""
    quality_df = quality.apply_rules(read_table(spark, data_dir))
    boilerplate_columns = ("n_removed_lines", "n_removed_chars", "depleted")
    return quality_df.select(
        "doc_id", *quality.SIGNALS, "base_failed", "kept", *boilerplate_columns
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per matched license text or notice, with null license fields for documents with no match."""
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id", inline_outer("licenses")
    )


def masked_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and score each by its pseudo-log-likelihood."""
    documents_df = read_table(spark, data_dir)
    scored_df = score_documents(documents_df, train_model(documents_df))
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "pseudo_log_likelihood",
        "mean_log_probability",
        "bits_per_byte",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    clustered_df = find_near_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-word sequences, keeping sources and near-duplicates separate.

    Near-duplicate clusters are the connected components of documents with at least 80% five-word shingle similarity.
    """
    n_words = regexp_count("text", lit(WORD_PATTERN)).alias("n_words")
    # Fall back to a text hash because a row with a null ID would never match another row.
    link_id = coalesce("doc_id", xxhash64("text")).alias("link_id")
    documents_df = read_table(spark, data_dir).select(
        "doc_id", "source", "text", n_words, link_id
    )
    clustered_df = find_near_duplicates(
        documents_df, min_percent=80, id_column="link_id"
    )
    return pack_documents(clustered_df, WORDS_PER_SEQUENCE, size_column="n_words")


def pack_by_words(
    documents_df: DataFrame, capacity: int = WORDS_PER_SEQUENCE
) -> DataFrame:
    """Pack documents by word count, treating identical texts as duplicate clusters."""
    text_df = documents_df.select("doc_id", "source", "text")
    sized_df = with_columns_no_inline(
        text_df,
        n_words=regexp_count("text", lit(WORD_PATTERN)),
        text_hash=xxhash64("text"),
    )
    return pack_documents(
        sized_df, capacity, size_column="n_words", cluster_column="text_hash"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return a digest of each document's remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir), min_words=13
    )
    digest = sha2(replace("kept_text", lit("\n"), lit(" ")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "longest_repeat"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% five-word shingle similarity."""
    clustered_df = find_near_duplicates(read_table(spark, data_dir), min_percent=85)
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return a digest of each document's remaining bytes."""
    deduplicated_df = remove_repeated_bytes(read_table(spark, data_dir), min_bytes=50)
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir))
    return cleaned_df.select(
        "doc_id",
        "source",
        "n_lines",
        "n_removed_lines",
        "n_removed_chars",
        "clean_text",
    )
