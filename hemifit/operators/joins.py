"""Skew-aware joins of per-group values back to their rows. Join keys are null-safe, consistent with ``groupBy``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hemifit.functions.numeric import indices
from hemifit.session import SHUFFLE_PARTITIONS
from hemifit.sources.workspace import materialize, stored_bytes

BROADCAST_BYTES = 16 * 2**20
BROADCAST_ROWS = 1_000_000
# Files this small cannot hold enough distinct keys to matter, so the row count check is skipped.
UNCOUNTED_MAX_BYTES = 2**16
ROWS_PER_SALT = 50_000
SALTS_PER_PARTITION = 4
# Salt at most this many of the most frequent keys; any other key has too small a share of the rows to benefit.
MAX_HOT_KEYS = 10_000
VARIANT_BUCKETS = 64


def attach(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` with ``facts``, which has few rows per key, handling skewed keys.

    ``facts`` is materialized and, if small enough, broadcast to avoid shuffling ``rows``. Otherwise both
    sides are shuffled, and hot keys are salted to spread their rows across tasks.
    """
    facts = materialize(facts)
    size_bytes = stored_bytes(facts)
    if size_bytes <= BROADCAST_BYTES and (
        size_bytes <= UNCOUNTED_MAX_BYTES or facts.count() <= BROADCAST_ROWS
    ):
        return look_up(rows, facts, keys, how)
    return _salted_join(rows, facts, keys, how)


def look_up(
    rows: DataFrame, bounded: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join ``rows`` with ``bounded``, which the caller must ensure is small enough to broadcast."""
    return _join_by_hash(rows, broadcast(bounded), keys, how)


def cross_join_variants(
    rows: DataFrame, variants_df: DataFrame, row_id: str
) -> DataFrame:
    """Cross join ``rows`` with a small number of variants, such as models or feature sets.

    Rows are bucketed by their unique ID and the variants are replicated to every bucket. This keeps the join
    a balanced equi-join even if the variants become too large to broadcast.
    """
    bucketed_df = rows.withColumn("_bucket", pmod(F.hash(row_id), lit(VARIANT_BUCKETS)))
    replicated_df = variants_df.withColumn("_bucket", explode(indices(VARIANT_BUCKETS)))
    return attach(bucketed_df, replicated_df, ["_bucket"]).drop("_bucket")


def _join_by_hash(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on a 64-bit hash of the keys, then compare the keys to rule out hash collisions.

    Spark looks up a single integer several times faster than a string or composite key. The comparisons
    are wrapped in ``least`` so that the optimizer keeps them as a filter instead of extracting join keys.
    """
    aliases = {key: f"_their_{key}" for key in keys}
    cast_right_keys = [
        col(aliases[key]).cast(rows.schema[key].dataType) for key in keys
    ]
    hashes_match = xxhash64(*keys) == xxhash64(*cast_right_keys)
    keys_match = least(
        lit(True), *[equal_null(key, alias) for key, alias in aliases.items()]
    )
    return rows.join(
        right_df.withColumnsRenamed(aliases), hashes_match & keys_match, how
    ).drop(*aliases.values())


def _salted_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salt_counts_df = rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys_df = materialize(
        salt_counts_df.filter("_salts > 1").orderBy(desc("_salts")).limit(MAX_HOT_KEYS)
    )
    max_salts = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    n_salts = least(coalesce("_salts", lit(1)), lit(max_salts)).cast("int")
    # ID columns spread a key's rows that share a partition, and the partition ID spreads identical rows. Unlike
    # computed floating-point values, both are stable across task retries.
    id_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    salt = pmod(F.hash(spark_partition_id(), *id_cols), n_salts)
    salted_df = look_up(rows, hot_keys_df, keys, "left").withColumn("_salt", salt)
    replicated_df = look_up(facts, hot_keys_df, keys, "left").withColumn(
        "_salt", explode(indices(n_salts))
    )
    return _join_by_hash(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")
