"""Deterministic pseudo-random values derived from id hashes, stable across retries and file layout changes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_key(seed: int, *key_columns: Column | str) -> Column:
    """Return a 64-bit hash of the seed and the key columns."""
    return xxhash64(lit(seed), *key_columns)


def uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1) that depends only on the seed and the key columns."""
    return (shiftrightunsigned(random_key(seed, *key_columns), 12) + 0.5) / float(2**52)


def portable_digest(seed: int, id_column: str) -> Column:
    """Return the MD5 hex digest of ``<id>|<seed>``, a random sort key that other tools can reproduce."""
    return md5(concat(col(id_column).cast("string"), lit(f"|{seed}")))


def stable_id(name: str) -> int:
    """Derive a deterministic, positive 63-bit id from the name of a study, trial or model."""
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big") >> 1
