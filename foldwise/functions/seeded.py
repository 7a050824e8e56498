"""Deterministic pseudorandom values derived only from a seed and a row key.

Unlike ``rand``, these expressions return the same value regardless of partitioning or task
retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(seed: int, *key_columns: str | Column) -> Column:
    """Return 64 pseudorandom bits. Hashing twice decorrelates adjacent seeds and keys."""
    return F.xxhash64(F.xxhash64(F.lit(seed).cast("bigint"), *key_columns))


def uniform(seed: int, *key_columns: str | Column) -> Column:
    """Return a number drawn uniformly from [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, *key_columns), 11) / float(1 << 53)


def portable_sort_key(seed: int, key: str) -> Column:
    """Return a pseudorandom sort key that any SQL engine can reproduce: the MD5 of ``<seed>:<key>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
