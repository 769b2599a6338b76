"""Deterministic pseudo-random values derived from a seed and a row key.

Values are stable across repartitioning and task retries, and reproducible in any engine that supports MD5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_LENGTH = 32


def seeded_digest(key: str | Column, seed: int | str | Column) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``. Sorting by it gives a pseudo-random row order."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws(":", F.lit(seed).cast("string"), key.cast("string")))


def seeded_uniform(key: str | Column, seed: int | str | Column) -> Column:
    """Return a uniform value in [0, 1) derived from the first 32 bits of the digest."""
    return (
        F.conv(F.substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("double")
        / 2**32
    )
