"""Seeded, partition-independent pseudo-random numbers derived from row identity.

Every random choice in the library (splits, samples, folds, synthetic rows)
is a hash of a seed and a stable row key, so the same input and seed give the
same result on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_MASK53 = (1 << 53) - 1


def row_hash(seed: int, *keys: Column | str) -> Column:
    """A 64-bit hash of the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)


def uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) from the seed and key columns."""
    return row_hash(seed, *keys).bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)
