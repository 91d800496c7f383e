"""Deterministic pseudorandom values derived from a row's key.

``rand`` depends on partitioning and row order, so a retried task can produce different values.
Hashing the seed, a salt and the key gives each row the same value across partitions and retries.
Different salts produce independent values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def random_uniform(
    key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(key_cols, salt, seed), 12) + 0.5) / 2.0**52


def random_normal(
    key_cols: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = F.sqrt(F.log(random_uniform(key_cols, f"{salt}:radius", seed)) * -2.0)
    return radius * F.cos(random_uniform(key_cols, f"{salt}:angle", seed) * math.tau)
