"""Deterministic, hash-based random values.

``rand(seed)`` depends on partitioning and row order, so a retried task can produce different values, and two
calls with the same seed return identical columns. These functions hash the seed, a salt and the row's key columns
instead: a row always gets the same value, and values generated with different salts are independent.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
MANTISSA_BITS = 52


def uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a uniformly distributed double strictly between 0 and 1."""
    bits = F.shiftrightunsigned(
        _seeded_hash(seed, salt, *key_columns), 64 - MANTISSA_BITS
    )
    return (bits + 0.5) / float(2**MANTISSA_BITS)


def uniform_index(
    size: int, seed: int, salt: str, *key_columns: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``size`` - 1."""
    return F.pmod(_seeded_hash(seed, salt, *key_columns), size)


def standard_normal(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Sample a normal distribution with mean 0 and standard deviation 1, using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(seed, f"{salt}/radius", *key_columns)))
    return radius * F.cos(math.tau * uniform(seed, f"{salt}/angle", *key_columns))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _seeded_hash(seed: int, salt: str, *key_columns: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *key_columns)
