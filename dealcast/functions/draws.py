"""Deterministic pseudo-random values derived by hashing a seed and a row's key.

Results do not depend on row order, partitioning or task retries.
``salt`` keeps values drawn for different purposes independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42
RANDOM_HASH_BITS = 63


def ticket(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniform integer in ``[0, 2 ** RANDOM_HASH_BITS)``."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 1)


def hash_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniform double strictly between 0 and 1."""
    mantissa_bits = 52
    high_bits = shiftright(
        ticket(salt, seed, *key_cols), RANDOM_HASH_BITS - mantissa_bits
    )
    return (high_bits + 0.5) / float(2**mantissa_bits)
