"""Deterministic sampling based on a hash of the row key.

Unlike ``rand`` and ``sample``, the result depends only on the seed and the key, so it is stable
across input partitionings and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAMPLING_BUCKETS = 1 << 40


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a seeded 64-bit hash of the key; sorting by it gives a pseudorandom order."""
    return F.xxhash64(F.lit(seed).cast("long"), *key_cols)


def is_sampled(fraction: float, seed: int, *key_cols: Column | str) -> Column:
    """Return a predicate that selects each key with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a chance must lie between 0 and 1, not {fraction}")
    return F.pmod(seeded_hash(seed, *key_cols), F.lit(_SAMPLING_BUCKETS)) < int(
        fraction * _SAMPLING_BUCKETS
    )
