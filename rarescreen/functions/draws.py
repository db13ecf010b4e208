"""Deterministic random values derived from a seed, a salt and the row key.

``rand()`` and ``sample()`` depend on partitioning, so a task retry or a different cluster size can
select different rows. Hashing avoids this. The salt keeps different steps independent: for example,
sampled rows are no more likely than other rows to be assigned to a test set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_int64(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform 64-bit integer. Distinct values of a single bigint key never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def random_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(random_int64(seed, salt, *key_cols), 11) * 2.0**-53


def random_int_below(
    bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniform integer from 0 to ``bound - 1``."""
    return F.pmod(random_int64(seed, salt, *key_cols), F.lit(bound))
