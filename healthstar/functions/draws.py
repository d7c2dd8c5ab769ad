"""Keyed pseudo-random draws for reproducible fault injection.

A draw is a pure function of (seed, salt, row key), so it does not depend on partitioning,
task retries or execution order, unlike ``rand(seed)``. Use one salt per independent draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(2**32)


def uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """A uniform double in [0, 1) determined by the seed, the salt and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(2**32)).cast("double") / F.lit(_TWO_32)


def hash_order(seed: int, salt: str, *key: Column | str) -> Column:
    """A 64-bit sort key that orders rows in a seeded pseudo-random permutation."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)
