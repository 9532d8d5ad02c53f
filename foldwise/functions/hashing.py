"""Deterministic randomness: values are derived from row keys and do not depend on row order."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIFORM_BITS = 48
# The probability that a Poisson(1) sample exceeds this value is below 2 ** -48.
_MAX_POISSON_COUNT = 16


def shuffle_key(key: Column | str, salt: str, seed: int = 1) -> Column:
    """Return the MD5 hex digest of ``<salt>:<seed>:<key>``, a pseudorandom sort key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))


def uniform_bits(*keys: Column) -> Column:
    """Hash the keys to a uniform integer in ``[0, 2 ** 48)``, for use with ``poisson_count``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - UNIFORM_BITS)


def poisson_count(bits: Column) -> Column:
    """Return a Poisson(1) sample, approximating a row's frequency in a bootstrap resample."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_COUNT)
    )
    thresholds = [int(probability * 2**UNIFORM_BITS) for probability in cdf]
    count = F.when(bits < thresholds[0], 0)
    for k, threshold in enumerate(thresholds[1:], start=1):
        count = count.when(bits < threshold, k)
    return count.otherwise(_MAX_POISSON_COUNT)
