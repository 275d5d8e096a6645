"""Deterministic random values derived from a row id and a seed.

Unlike ``rand``, they do not depend on partitioning, so reruns and task retries are reproducible.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# P(X <= k) for a Poisson variable with mean 1, truncated where it reaches 1 in double precision.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))


def shuffle_key(row_id: Column | str, *seeds: int | Column) -> Column:
    """Return a uniform 64-bit key. Hashing one bigint is bijective, so ids never collide."""
    return F.xxhash64(*map(F.lit, seeds), row_id)


def uniform_index(row_id: Column | str, size: int, *seeds: int | Column) -> Column:
    """Return a uniform integer from 0 to ``size - 1``."""
    return F.pmod(shuffle_key(row_id, *seeds), F.lit(size)).cast("int")


def uniform(row_id: Column | str, *seeds: int | Column) -> Column:
    """Return a uniform double in [0, 1)."""
    return F.shiftrightunsigned(shuffle_key(row_id, *seeds), 11) / float(2**53)


def poisson_count(uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count with mean 1, using the inverse CDF."""
    count = F.when(uniform_sample < POISSON_CDF[0], 0)
    for k, bound in enumerate(POISSON_CDF[1:], start=1):
        count = count.when(uniform_sample < bound, k)
    return count.otherwise(len(POISSON_CDF))
