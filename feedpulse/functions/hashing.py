"""Hash-derived values: the experiment bucket hash and reproducible random draws.

Random draws are pure functions of ``(seed, keys…)`` through Spark's ``xxhash64``, so a
seeded result does not depend on partitioning, task order or retries: a recomputed task
after an executor loss draws exactly the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts at seed 42 and hashes its columns in a chain, each with the hash before it
# as its seed. The hash of this value is 0, so what follows it is hashed with seed 0.
_TO_SEED_0 = -365884300664092260


def xxh64_bucket(col: str | Column, n: int = 50) -> Column:
    """``XXH64(seed 0)`` of a BIGINT's 8 bytes read as unsigned, modulo ``n``; null for null."""
    c = (F.col(col) if isinstance(col, str) else col).cast("long")
    h = F.xxhash64(F.lit(_TO_SEED_0).cast("long"), c)
    unsigned = F.pmod(h, F.lit(n)) + F.when(h < 0, F.lit(2**64 % n)).otherwise(F.lit(0))
    return F.when(c.isNotNull(), F.pmod(unsigned, F.lit(n)).cast("int"))


def uniform01(seed: int, *keys: str | Column) -> Column:
    """A uniform double in [0, 1) determined by ``seed`` and the key columns (53 hash bits)."""
    cols = [F.lit(int(seed)).cast("long")] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0**-53)


def _poisson1_cdf(max_k: int = 20) -> list[float]:
    """Cumulative probabilities of Poisson(1) for k = 0 … max_k."""
    cdf, term, total = [], math.exp(-1.0), 0.0
    for k in range(max_k + 1):
        if k > 0:
            term /= k
        total += term
        cdf.append(total)
    return cdf


def poisson1(u: Column) -> Column:
    """Poisson(1) draw from a uniform ``u`` by inverting the CDF.

    A CASE ladder stops at the first threshold above ``u``, so a draw costs about two
    comparisons on average.
    """
    cdf = _poisson1_cdf()
    expr = F.when(u < F.lit(cdf[0]), F.lit(0))
    for k, c in enumerate(cdf[1:], start=1):
        expr = expr.when(u < F.lit(c), F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))
