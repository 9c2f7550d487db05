"""Tail probabilities evaluated in the JVM.

Spark has no Student-t or error function, but the commons-math3 library bundled with
Spark does; ``reflect`` calls its static methods row by row inside the executor, so the
p-value step stays on the cluster next to the aggregate it finishes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(
        F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail ``P(|T| ≥ |t|)`` of Student's t with ``df`` degrees of freedom.

    ``p = I_x(df/2, 1/2)`` with ``x = df / (df + t²)``. NULL for NULL or non-finite inputs.
    """
    x = df / (df + t * t)
    ok = _finite(t) & _finite(df) & (df > F.lit(0.0))
    return F.when(ok, F.least(F.lit(1.0), regularized_beta(x, df / F.lit(2.0), F.lit(0.5))))


def normal_two_sided_p(z: Column) -> Column:
    """``min(1, erfc(z / √2))``: the two-sided normal tail for a non-negative ``z``."""
    arg = (z / F.lit(math.sqrt(2.0))).cast("double")
    erfc = F.reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double")
    return F.when(_finite(z), F.least(F.lit(1.0), erfc))


def chi_square_upper_p(x: Column, df: Column) -> Column:
    """Upper tail ``P(X ≥ x)`` of the chi-square distribution. NULL for NULL or non-finite inputs."""
    halves = [(c / F.lit(2.0)).cast("double") for c in (df, x)]
    tail = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), *halves).cast("double")
    return F.when(_finite(x) & (df > 0), tail)
