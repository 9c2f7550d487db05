"""Two-sided Mann–Whitney U test (asymptotic, tie- and continuity-corrected), distributed.

The statistic needs, for every distinct value, how many treatment values lie below it.
Values are aggregated to ``(value, a_v, b_v)`` counts, a distributed exclusive prefix sum
gives ``B_<v``, and the rest is one aggregation:

    u  = Σ a_v · (B_<v + b_v / 2)
    σ² = n_c·n_t / 12 · (N + 1 − Σ(t_v³ − t_v) / (N(N − 1)))
    z  = (|u − n_c·n_t / 2| − ½) / σ,   p = min(1, erfc(z / √2))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.stats import normal_two_sided_p
from feedpulse.operators.ranks import DEFAULT_ROWS_PER_RANGE, exclusive_prefix_sum


def mann_whitney(
    df: DataFrame,
    value_col: str,
    arm_col: str,
    control,
    treatment,
    by: Sequence[str] = (),
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    ranges: int | None = None,
) -> DataFrame:
    """One row per ``by`` group: ``n_control, n_treatment, u, z, p_value`` (u counts control above treatment).

    NULL values are left out; u, z and p are NULL when an arm is empty or σ is 0.
    """
    groups = list(by)
    arm = F.col(arm_col)
    present = df.where(F.col(value_col).isNotNull() & arm.isin(control, treatment))
    counts = present.groupBy(*groups, value_col).agg(
        F.count_if(arm == F.lit(control)).alias("_a"),
        F.count_if(arm == F.lit(treatment)).alias("_b"),
    )
    ranked = exclusive_prefix_sum(counts, value_col, ["_b"], groups, rows_per_range=rows_per_range, ranges=ranges)
    tv = (F.col("_a") + F.col("_b")).cast("double")
    stats = ranked.groupBy(*groups).agg(
        F.sum("_a").cast("long").alias("n_control"),
        F.sum("_b").cast("long").alias("n_treatment"),
        F.sum(F.col("_a").cast("double") * (F.col("_b_below").cast("double") + F.col("_b").cast("double") / F.lit(2.0))).alias("_u"),
        F.sum(tv * tv * tv - tv).alias("_ties"),
    )
    n_c = F.coalesce(F.col("n_control"), F.lit(0)).cast("double")
    n_t = F.coalesce(F.col("n_treatment"), F.lit(0)).cast("double")
    big_n = n_c + n_t
    sigma2 = n_c * n_t / F.lit(12.0) * (big_n + F.lit(1.0) - F.try_divide(F.col("_ties"), big_n * (big_n - F.lit(1.0))))
    sigma = F.sqrt(sigma2)
    ok = (n_c > 0) & (n_t > 0) & (sigma2 > F.lit(0.0))
    z = F.when(ok, (F.abs(F.col("_u") - n_c * n_t / F.lit(2.0)) - F.lit(0.5)) / sigma)
    return stats.select(
        *groups,
        F.coalesce(F.col("n_control"), F.lit(0)).cast("long").alias("n_control"),
        F.coalesce(F.col("n_treatment"), F.lit(0)).cast("long").alias("n_treatment"),
        F.when(ok, F.col("_u")).alias("u"),
        z.alias("z"),
        normal_two_sided_p(z).alias("p_value"),
    )
