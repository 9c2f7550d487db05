"""A/A check of the traffic splitter by repeated subsampling.

For each replicate, each arm contributes a uniform sample of ``size`` distinct eligible
units (non-null CTR) drawn without replacement; a Welch test compares the two samples.
With a sound splitter about ``alpha`` of the replicates reject. All replicates run as one
distributed job: samples are rows keyed by ``(arm, replicate)``, and the tests are one
grouped aggregation keyed by ``replicate``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.histogram import shared_edge_histogram
from feedpulse.operators.subsample import subsample_moments, subsample_without_replacement
from feedpulse.operators.welch import welch_columns, welch_ttest
from feedpulse.session import materialize


def eligible_units(units: DataFrame) -> DataFrame:
    return units.where(F.col("ctr").isNotNull())


def aa_subsamples(units: DataFrame, size: int = 500, replicates: int = 10_000, seed: int = 11,
                  arms: Sequence[int] | None = None) -> DataFrame:
    """Rows ``(exp_group, replicate, user_id, ctr)``; fails when an arm has fewer than ``size`` eligible units."""
    return subsample_without_replacement(
        eligible_units(units).select("exp_group", "user_id", "ctr"),
        size=size, replicates=replicates, seed=seed, keep_cols=["ctr"], arms=arms,
    )


def aa_pvalues(samples: DataFrame, first_arm: int, second_arm: int, by: Sequence[str] = ()) -> DataFrame:
    """One Welch test per replicate: ``replicate, t, p_value`` (first arm minus second)."""
    res = welch_ttest(samples, "ctr", "exp_group", first_arm, second_arm, [*by, "replicate"])
    return res.select(*by, F.col("replicate").cast("int"), "t", "p_value")


def aa_pvalues_from_units(units: DataFrame, first_arm: int, second_arm: int, size: int = 500,
                          replicates: int = 10_000, seed: int = 11) -> DataFrame:
    """The same tests as ``aa_pvalues(aa_subsamples(...))`` from per-sample moments, without sample rows."""
    mom = subsample_moments(
        eligible_units(units).select("exp_group", "user_id", "ctr"), "ctr",
        size=size, replicates=replicates, seed=seed, arms=[first_arm, second_arm],
    )
    a, b = F.col("exp_group") == F.lit(first_arm), F.col("exp_group") == F.lit(second_arm)
    per = mom.groupBy("replicate").agg(
        F.max(F.when(a, F.col("n"))).alias("n_c"), F.max(F.when(a, F.col("mean"))).alias("m_c"),
        F.max(F.when(a, F.col("variance"))).alias("v_c"),
        F.max(F.when(b, F.col("n"))).alias("n_t"), F.max(F.when(b, F.col("mean"))).alias("m_t"),
        F.max(F.when(b, F.col("variance"))).alias("v_t"),
    )
    t, dof, p = welch_columns(F.col("n_c"), F.col("m_c"), F.col("v_c"), F.col("n_t"), F.col("m_t"), F.col("v_t"))
    return per.select("replicate", t.alias("t"), p.alias("p_value"))


def false_positive_rate(pvalues: DataFrame, alpha: float = 0.05, threshold: float = 5.0,
                        by: Sequence[str] = ()) -> DataFrame:
    """Share of replicates with ``p ≤ alpha`` among non-null p-values, in percent (half to even, 2 places)."""
    agg = pvalues.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("replicates"),
        F.count("p_value").cast("long").alias("valid"),
        F.count_if(F.col("p_value") <= F.lit(alpha)).cast("long").alias("rejected"),
    )
    fpr = F.bround(F.try_divide(F.col("rejected") * F.lit(100.0), F.col("valid").cast("double")), 2)
    return agg.withColumn("fpr_percent", fpr).withColumn("passed", F.col("fpr_percent") <= F.lit(threshold))


def pvalue_histogram(pvalues: DataFrame, bins: int = 50) -> DataFrame:
    h = shared_edge_histogram(pvalues, "p_value", [], bins=bins, low=0.0, high=1.0, count_col="pvalues")
    return h.select("bin", "bin_low", "bin_high", "pvalues")


def power_check(units: DataFrame, first_arm: int, second_arm: int, lifts: Sequence[float] = (0.0, 0.02, 0.05, 0.10, 0.20),
                size: int = 500, replicates: int = 1000, seed: int = 23, alpha: float = 0.05) -> DataFrame:
    """Plant a relative CTR lift in the second arm and measure how often the resampled Welch test detects it.

    Each lift uses its own seed; one row per lift: ``lift, replicates, power``.
    """
    units = materialize(eligible_units(units))  # every lift reads them
    parts = []
    for i, e in enumerate(lifts):
        lifted = units.withColumn(
            "ctr", F.when(F.col("exp_group") == second_arm, F.col("ctr") * F.lit(1.0 + e)).otherwise(F.col("ctr"))
        )
        pv = aa_pvalues_from_units(lifted, first_arm, second_arm, size, replicates, seed + 1000 * i)
        parts.append(
            pv.agg(
                F.lit(float(e)).alias("lift"),
                F.lit(int(replicates)).alias("replicates"),
                F.try_divide(F.count_if(F.col("p_value") <= F.lit(alpha)).cast("double"),
                             F.count("p_value").cast("double")).alias("power"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
