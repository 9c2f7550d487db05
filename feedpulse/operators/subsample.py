"""Uniform samples without replacement for many replicates, at a cost that follows replicates × size.

Ranking every unit in every replicate costs ``replicates × N``. Instead the units of each
arm are numbered ``0 … N−1`` (``dense_index``) and each replicate draws hashed indices in a
fixed order; the first ``size`` distinct indices of an i.i.d. uniform sequence are a
uniform sample without replacement. When ``size > N/2`` the complement (``N − size``
excluded units) is drawn the same way, which needs far fewer draws. Draw counts come
from the coupon-collector mean plus a wide margin; a replicate that still falls short
gets further draws continuing the same sequence, so every replicate is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.hashing import uniform01
from feedpulse.operators.ranks import DEFAULT_ROWS_PER_RANGE, dense_index
from feedpulse.session import materialize


class SampleTooLarge(ValueError):
    """An arm has fewer eligible units than the requested sample size."""


_EULER_GAMMA = 0.5772156649015329  # Euler–Mascheroni constant


def _harmonic(m: int) -> float:
    """H_m = Σ_{j ≤ m} 1/j (asymptotic expansion beyond small m)."""
    if m < 64:
        return sum(1.0 / j for j in range(1, m + 1))
    return math.log(m) + _EULER_GAMMA + 1 / (2 * m) - 1 / (12 * m * m)


def _harmonic2(m: int) -> float:
    """Σ_{j ≤ m} 1/j² (asymptotic expansion beyond small m)."""
    if m < 64:
        return sum(1.0 / (j * j) for j in range(1, m + 1))
    return math.pi**2 / 6 - 1 / m + 1 / (2 * m * m) - 1 / (6 * m**3)


def _draw_budget(n: int, k: int) -> int:
    """Draws that collect ``k`` distinct of ``n`` coupons with overwhelming probability.

    Coupon collector: mean ``n (H_n − H_{n−k})``, variance ``n² (H²_n − H²_{n−k}) − mean``;
    the budget is the mean plus eight standard deviations.
    """
    if k <= 0:
        return 0
    mean = n * (_harmonic(n) - _harmonic(n - k))
    var = max(0.0, n * n * (_harmonic2(n) - _harmonic2(n - k)) - mean)
    return int(math.ceil(mean + 8.0 * math.sqrt(var))) + 16


def _distinct_draws(plan: DataFrame, arm_col: str, seed: int, first_draw: int) -> DataFrame:
    """``plan``: (arm, replicate, n, want, draws). Returns (arm, replicate, idx, first) for the draws."""
    d = plan.withColumn("_draw", F.explode(F.sequence(F.lit(first_draw), F.lit(first_draw) + F.col("draws") - 1)))
    d = d.withColumn(
        "idx", F.floor(uniform01(seed, F.col(arm_col), F.col("replicate"), F.col("_draw")) * F.col("n")).cast("long")
    )
    return d.groupBy(arm_col, "replicate", "idx").agg(F.min("_draw").alias("first"))


def _plan_samples(units: DataFrame, size: int, replicates: int, seed: int, arm_col: str, unit_col: str,
                  keep_cols: Sequence[str], arms: Sequence | None = None):
    """Number the units, check arm sizes and draw each replicate's indices.

    Returns ``(indexed, arm_plan, plan, chosen)`` where ``chosen`` holds, per arm and
    replicate, the drawn indices: the sample itself, or its complement when ``size > N/2``.
    """
    # the units are read by several eager steps below: write them once
    base = materialize(units.select(arm_col, unit_col, *keep_cols))
    arm_sizes = {r[arm_col]: r["n"] for r in base.groupBy(arm_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    for arm in arms or ():
        arm_sizes.setdefault(arm, 0)  # an arm without eligible units has no row above
    short = {a: n for a, n in arm_sizes.items() if n < size}
    if short or not arm_sizes:
        raise SampleTooLarge(f"sample size {size} exceeds the eligible units of arms {short or arm_sizes}")
    ranges = max(1, math.ceil(sum(arm_sizes.values()) / DEFAULT_ROWS_PER_RANGE))
    indexed = dense_index(base, unit_col, [arm_col], ranges=ranges).persist()

    spark = units.sparkSession
    rows = []
    for a, n in arm_sizes.items():
        complement = size > n / 2
        want = n - size if complement else size
        rows.append((a, n, want, _draw_budget(n, want), complement))
    arm_type = dict(units.dtypes)[arm_col]
    arm_plan = spark.createDataFrame(rows, "arm long, n long, want long, draws long, complement boolean")
    arm_plan = arm_plan.select(F.col("arm").cast(arm_type).alias(arm_col), "n", "want", "draws", "complement")
    # Spread the replicates over the cluster before generating draws: the plan starts as a
    # handful of rows in one partition, and every replicate expands to hundreds of draws.
    parts = max(1, min(int(replicates) * len(rows) // 500, spark.sparkContext.defaultParallelism * 4))
    plan = arm_plan.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(int(replicates))))).repartition(
        parts, arm_col, "replicate"
    )

    drawn = _distinct_draws(plan, arm_col, seed, 0).persist()
    budget_used = {a: b for a, _, _, b, _ in rows}
    for _ in range(50):
        got = drawn.groupBy(arm_col, "replicate").agg(F.count(F.lit(1)).alias("_got"))
        lacking = plan.join(got, [arm_col, "replicate"], "left").where(
            F.coalesce(F.col("_got"), F.lit(0)) < F.col("want")
        )
        if lacking.isEmpty():
            break
        start = max(budget_used.values())
        more = lacking.drop("_got")
        extended = drawn.unionByName(_distinct_draws(more, arm_col, seed, start)).groupBy(
            arm_col, "replicate", "idx"
        ).agg(F.min("first").alias("first")).persist()
        drawn.unpersist()
        drawn = extended
        budget_used = {a: start + b for a, b in budget_used.items()}
    else:
        raise RuntimeError(f"some samples still lack units after {max(budget_used.values())} draws each")
    order = Window.partitionBy(arm_col, "replicate").orderBy("first")
    chosen = (
        drawn.join(F.broadcast(arm_plan.select(arm_col, "want", "complement")), arm_col)
        .withColumn("_k", F.row_number().over(order))
        .where(F.col("_k") <= F.col("want"))
        .select(arm_col, "replicate", "idx", "complement")
    )
    return indexed, arm_plan, plan, chosen


def subsample_without_replacement(
    units: DataFrame,
    *,
    size: int,
    replicates: int,
    seed: int,
    arm_col: str = "exp_group",
    unit_col: str = "user_id",
    keep_cols: Sequence[str] = (),
    arms: Sequence | None = None,
) -> DataFrame:
    """Rows ``(arm, replicate, unit, keep_cols…)``: ``size`` distinct units per arm and replicate.

    Raises ``SampleTooLarge`` when an arm (of ``arms``, if given) has fewer than ``size`` units. Samples are
    independent across arms and replicates and reproducible for a seed.
    """
    indexed, _, plan, chosen = _plan_samples(units, size, replicates, seed, arm_col, unit_col, keep_cols, arms)
    direct = chosen.where(~F.col("complement")).select(arm_col, "replicate", "idx")
    excluded = chosen.where(F.col("complement")).select(arm_col, "replicate", "idx")
    kept = (
        plan.where(F.col("complement"))
        .select(arm_col, "replicate", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("idx"))
        .join(excluded, [arm_col, "replicate", "idx"], "left_anti")
    )
    sample = direct.unionByName(kept)
    return sample.join(indexed, [arm_col, "idx"], "inner").select(
        F.col(arm_col), F.col("replicate").cast("int").alias("replicate"), unit_col, *keep_cols
    )


def subsample_moments(
    units: DataFrame,
    value_col: str,
    *,
    size: int,
    replicates: int,
    seed: int,
    arm_col: str = "exp_group",
    unit_col: str = "user_id",
    arms: Sequence | None = None,
) -> DataFrame:
    """Per arm and replicate, ``n``, ``mean`` and sample ``variance`` of ``value_col`` over the sample.

    Exactly the samples of ``subsample_without_replacement`` (same seed), but the sample
    rows are never materialised: sums of values centred on the arm mean are aggregated over
    the drawn indices, and for a complement draw the sample's sums are the arm's totals
    minus those of the excluded units. Work follows ``replicates × min(size, N − size)``.
    """
    indexed, _, plan, chosen = _plan_samples(units, size, replicates, seed, arm_col, unit_col, [value_col], arms)
    commonest = indexed.groupBy(arm_col, value_col).agg(F.count(F.lit(1)).alias("_n")).groupBy(arm_col).agg(
        F.max_by(value_col, "_n").alias("_common")
    )
    centre = indexed.groupBy(arm_col).agg(F.avg(value_col).alias("_c")).join(F.broadcast(commonest), arm_col)
    centred = indexed.join(F.broadcast(centre), arm_col).select(
        arm_col, "idx", "_c", (F.col(value_col) - F.col("_c")).alias("_d"),
        (F.col(value_col) != F.col("_common")).cast("long").alias("_other"),
    )
    sums = [F.sum("_d"), F.sum(F.col("_d") * F.col("_d")), F.sum("_other")]
    totals = centred.groupBy(arm_col).agg(F.first("_c").alias("_c"), *(x.alias(f"_t{i}") for i, x in enumerate(sums)))
    picked = chosen.join(centred.drop("_c"), [arm_col, "idx"], "inner").groupBy(arm_col, "replicate").agg(
        *(x.alias(f"_s{i}") for i, x in enumerate(sums)), (F.min("_d") == F.max("_d")).alias("_same")
    )
    # A sample of a whole arm excludes nobody, so it has no picked units.
    joined = plan.select(arm_col, "replicate", "complement").join(picked, [arm_col, "replicate"], "left").join(F.broadcast(totals), arm_col)
    s1, s2, other = (
        F.when(F.col("complement"), F.col(f"_t{i}") - F.coalesce(F.col(f"_s{i}"), F.lit(0))).otherwise(F.col(f"_s{i}")) for i in range(3)
    )
    # Differences of rounded sums don't tell whether all values are equal. A complement's sample is over
    # half of the arm, so then its one value is the arm's commonest, and nobody in it has another.
    constant = F.when(F.col("complement"), other == 0).otherwise(F.col("_same"))
    n = F.lit(float(size))
    return joined.select(
        arm_col,
        F.col("replicate").cast("int").alias("replicate"),
        F.lit(int(size)).cast("long").alias("n"),
        (F.col("_c") + s1 / n).alias("mean"),
        F.when(constant, 0.0).otherwise(F.greatest(F.lit(0.0), (s2 - s1 * s1 / n) / (n - F.lit(1.0)))).alias("variance"),
    )
