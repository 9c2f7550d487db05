"""Descriptive statistics with exact interpolated quantiles, computed without gathering a group.

Quantile ``q`` is the linear interpolation between the sorted values at 0-based positions
``floor((n−1)q)`` and ``ceil((n−1)q)``. Values are reduced to distinct values with counts;
a distributed prefix sum gives each value's first position, and the values at the wanted
positions are found with a range predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.ranks import DEFAULT_ROWS_PER_RANGE, exclusive_prefix_sum


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    qs: Sequence[float],
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    ranges: int | None = None,
) -> DataFrame:
    """One row per group with a column ``q<100·q>`` per quantile, over non-null values."""
    groups = list(group_cols)
    v = F.col(value_col).cast("double")
    present = df.where(F.col(value_col).isNotNull()).select(*groups, v.alias("_v"))
    counts = present.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = exclusive_prefix_sum(counts, "_v", ["_c"], groups, rows_per_range=rows_per_range, ranges=ranges)
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    targets = sizes.select(
        *groups,
        F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("_q"),
        "_n",
    ).withColumn("_pos", (F.col("_n") - 1).cast("double") * F.col("_q"))
    targets = targets.withColumn("_lo", F.floor("_pos").cast("long")).withColumn("_hi", F.ceil("_pos").cast("long"))
    covers = (F.col("_c_below") <= F.col("_lo")) & (F.col("_lo") < F.col("_c_below") + F.col("_c"))
    covers_hi = (F.col("_c_below") <= F.col("_hi")) & (F.col("_hi") < F.col("_c_below") + F.col("_c"))
    joined = targets.join(ranked, on=groups, how="inner").where(covers | covers_hi)
    picked = joined.groupBy(*groups, "_q", "_pos", "_lo").agg(
        F.max(F.when(covers, F.col("_v"))).alias("_vlo"),
        F.max(F.when(covers_hi, F.col("_v"))).alias("_vhi"),
    )
    value = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo").cast("double"))
    out = picked.groupBy(*groups).agg(
        *[F.max(F.when(F.col("_q") == F.lit(float(q)), value)).alias(f"q{round(q * 100)}") for q in qs]
    )
    return out


def describe_by(
    df: DataFrame,
    metrics: Sequence[str],
    group_cols: Sequence[str],
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    ranges: int | None = None,
) -> DataFrame:
    """Per group and metric: count, mean, std (sample), min, p25, p50, p75, max over non-null values."""
    groups = list(group_cols)
    long = df.select(
        *groups,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("_m"),
    ).select(*groups, "_m.metric", "_m.value")
    keys = [*groups, "metric"]
    basic = long.groupBy(*keys).agg(
        F.count("value").cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quant = exact_quantiles(long, "value", keys, [0.25, 0.5, 0.75], rows_per_range=rows_per_range, ranges=ranges)
    return basic.join(quant, on=keys, how="left").select(
        *keys, "count", "mean", "std", "min",
        F.col("q25").alias("p25"), F.col("q50").alias("p50"), F.col("q75").alias("p75"), "max",
    )
