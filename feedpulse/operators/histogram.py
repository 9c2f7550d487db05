"""Histograms on edges shared by all groups (the data behind every distribution plot)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_edge_histogram(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    *,
    bins: int = 50,
    low: float = 0.0,
    high: float | None = None,
    count_col: str = "units",
) -> DataFrame:
    """Counts of ``value_col`` in ``bins`` equal bins over ``[low, high]``.

    ``high`` defaults to the largest non-null value over all groups (a scalar subquery, so
    every group shares the edges). Bin ``b`` holds ``[low + b·w, low + (b+1)·w)`` with
    ``w = (high − low) / bins``; the value ``high`` lands in the last bin. NULL values are
    left out. Every bin of every group present in ``df`` appears, with 0 when empty.
    Output: group columns, ``bin``, ``bin_low``, ``bin_high``, ``count_col``.
    """
    groups = list(group_cols)
    if high is None:
        # one scalar subquery, carried as a column so every use shares it
        hi_expr = df.select(F.max(F.col(value_col).cast("double"))).scalar()
    else:
        hi_expr = F.lit(float(high))
    base = df.select(*groups, F.col(value_col).cast("double").alias("_v")).withColumn("_hi", hi_expr)
    v, hi = F.col("_v"), F.col("_hi")
    lo = F.lit(float(low))
    n = F.lit(bins)

    def edge(b):
        return lo + (hi - lo) * b.cast("double") / n.cast("double")

    raw = F.floor(F.try_divide((v - lo) * n.cast("double"), hi - lo)).cast("int")
    guess = F.when(v >= hi, F.lit(bins - 1)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
    # Float division can land one bin off a value sitting exactly on an edge; compare with the
    # reported edges themselves so the count always agrees with bin_low <= v < bin_high.
    fixed = (
        F.when((guess > 0) & (v < edge(guess)), guess - 1)
        .when((guess < bins - 1) & (v >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = (
        base.where(v.isNotNull())
        .withColumn("bin", fixed.cast("int"))
        .groupBy(*groups, "bin")
        .agg(F.count(F.lit(1)).alias(count_col))
    )
    grid = (
        base.select(*groups, "_hi").distinct()
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    )
    g, c = grid.alias("g"), counts.alias("c")
    # group values may be NULL (a NULL segment is its own group), so match them null-safely
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in groups] + [F.col("g.bin") == F.col("c.bin")]
    return (
        g.join(c, cond, how="left")
        .select(
            *[F.col(f"g.{k}").alias(k) for k in groups],
            F.col("g.bin").cast("int").alias("bin"),
            (lo + (F.col("g._hi") - lo) * F.col("g.bin").cast("double") / n.cast("double")).alias("bin_low"),
            (lo + (F.col("g._hi") - lo) * (F.col("g.bin") + 1).cast("double") / n.cast("double")).alias("bin_high"),
            F.coalesce(F.col(f"c.{count_col}"), F.lit(0)).cast("long").alias(count_col),
        )
    )
