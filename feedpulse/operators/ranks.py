"""Global prefix sums, ranks and dense numbering without a single-partition window.

A window ordered over a whole table runs in one task. Instead the ordered domain is cut
into ``K`` ranges: running sums are taken inside each range (one task per range), and each
range's offset is the sum of the ranges before it, computed over a table of only ``K`` rows
per group and joined back (AQE broadcasts it when small). ``K`` grows with the data, so no
task ever holds more than about ``rows_per_range`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import materialize

DEFAULT_ROWS_PER_RANGE = 2_000_000
_RANGE = "_range_id"


def _range_count(df: DataFrame, rows_per_range: int, ranges: int | None) -> int:
    if ranges is not None:
        return max(1, int(ranges))
    return max(1, math.ceil(df.count() / max(1, rows_per_range)))


def _quantile_range(df: DataFrame, order_col: str, k: int) -> Column:
    """Range id = number of cut points strictly below the value; equal values share a range."""
    if k <= 1:
        return F.lit(0)
    probs = [i / k for i in range(1, k)]
    cuts = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * k))))
    if not cuts:
        return F.lit(0)
    v = F.col(order_col)
    expr = F.lit(0)
    for c in cuts:
        expr = expr + F.when(v > F.lit(c), F.lit(1)).otherwise(F.lit(0))
    return expr


def exclusive_prefix_sum(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    ranges: int | None = None,
    suffix: str = "_below",
) -> DataFrame:
    """For each row, the sums of ``value_cols`` over rows of the same partition with a smaller ``order_col``.

    Rows must be unique in ``(partition_cols, order_col)`` (aggregate to distinct values
    first). Adds one column ``<value><suffix>`` per value column.
    """
    parts = list(partition_cols)
    if ranges is None:
        # sizing the ranges reads the input; write it once so the sums do not recompute it
        df = materialize(df)
    k = _range_count(df, rows_per_range, ranges)
    ranged = df.withColumn(_RANGE, _quantile_range(df, order_col, k))
    within = Window.partitionBy(*parts, _RANGE).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    for v in value_cols:
        ranged = ranged.withColumn(f"_in_{v}", F.coalesce(F.sum(v).over(within), F.lit(0)))
    if k == 1:
        out = ranged
        for v in value_cols:
            out = out.withColumnRenamed(f"_in_{v}", f"{v}{suffix}")
        return out.drop(_RANGE)
    totals = ranged.groupBy(*parts, _RANGE).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*parts).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts,
        _RANGE,
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    out = ranged.join(offsets, on=[*parts, _RANGE], how="inner")
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_off_{v}") + F.col(f"_in_{v}")).drop(f"_off_{v}", f"_in_{v}")
    return out.drop(_RANGE)


def mid_ranks(
    df: DataFrame,
    value_col: str,
    partition_cols: Sequence[str] = (),
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    ranges: int | None = None,
    out_col: str = "mid_rank",
) -> DataFrame:
    """Pooled mid-ranks: rows with smaller value + (ties + 1) / 2. NULL values are left out."""
    parts = list(partition_cols)
    present = df.where(F.col(value_col).isNotNull())
    ties = present.groupBy(*parts, value_col).agg(F.count(F.lit(1)).alias("_ties"))
    ranked = exclusive_prefix_sum(
        ties, value_col, ["_ties"], parts, rows_per_range=rows_per_range, ranges=ranges
    ).select(
        *parts,
        value_col,
        (F.col("_ties_below").cast("double") + (F.col("_ties").cast("double") + F.lit(1.0)) / F.lit(2.0)).alias(out_col),
    )
    return present.join(ranked, on=[*parts, value_col], how="inner")


def dense_index(
    df: DataFrame,
    key_col: str,
    partition_cols: Sequence[str] = (),
    *,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    ranges: int | None = None,
    out_col: str = "idx",
) -> DataFrame:
    """Number the rows of each partition 0 … N−1, deterministically, in hash-range order.

    Keys must be unique per partition. Ranges are hash buckets of the key, so no sampling
    is needed and the numbering does not depend on how the input is partitioned.
    """
    parts = list(partition_cols)
    k = _range_count(df, rows_per_range, ranges)
    ranged = df.withColumn(_RANGE, F.pmod(F.xxhash64(F.col(key_col)), F.lit(k)).cast("int"))
    within = Window.partitionBy(*parts, _RANGE).orderBy(key_col)
    ranged = ranged.withColumn("_pos", F.row_number().over(within) - F.lit(1))
    sizes = ranged.groupBy(*parts, _RANGE).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*parts).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, _RANGE, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (
        ranged.join(offsets, on=[*parts, _RANGE], how="inner")
        .withColumn(out_col, (F.col("_off") + F.col("_pos")).cast("long"))
        .drop("_off", "_pos", _RANGE)
    )
