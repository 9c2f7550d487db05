"""Poisson bootstrap of a pooled ratio, with one draw for all units that look alike.

A unit's weight in a replicate is Poisson(1). Units with equal likes and views only ever enter the
sums together, and the weights of n such units add up to a Poisson(n) draw: so each distinct pair
of values takes one draw a replicate, however many units there are. The draws come from a random
stream that is keyed by seed, arm and pair, so they don't depend on partitioning, and a retried task
draws the same numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import safe_ratio


def poisson_bootstrap(
    units: DataFrame,
    *,
    arm_col: str = "exp_group",
    num_col: str = "likes",
    den_col: str = "views",
    replicates: int = 2000,
    seed: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per ``(by…, arm, replicate)``: ``ctr = Σ w·num / Σ w·den`` (NULL when Σ w·den is 0).

    ``num`` and ``den`` are whole numbers; null counts as 0.
    """
    keys = [*by, arm_col]
    spark = units.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pair = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(f"_{i}") for i, c in enumerate((num_col, den_col))]
    alike = units.select(*keys, *pair).groupBy(*keys, "_0", "_1").agg(F.count(F.lit(1)).alias("_n"))
    # few and small rows, but each takes thousands of draws: deal them out
    alike = alike.withColumn("_stream", F.xxhash64(F.lit(int(seed)), *keys, "_0", "_1")).repartition(tasks, "_stream")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros((2, replicates), np.int64))
        types = []
        for batch in batches:
            types = batch.schema.types[: len(keys)]
            for *key, num, den, n, stream in zip(*(c.to_pylist() for c in batch.columns)):
                weights = np.random.Generator(np.random.Philox(key=stream % 2**64)).poisson(n, replicates)
                sums[tuple(key)] += np.outer((num, den), weights)
        if sums:
            columns = [pa.array(c, t) for c, t in zip(zip(*sums), types)]
            totals = [pa.array([list(x[i]) for x in sums.values()], pa.list_(pa.int64())) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*columns, *totals], [*keys, "_num", "_den"])

    several = T.ArrayType(T.LongType())
    schema = T.StructType([*(alike.schema[k] for k in keys), T.StructField("_num", several), T.StructField("_den", several)])
    drawn = alike.mapInArrow(draw, schema).select(*keys, F.posexplode(F.arrays_zip("_num", "_den")).alias("_place", "_sums"))
    return drawn.groupBy(*keys, "_place").agg(F.sum("_sums._num").alias("_num"), F.sum("_sums._den").alias("_den")).select(
        *keys, (F.col("_place") + 1).alias("replicate"), safe_ratio("_num", "_den").alias("ctr")
    )


def bootstrap_difference(
    replicates: DataFrame,
    control,
    treatment,
    *,
    arm_col: str = "exp_group",
    by: Sequence[str] = (),
    value_col: str = "ctr",
) -> DataFrame:
    """Per replicate ``treatment − control``, summarised per ``by`` group.

    Output: ``replicates, diff_mean, diff_sd, ci_low, ci_high, diff_min, diff_max,
    share_positive``; the interval is the 2.5 % and 97.5 % percentiles.
    """
    diffs = replicate_differences(replicates, control, treatment, arm_col=arm_col, by=by, value_col=value_col)
    return diffs.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("replicates"),
        F.avg("diff").alias("diff_mean"),
        F.stddev_samp("diff").alias("diff_sd"),
        F.percentile(F.col("diff"), F.lit(0.025)).alias("ci_low"),
        F.percentile(F.col("diff"), F.lit(0.975)).alias("ci_high"),
        F.min("diff").alias("diff_min"),
        F.max("diff").alias("diff_max"),
        F.avg(F.when(F.col("diff").isNotNull(), (F.col("diff") > 0).cast("double"))).alias("share_positive"),
    )


def replicate_differences(
    replicates: DataFrame, control, treatment, *, arm_col: str = "exp_group", by: Sequence[str] = (), value_col: str = "ctr"
) -> DataFrame:
    """One row per replicate with ``diff = treatment − control``."""
    arm = F.col(arm_col)
    return (
        replicates.where(arm.isin(control, treatment))
        .groupBy(*by, "replicate")
        .agg(
            (F.max(F.when(arm == F.lit(treatment), F.col(value_col)))
             - F.max(F.when(arm == F.lit(control), F.col(value_col)))).alias("diff")
        )
    )
