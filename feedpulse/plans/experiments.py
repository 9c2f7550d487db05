"""A/B experiment analysis of CTR: units, six tests, histograms and verdicts.

A unit is one ``(exp_group, user_id)`` with a feed row dated inside the experiment's
period (both ends inclusive) and ``exp_group`` one of its arms; likes and views count rows
with that exact action, and ``ctr = likes / views`` (NULL without views). Arms take their
role (``control`` / ``treatment``) from the experiment registry.

Units carry ``experiment_id``, so every test runs for any number of experiments as one grouped
aggregation. Tests take ``paired`` units, one set for each control–treatment pair.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_action, day_of, restrict_days, safe_ratio
from feedpulse.functions.hashing import xxh64_bucket
from feedpulse.operators.bootstrap import bootstrap_difference, poisson_bootstrap, replicate_differences
from feedpulse.operators.describe import describe_by
from feedpulse.operators.histogram import shared_edge_histogram
from feedpulse.operators.mann_whitney import mann_whitney
from feedpulse.operators.ranks import mid_ranks
from feedpulse.operators.welch import welch_ttest
from feedpulse.session import materialize

SEGMENTS = ["os", "source", "gender", "country"]


@dataclass(frozen=True)
class Experiment:
    """One registered experiment: its arms by role and its period, both ends inclusive."""

    experiment_id: int
    controls: tuple[int, ...]
    treatments: tuple[int, ...]
    start: object
    end: object

    def _only(self, role: str, arms: tuple[int, ...]) -> int:
        if len(arms) != 1:
            raise ValueError(f"experiment {self.experiment_id} has {len(arms)} {role} arms {list(arms)}; this analysis compares one pair")
        return arms[0]

    @property
    def control(self) -> int:
        return self._only("control", self.controls)

    @property
    def treatment(self) -> int:
        return self._only("treatment", self.treatments)


def experiments_from_registry(registry: DataFrame, experiment_ids: Sequence[int] | None = None) -> list[Experiment]:
    """Experiment definitions (all arms by role, period) from the registry, which is configuration, not event data."""
    reg = registry if experiment_ids is None else registry.where(F.col("experiment_id").isin(list(experiment_ids)))
    arms = lambda role: F.sort_array(F.collect_set(F.when(F.col("role") == role, F.col("exp_group"))))
    rows = reg.groupBy("experiment_id").agg(
        arms("control").alias("controls"), arms("treatment").alias("treatments"),
        F.min("start_date").alias("start"), F.max("end_date").alias("end"),
    ).collect()
    out = [Experiment(r.experiment_id, tuple(r.controls), tuple(r.treatments), r.start, r.end) for r in rows]
    missing = set(experiment_ids or []) - {e.experiment_id for e in out}
    if missing:
        raise KeyError(f"experiments not in the registry: {sorted(missing)}")
    return sorted(out, key=lambda e: e.experiment_id)


def whole_period(experiments: Sequence[Experiment]) -> tuple[dt.date, dt.date]:
    """First and last day of all experiments; a range without days if there are none."""
    return min((e.start for e in experiments), default=dt.date(2000, 1, 2)), max((e.end for e in experiments), default=dt.date(2000, 1, 1))


def experiment_units(feed: DataFrame, experiments: Sequence[Experiment], segments: Sequence[str] = ()) -> DataFrame:
    """Units of all arms: ``experiment_id, exp_group, role, user_id, [segments…], likes, views, ctr``.

    The feed is read and aggregated once, however many experiments there are. For several
    experiments it is kept by day until each day is matched with the periods.
    """
    arms = [(e.experiment_id, a, role, e.start, e.end) for e in experiments
            for role, own in (("control", e.controls), ("treatment", e.treatments)) for a in own]
    schema = "experiment_id long, _arm int, role string, _start date, _end date"
    registry = feed.sparkSession.createDataFrame(arms, schema)
    rows = restrict_days(feed, *whole_period(experiments))
    rows = rows.where(F.col("exp_group").isin(sorted({a for _, a, *_ in arms})))
    by_day = [day_of("time").alias("_day")] if len(experiments) > 1 else []
    counted = rows.groupBy("exp_group", "user_id", *segments, *by_day).agg(
        count_action("like").alias("likes"), count_action("view").alias("views")
    )
    inside = F.col("exp_group") == F.col("_arm")
    if by_day:
        inside = inside & F.col("_day").between(F.col("_start"), F.col("_end"))
    units = counted.join(registry, inside)
    keys = ["experiment_id", "exp_group", "role", "user_id", *segments]
    if by_day:
        units = units.groupBy(*keys).agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    return units.select(
        *keys, F.col("likes").cast("long").alias("likes"), F.col("views").cast("long").alias("views"),
        safe_ratio("likes", "views").alias("ctr"),
    )


def paired(units: DataFrame, experiments: Sequence[Experiment]) -> DataFrame:
    """Units for tests: each control–treatment pair of an experiment gets its own rows, named by ``control`` and ``treatment``.

    A pair without units keeps one row without a role or values, so that every test reports it.
    """
    pairs = [(e.experiment_id, c, t) for e in experiments for c in e.controls for t in e.treatments]
    named = units.sparkSession.createDataFrame(pairs, "_experiment long, control int, treatment int")
    own = (F.col("_experiment") == F.col("experiment_id")) & F.col("exp_group").isin(F.col("control"), F.col("treatment"))
    return named.join(units, own, "left").withColumn("experiment_id", F.col("_experiment")).drop("_experiment")


def welch_by_role(units: DataFrame, value_col: str, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Welch test of ``value_col`` control vs treatment per group, with the arm numbers."""
    res = welch_ttest(units, value_col, "role", "control", "treatment", [*by, "control", "treatment"])
    return res.select(
        *by, F.col("control").cast("int"), F.col("treatment").cast("int"),
        F.col("n_control").cast("long"), F.col("n_treatment").cast("long"),
        "mean_control", "mean_treatment", "t", "df", "p_value",
    )


def mann_whitney_by_role(units: DataFrame, value_col: str, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    keys = [*by, "control", "treatment"]
    res = units.select(*keys).distinct().join(mann_whitney(units, value_col, "role", "control", "treatment", keys), keys, "left")
    return res.select(
        *by, F.col("control").cast("int"), F.col("treatment").cast("int"),
        F.coalesce(F.col("n_control"), F.lit(0)).cast("long").alias("n_control"),
        F.coalesce(F.col("n_treatment"), F.lit(0)).cast("long").alias("n_treatment"),
        "u", "z", "p_value",
    )


def segment_units(units_seg: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """One row per unit and segment dimension: ``dimension, dimension_value`` (NULL its own value)."""
    entries = [F.struct(F.lit(s).alias("dimension"), F.col(s).cast("string").alias("dimension_value")) for s in segments]
    return units_seg.withColumn("_d", F.explode(F.array(*entries))).select(
        "*", F.col("_d.dimension").alias("dimension"), F.col("_d.dimension_value").alias("dimension_value")
    ).drop("_d")


def welch_by_segment(units_seg: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    return welch_by_role(segment_units(units_seg, segments), "ctr", ("experiment_id", "dimension", "dimension_value"))


def arm_pooled(units: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Per arm: pooled CTR ``Σ likes / Σ views`` (units without views still add to the sums)."""
    return units.groupBy(*by, "exp_group").agg(
        F.sum("likes").alias("_arm_likes"), F.sum("views").alias("_arm_views")
    ).withColumn("arm_ctr", safe_ratio("_arm_likes", "_arm_views"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """``(likes + α·g) / (views + α)`` with ``g`` the unit's own arm's pooled CTR."""
    pooled = arm_pooled(units, by).select(*by, "exp_group", "arm_ctr")
    a = F.lit(float(alpha))
    return units.join(F.broadcast(pooled), [*by, "exp_group"], "left").withColumn(
        "smoothed_ctr", safe_ratio(F.col("likes") + a * F.col("arm_ctr"), F.col("views") + a)
    ).drop("arm_ctr")


def pooled_ctr_by_arm(units: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    return units.groupBy(*by, "exp_group").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
        F.avg("ctr").alias("mean_user_ctr"),
        F.count("ctr").alias("ctr_users"),
    ).select(
        *by, "exp_group", F.col("users").cast("long"), "likes", "views",
        safe_ratio("likes", "views").alias("pooled_ctr"), "mean_user_ctr", F.col("ctr_users").cast("long"),
    )


def bucket_ctr(units: DataFrame, buckets: int = 50, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Users hashed into ``buckets`` by XXH64 (seed 0) of ``user_id``; pooled CTR per arm and bucket."""
    pair = [c for c in ("control", "treatment") if c in units.columns]
    return (
        units.withColumn("bucket", xxh64_bucket("user_id", buckets))
        .groupBy(*by, "exp_group", "role", *pair, "bucket")
        .agg(
            F.count(F.lit(1)).cast("long").alias("users"),
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
        .withColumn("bucket_ctr", safe_ratio("likes", "views"))
    )


def bucket_arm_means(buckets: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    return buckets.groupBy(*by, "exp_group").agg(
        F.count("bucket_ctr").cast("long").alias("buckets"),
        F.avg("bucket_ctr").alias("mean_bucket_ctr"),
        safe_ratio(F.sum("likes"), F.sum("views")).alias("pooled_ctr"),
    )


def arm_summary(units: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    return describe_by(units, ["likes", "views", "ctr"], [*by, "exp_group"])


def ctr_histogram(units: DataFrame, bins: int = 50, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    return shared_edge_histogram(units, "ctr", [*by, "exp_group"], bins=bins)


def ctr_segment_histogram(units_seg: DataFrame, bins: int = 50, segments: Sequence[str] = SEGMENTS,
                          by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    long = segment_units(units_seg, segments)
    return shared_edge_histogram(long, "ctr", [*by, "exp_group", "dimension", "dimension_value"], bins=bins)


def smoothed_ctr_histogram(units: DataFrame, alpha: float = 5.0, bins: int = 50,
                           by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    sm = smoothed_ctr(units, alpha, by)
    long = sm.select(
        *by, "exp_group",
        F.explode(F.array(
            F.struct(F.lit("raw").alias("kind"), F.col("ctr").alias("value")),
            F.struct(F.lit("smoothed").alias("kind"), F.col("smoothed_ctr").alias("value")),
        )).alias("_k"),
    ).select(*by, "exp_group", "_k.kind", "_k.value")
    return shared_edge_histogram(long, "value", [*by, "exp_group", "kind"], bins=bins)


def bootstrap_replicates(units: DataFrame, replicates: int = 2000, seed: int = 7,
                         by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Poisson bootstrap of each arm's pooled CTR: one row per (experiment, role, arm, replicate)."""
    return poisson_bootstrap(units, arm_col="exp_group", replicates=replicates, seed=seed, by=[*by, "role"])


def bootstrap_summary(reps: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    return bootstrap_difference(reps, "control", "treatment", arm_col="role", by=by)


def bootstrap_histogram(reps: DataFrame, bins: int = 50, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Histograms of replicate CTR per arm and of the per-replicate differences.

    Each series gets its own edges over its observed range (``series`` = ``'control'``,
    ``'treatment'`` or ``'difference'``).
    """
    arms = reps.select(*by, F.col("role").alias("series"), F.col("ctr").alias("value"))
    diffs = replicate_differences(reps, "control", "treatment", arm_col="role", by=by).select(
        *by, F.lit("difference").alias("series"), F.col("diff").alias("value")
    )
    long = arms.unionByName(diffs)
    bounds = long.groupBy(*by, "series").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = (
        long.where(F.col("value").isNotNull())
        .join(F.broadcast(bounds), [*by, "series"])
        .withColumn(
            "bin",
            F.when(F.col("value") >= F.col("_hi"), F.lit(bins - 1)).otherwise(
                F.coalesce(F.floor(F.try_divide(F.col("value") - F.col("_lo"), w)).cast("int"), F.lit(0))
            ),
        )
        .groupBy(*by, "series", "bin", "_lo", "_hi")
        .agg(F.count(F.lit(1)).cast("long").alias("replicates"))
    )
    return binned.select(
        *by, "series", "bin",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("bin") / F.lit(float(bins))).alias("bin_low"),
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
        "replicates",
    )


def ctr_midranks(units: DataFrame, by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    return mid_ranks(units.select(*by, "exp_group", "user_id", "ctr"), "ctr", list(by))


TEST_NAMES = ["welch_ctr", "welch_smoothed_ctr", "mann_whitney_ctr", "welch_bucket_ctr", "mann_whitney_bucket_ctr"]


def deterministic_tests(units: DataFrame, alpha: float = 0.05, smoothing: float = 5.0, buckets: int = 50,
                        by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """The five deterministic CTR tests per experiment, with a reject flag at ``alpha``."""
    by = list(by)

    def shape(df: DataFrame, test: str, stat: str) -> DataFrame:
        return df.select(
            *by, F.lit(test).alias("test"), "n_control", "n_treatment",
            F.col(stat).alias("statistic"), "p_value",
        )

    sm = smoothed_ctr(units, smoothing, by)
    bk = materialize(bucket_ctr(units, buckets, by))  # two tests read it; hash the units once
    parts = [
        shape(welch_by_role(units, "ctr", by), "welch_ctr", "t"),
        shape(welch_by_role(sm, "smoothed_ctr", by), "welch_smoothed_ctr", "t"),
        shape(mann_whitney_by_role(units, "ctr", by), "mann_whitney_ctr", "u"),
        shape(welch_by_role(bk, "bucket_ctr", by), "welch_bucket_ctr", "t"),
        shape(mann_whitney_by_role(bk, "bucket_ctr", by), "mann_whitney_bucket_ctr", "u"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("reject", F.when(F.col("p_value").isNotNull(), F.col("p_value") <= F.lit(alpha)))


def ab_verdicts(units: DataFrame, alpha: float = 0.05, replicates: int = 2000, seed: int = 7,
                by: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Six tests with a reject-or-keep verdict: the five deterministic ones and the bootstrap interval."""
    by = list(by)
    det = deterministic_tests(units, alpha, by=by).select(
        *by, "test", "statistic", "p_value",
        F.lit(None).cast("double").alias("ci_low"), F.lit(None).cast("double").alias("ci_high"), "reject",
    )
    boot = bootstrap_summary(bootstrap_replicates(units, replicates, seed, by), by).select(
        *by, F.lit("bootstrap_ctr").alias("test"),
        F.lit(None).cast("double").alias("statistic"), F.lit(None).cast("double").alias("p_value"),
        "ci_low", "ci_high",
        F.when(F.col("ci_low").isNotNull(), (F.col("ci_low") > 0) | (F.col("ci_high") < 0)).alias("reject"),
    )
    return det.unionByName(boot)


def experiment_plan(feed: DataFrame, last_day: dt.date, lengths: Sequence[int] = (7, 14, 21, 28), arm_share: float = 0.2,
                    alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """The smallest change of CTR, likes and views per user that a test of each length would detect.

    Judged by the users of the last ``lengths`` days up to ``last_day``, for a two-sided test of two
    arms that each get ``arm_share`` of them. The feed is read once, for the longest length.
    """
    normal = NormalDist()
    effect = round(normal.inv_cdf(1 - alpha / 2) + normal.inv_cdf(power), 6)
    age = F.datediff(F.lit(last_day), day_of("time"))
    sums = [
        F.struct(
            F.lit(d).alias("days"), F.count_if(age < d).alias("rows"),
            F.count_if((age < d) & (F.col("action") == "like")).cast("double").alias("likes"),
            F.count_if((age < d) & (F.col("action") == "view")).cast("double").alias("views"),
        )
        for d in lengths
    ]
    per_user = restrict_days(feed, last_day - dt.timedelta(days=max(lengths) - 1), last_day).groupBy("user_id").agg(F.array(*sums).alias("_s"))
    units = per_user.select(F.inline("_s")).where("rows > 0").withColumn("ctr", safe_ratio("likes", "views"))
    metrics = ["ctr", "likes", "views"]
    found = units.unpivot(["days"], metrics, "metric", "value").groupBy("days", "metric").agg(
        F.count("value").alias("users"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    grid = feed.sparkSession.createDataFrame([(d, m) for d in lengths for m in metrics], "days int, metric string")
    users = F.coalesce("users", F.lit(0)).cast("long")
    change = F.lit(effect) * F.col("std") * F.sqrt(F.try_divide(F.lit(2.0), F.col("arm_users")))
    return (
        grid.join(found, ["days", "metric"], "left")
        .select("days", "metric", users.alias("users"), "mean", "std", (users * F.lit(arm_share)).alias("arm_users"))
        .withColumn("detectable_change", change)
        .withColumn("detectable_percent", F.try_divide(F.col("detectable_change") * 100.0, F.col("mean")))
    )
