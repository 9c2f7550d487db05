"""Watching the app and its experiments: metric alerts, traffic-split checks and guardrail metrics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_action, day_of, restrict_days
from feedpulse.functions.stats import chi_square_upper_p
from feedpulse.plans.experiments import Experiment, paired, welch_by_role, whole_period
from feedpulse.session import materialize

ALERT_METRICS = ["active_users", "views", "likes", "messages"]
GUARDRAILS = ["active_days", "views", "likes", "messages_sent", "returned"]
_SLOT = "15 minutes"


def metric_alerts(feed: DataFrame, messages: DataFrame, k: float = 3.0) -> DataFrame:
    """15-minute intervals whose value lies more than ``k`` quartile ranges outside the quartiles of the
    same time of day on the seven days before. Intervals without rows count as 0, so outages show."""
    start = F.window("time", _SLOT)["start"].alias("window_start")
    users = feed.groupBy(start, "user_id").agg(count_action("view").alias("views"), count_action("like").alias("likes"))
    of_feed = users.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )
    of_messages = messages.groupBy(start).agg(F.count(F.lit(1)).alias("messages"))
    seen = materialize(of_feed.join(of_messages, "window_start", "full_outer"))
    bounds = seen.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    every = F.sequence(day_of("lo").cast("timestamp_ntz"), F.col("hi"), F.expr(f"INTERVAL {_SLOT}"))
    whole = bounds.select(F.explode(every).alias("window_start")).join(seen, "window_start", "left").fillna(0, ALERT_METRICS)
    values = whole.unpivot("window_start", ALERT_METRICS, "metric", "value")
    # every interval has a row, so the seven rows before at this time of day are the seven days before
    same_time = Window.partitionBy("metric", F.date_format("window_start", "HH:mm")).orderBy("window_start").rowsBetween(-7, -1)
    judged = values.withColumn("_week", F.sort_array(F.collect_list("value").over(same_time))).where(F.size("_week") == 7)
    middle = lambda i: (F.col("_week")[i] + F.col("_week")[i + 1]) / 2.0
    spread = k * (middle(4) - middle(1))
    return (
        judged.select("metric", "window_start", "value", (middle(1) - spread).alias("lower"), (middle(4) + spread).alias("upper"))
        .where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
    )


def experiment_srm_check(feed: DataFrame, registry: DataFrame, traffic: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Each experiment's arm sizes against its planned traffic split, by a chi-square test over its arms."""
    arms = registry.join(traffic, ["experiment_id", "exp_group"]).select(
        "experiment_id", "exp_group", "planned_share", "start_date", "end_date"
    )
    period = arms.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    rows = feed if period.lo is None else restrict_days(feed, period.lo, period.hi)
    days = rows.select(F.col("exp_group").alias("_arm"), "user_id", day_of("time").alias("_day")).distinct()
    inside = (F.col("exp_group") == F.col("_arm")) & F.col("_day").between(F.col("start_date"), F.col("end_date"))
    found = arms.join(days, inside).groupBy("experiment_id", "exp_group").agg(F.count_distinct("user_id").alias("users"))
    sized = arms.join(found, ["experiment_id", "exp_group"], "left").fillna(0, ["users"])
    whole = Window.partitionBy("experiment_id")
    share = F.col("planned_share")
    usable = F.coalesce((share > 0) & (share < float("inf")), F.lit(False))
    split = F.when(F.min(usable).over(whole), share / F.sum(share).over(whole))
    expected = sized.withColumn("expected_users", F.sum("users").over(whole) * split)
    testable = (F.count(F.lit(1)).over(whole) > 1) & (F.sum("users").over(whole) > 0) & F.min(usable).over(whole)
    off = F.col("users") - F.col("expected_users")
    tested = expected.withColumn("chi_square", F.when(testable, F.sum(off * off / F.nullif("expected_users", F.lit(0.0))).over(whole)))
    p = tested.withColumn("_df", F.count(F.lit(1)).over(whole) - 1).withColumn("p_value", chi_square_upper_p(F.col("chi_square"), F.col("_df")))
    return p.select(
        "experiment_id", "exp_group", "planned_share", "users", "expected_users", "chi_square", "p_value",
        (F.col("p_value") > alpha).alias("passed"),
    )


def experiment_guardrails(feed: DataFrame, messages: DataFrame, experiments: Sequence[Experiment], alpha: float = 0.05,
                          return_days: int = 7) -> DataFrame:
    """Activity, messaging and return of users, treatment against control, for each pair of arms of each experiment."""
    spark = feed.sparkSession
    first, last = whole_period(experiments)
    one = dt.timedelta(days=1)
    days_of = lambda start, n: [start + i * one for i in range(n)]
    # experiments by day: both logs meet them on equal days
    running = [(e.experiment_id, d) for e in experiments for d in days_of(e.start, (e.end - e.start).days + 1)]
    after = [(e.experiment_id, d) for e in experiments for d in days_of(e.end + one, return_days)]
    arms = [(e.experiment_id, a, role) for e in experiments for role, own in (("control", e.controls), ("treatment", e.treatments)) for a in own]
    calendar = lambda days: spark.createDataFrame(days, "experiment_id long, day date")

    active = materialize(
        restrict_days(feed, first, last + return_days * one).groupBy("exp_group", "user_id", day_of("time").alias("day"))
        .agg(count_action("view").alias("views"), count_action("like").alias("likes"))
    )
    units = (
        active.join(calendar(running), "day")
        .join(spark.createDataFrame(arms, "experiment_id long, exp_group int, role string"), ["experiment_id", "exp_group"])
        .groupBy("experiment_id", "exp_group", "role", "user_id")
        .agg(F.count(F.lit(1)).alias("active_days"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    )
    returned = active.join(calendar(after), "day").select("experiment_id", "user_id", F.lit(1).alias("returned")).distinct()
    sent = (
        restrict_days(messages, first, last).where(F.col("receiver_id").isNotNull())
        .groupBy("user_id", day_of("time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
        .join(calendar(running), "day").groupBy("experiment_id", "user_id").agg(F.sum("n").alias("messages_sent"))
    )
    keys = ["experiment_id", "user_id"]
    whole = units.join(returned, keys, "left").join(sent, keys, "left").fillna(0, GUARDRAILS)
    sides = paired(whole, experiments).select("experiment_id", "control", "treatment", "role", *(F.col(m).cast("double") for m in GUARDRAILS))
    values = sides.unpivot(["experiment_id", "control", "treatment", "role"], GUARDRAILS, "metric", "value")
    tests = welch_by_role(values, "value", ("experiment_id", "metric"))
    return tests.select(
        "experiment_id", "control", "treatment", "metric", "n_control", "n_treatment", "mean_control", "mean_treatment",
        "t", "df", "p_value", (F.col("p_value") <= alpha).alias("reject"),
    )
