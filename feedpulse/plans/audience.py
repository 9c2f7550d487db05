"""Audience analyses behind the dashboards: overview by grain, intraday, service overlap,
retention by source, campaign cohort quality, DAU drop by segment and weekly audience.

All of them first reduce events to distinct user-days (or user-weeks), which are orders of
magnitude smaller than the logs, and work from there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, as_date, count_action, day_of, restrict_days, safe_ratio
from feedpulse.plans import users
from feedpulse.plans.slices import attribute_maxima
from feedpulse.session import materialize


def monday_of(day: F.Column) -> F.Column:
    """The Monday starting the week of a date (``dayofweek``: Sunday = 1 … Saturday = 7)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def feed_overview(feed: DataFrame) -> DataFrame:
    """Per grain (``day``, ``week``, ``month``) and period: active users, views, likes, CTR, touched posts.

    Events are first reduced to user-days and post-days; each grain then aggregates those,
    so the largest table is read once and never expanded.
    """
    day = day_of("time")
    user_days = feed.groupBy(day.alias("d"), "user_id").agg(
        count_action("like").alias("likes"), count_action("view").alias("views")
    )
    post_days = feed.select(day.alias("d"), "post_id").distinct()

    def grains(df: DataFrame) -> DataFrame:
        d = F.col("d")
        return df.withColumn(
            "_g",
            F.explode(F.array(
                F.struct(F.lit("day").alias("grain"), d.alias("period_start")),
                F.struct(F.lit("week").alias("grain"), monday_of(d).alias("period_start")),
                F.struct(F.lit("month").alias("grain"), F.trunc(d, "month").alias("period_start")),
            )),
        ).select("*", F.col("_g.grain").alias("grain"), F.col("_g.period_start").alias("period_start")).drop("_g")

    users = grains(user_days).groupBy("grain", "period_start").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.sum("views").cast("long").alias("views"),
        F.sum("likes").cast("long").alias("likes"),
    )
    posts = grains(post_days).groupBy("grain", "period_start").agg(F.count_distinct("post_id").alias("unique_posts"))
    return users.join(posts, ["grain", "period_start"], "inner").select(
        "grain", "period_start", F.col("active_users").cast("long"), "views", "likes",
        safe_ratio("likes", "views").alias("ctr"), F.col("unique_posts").cast("long"),
    )


def feed_intraday(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """Feed metrics per tumbling interval aligned to midnight (an event on a boundary opens the next interval)."""
    w = F.window(F.col("time"), f"{minutes} minutes")
    return feed.groupBy(w.alias("w")).agg(
        F.count_distinct("user_id").alias("active_users"),
        count_action("view").alias("views"),
        count_action("like").alias("likes"),
        F.count_distinct("post_id").alias("unique_posts"),
    ).select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        F.col("active_users").cast("long"), F.col("views").cast("long"), F.col("likes").cast("long"),
        safe_ratio("likes", "views").alias("ctr"), F.col("unique_posts").cast("long"),
    )


def service_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: users of the feed only, of the messenger only (as senders), of both, and in total."""
    f = feed.select(day_of("time").alias("event_date"), "user_id").distinct().withColumn("_f", F.lit(True))
    m = messages.select(day_of("time").alias("event_date"), "user_id").distinct().withColumn("_m", F.lit(True))
    both = f.join(m, ["event_date", "user_id"], "full_outer")
    agg = both.groupBy("event_date").agg(
        F.count_if(F.col("_f").isNotNull() & F.col("_m").isNull()).alias("feed_only"),
        F.count_if(F.col("_f").isNull() & F.col("_m").isNotNull()).alias("messenger_only"),
        F.count_if(F.col("_f").isNotNull() & F.col("_m").isNotNull()).alias("both"),
    )
    return agg.select(
        "event_date", *[F.col(c).cast("long").alias(c) for c in ["feed_only", "messenger_only", "both"]],
        (F.col("feed_only") + F.col("messenger_only") + F.col("both")).cast("long").alias("total"),
    )


def _first_days(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("user_id").agg(F.min("day").alias("first_day"))


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Share of each first-day cohort, by the cohort day's source, active exactly ``k`` days later.

    A user's active days are gathered in one row, so no user-days are joined with each other.
    """
    per_day = attribute_maxima(feed.withColumn("day", day_of("time")), ["day", "user_id"], ["source"])
    per_user = per_day.groupBy("user_id").agg(
        F.min("day").alias("cohort_date"), F.min_by("source", "day").alias("source"), F.collect_list("day").alias("days")
    )
    active = materialize(  # a few rows a cohort
        per_user.select("source", "cohort_date", F.explode("days").alias("day"))
        .groupBy("source", "cohort_date", F.datediff("day", "cohort_date").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    last_day = active.select(F.max(F.expr("date_add(cohort_date, day_number)"))).scalar()
    sizes = active.where("day_number = 0").select("source", "cohort_date", F.col("retained").alias("cohort_size"))
    grid = sizes.withColumn(
        "day_number", F.explode(F.sequence(F.lit(0), F.datediff(last_day, F.col("cohort_date"))))
    )
    keys = [F.col("g.source").eqNullSafe(F.col("a.source")), F.col("g.cohort_date") == F.col("a.cohort_date"),
            F.col("g.day_number") == F.col("a.day_number")]
    return grid.alias("g").join(active.alias("a"), keys, "left").select(
        F.col("g.source").alias("source"), F.col("g.cohort_date").alias("cohort_date"),
        F.col("g.day_number").cast("int").alias("day_number"),
        F.col("g.cohort_size").cast("long").alias("cohort_size"),
        F.coalesce(F.col("a.retained"), F.lit(0)).cast("long").alias("retained"),
        safe_ratio(F.coalesce(F.col("a.retained"), F.lit(0)), F.col("g.cohort_size")).alias("retention"),
    )


def cohort_quality(feed: DataFrame, campaign_source: str, start: DateLike, end: DateLike,
                   target_country: str | None = None) -> DataFrame:
    """Size, day-1 / day-7 retention and first-week CTR of a campaign's cohort against all other users."""
    day = day_of("time")
    per_day = materialize(feed.groupBy(day.alias("day"), "user_id").agg(
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
        F.max((F.col("source") == F.lit(campaign_source)).cast("int")).alias("_has_source"),
        (F.max((F.col("country") == F.lit(target_country)).cast("int")) if target_country is not None
         else F.lit(1)).alias("_has_country"),
    ))
    first = _first_days(per_day.select("day", "user_id"))
    last_day = per_day.select(F.max("day")).scalar()
    s, e = as_date(start), as_date(end)
    first_row = per_day.join(first, "user_id").where(F.col("day") == F.col("first_day"))
    members = first_row.select(
        "user_id", "first_day",
        F.when(
            F.col("first_day").between(F.lit(s), F.lit(e))
            & (F.coalesce(F.col("_has_source"), F.lit(0)) == 1)
            & (F.coalesce(F.col("_has_country"), F.lit(0)) == 1),
            F.lit("campaign"),
        ).otherwise(F.lit("other")).alias("cohort"),
    )
    k = F.datediff(F.col("day"), F.col("first_day"))
    per_user = per_day.join(members, "user_id").groupBy("user_id", "cohort", "first_day").agg(
        F.max((k == 1).cast("int")).alias("_d1"),
        F.max((k == 7).cast("int")).alias("_d7"),
        F.sum(F.when((k >= 0) & (k <= 6), F.col("likes")).otherwise(0)).alias("_likes"),
        F.sum(F.when((k >= 0) & (k <= 6), F.col("views")).otherwise(0)).alias("_views"),
    )
    elig1 = F.date_add(F.col("first_day"), 1) <= last_day
    elig7 = F.date_add(F.col("first_day"), 7) <= last_day
    out = per_user.groupBy("cohort").agg(
        F.count(F.lit(1)).cast("long").alias("users"),
        F.try_divide(F.count_if(elig1 & (F.col("_d1") == 1)).cast("double"), F.count_if(elig1).cast("double")).alias("d1_retention"),
        F.try_divide(F.count_if(elig7 & (F.col("_d7") == 1)).cast("double"), F.count_if(elig7).cast("double")).alias("d7_retention"),
        safe_ratio(F.sum("_likes"), F.sum("_views")).alias("ctr"),
    )
    cohorts = feed.sparkSession.createDataFrame([("campaign",), ("other",)], "cohort string")
    return cohorts.join(out, "cohort", "left").fillna(0, ["users"])


AUDIENCE_DIMENSIONS = ["os", "source", "country", "gender", "age"]


def audience_drop(feed: DataFrame, day: DateLike, dims: Sequence[str] = AUDIENCE_DIMENSIONS,
                  baseline_days: int = 7) -> DataFrame:
    """Per segment value: DAU on ``day`` against its trailing mean over the previous ``baseline_days`` days."""
    x = as_date(day)
    start = x - dt.timedelta(days=baseline_days)
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dims]
    seg_days = (
        restrict_days(feed, start, x)
        .select(day_of("time").alias("day"), "user_id", *dims)
        .distinct()  # user-days, not events, are spread over the dimensions
        .select("day", "user_id", F.explode(F.array(*entries)).alias("_d"))
        .select("day", "user_id", "_d.dimension", "_d.dimension_value")
        .distinct()
        .groupBy("day", "dimension", "dimension_value")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    on_x = F.col("day") == F.lit(x)
    agg = seg_days.groupBy("dimension", "dimension_value").agg(
        F.sum(F.when(on_x, F.col("users")).otherwise(0)).cast("long").alias("dau"),
        F.sum(F.when(~on_x, F.col("users")).otherwise(0)).alias("_before"),
    )
    # ranked by whole numbers: equal losses must not differ in a last binary digit
    rank = F.rank().over(Window.partitionBy("dimension").orderBy((F.col("_before") - baseline_days * F.col("dau")).desc()))
    baseline = F.col("_before").cast("double") / F.lit(float(baseline_days))
    return agg.select(
        "dimension", "dimension_value", "dau", baseline.alias("baseline_dau"),
        (baseline - F.col("dau").cast("double")).alias("loss"), rank.cast("int").alias("loss_rank"),
    )


def weekly_audience(activity: DataFrame) -> DataFrame:
    """Per Monday week: new users (first active week), old users (seen earlier) and gone users (active last week only).

    ``activity`` holds a bit for each day on which a user was active (``users.activity``), so each
    user's weeks come from their own rows: no user-weeks are joined with each other.
    """
    weeks = F.array_sort(F.array_distinct(F.transform(users.active_days(), monday_of)))
    per_user = activity.groupBy("user_id").agg(F.collect_list(F.struct("block", "days")).alias("blocks")).select(weeks.alias("weeks"))
    week = lambda w: F.struct(
        w.alias("week_start"),
        (w == F.get("weeks", F.lit(0))).alias("new"),
        (~F.array_contains("weeks", F.date_add(w, 7))).alias("last"),
    )
    counts = materialize(  # one row a week
        per_user.select(F.inline(F.transform("weeks", week))).groupBy("week_start")
        .agg(F.count_if("new").alias("new_users"), F.count_if(~F.col("new")).alias("old_users"), F.count_if("last").alias("last_users"))
    )
    gone = counts.select(F.date_add("week_start", 7).alias("week_start"), F.col("last_users").alias("gone_users"))
    bounds = counts.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (
        grid.join(counts, "week_start", "left")
        .join(gone, "week_start", "left")
        .select(
            "week_start",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["new_users", "old_users", "gone_users"]],
        )
    )
