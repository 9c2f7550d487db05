"""Feed and messenger KPIs: daily snapshots, trailing-week series and day-over-day change.

``D`` is the observation day, ``as_of − 1``. Every stored row counts (repeats included) on
the calendar day of ``time``; ``action`` is compared exactly. The previous day is always
exactly ``D − 1`` (a day without rows has value 0), never the last earlier day with rows.

Each query scans only the days it needs: the day predicate is a range on the raw
timestamp, which Parquet receives as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import (
    DateLike,
    as_date,
    count_action,
    day_of,
    pct_change,
    restrict_days,
    safe_ratio,
)
from feedpulse.session import materialize


def observation_day(as_of: DateLike) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=1)


def _days(as_of: DateLike, days: int) -> tuple[dt.date, dt.date]:
    d = observation_day(as_of)
    return d - dt.timedelta(days=days - 1), d


def feed_daily(feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Per day with feed rows: ``dau, likes, views, unique_posts`` (posts touched by any action)."""
    rows = feed if start is None else restrict_days(feed, start, end)
    return rows.groupBy(day_of("time").alias("observation_date")).agg(
        F.count_distinct("user_id").alias("dau"),
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
        F.count_distinct("post_id").alias("unique_posts"),
    )


def feed_kpis(feed: DataFrame, as_of: DateLike, digits: int = 2) -> DataFrame:
    """Yesterday's snapshot; exactly one row even when ``D`` has no rows."""
    d = observation_day(as_of)
    agg = restrict_days(feed, d, d).agg(
        F.count_distinct("user_id").alias("dau"),
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
    )
    return agg.select(
        F.lit(d).alias("observation_date"),
        F.lit(as_date(as_of)).alias("report_date"),
        F.col("dau").cast("long").alias("dau"),
        F.col("likes").cast("long").alias("likes"),
        F.col("views").cast("long").alias("views"),
        F.bround(safe_ratio("likes", "views"), digits).alias("ctr"),
    )


def feed_kpi_series(feed: DataFrame, as_of: DateLike, days: int = 7, digits: int = 3) -> DataFrame:
    """One row per day of ``D − days + 1 … D`` that has feed rows."""
    start, end = _days(as_of, days)
    return feed_daily(feed, start, end).select(
        "observation_date",
        "dau",
        "likes",
        "views",
        F.bround(safe_ratio("likes", "views"), digits).alias("ctr"),
    ).orderBy("observation_date")


def feed_content_series(feed: DataFrame, as_of: DateLike, days: int = 7) -> DataFrame:
    start, end = _days(as_of, days)
    return feed_daily(feed, start, end).select("observation_date", "likes", "views", "unique_posts").orderBy("observation_date")


def _two_day(df: DataFrame, as_of: DateLike):
    d = observation_day(as_of)
    prev = d - dt.timedelta(days=1)
    return restrict_days(df, prev, d), day_of("time") == F.lit(d), day_of("time") == F.lit(prev), d


def feed_kpis_dod(feed: DataFrame, as_of: DateLike) -> DataFrame:
    """Likes, views and touched posts on ``D`` with percent change from ``D − 1`` (one two-day scan)."""
    rows, on_d, on_prev, d = _two_day(feed, as_of)
    like, view = F.col("action") == "like", F.col("action") == "view"
    agg = rows.agg(
        F.count_if(on_d & like).alias("likes"),
        F.count_if(on_prev & like).alias("_likes_prev"),
        F.count_if(on_d & view).alias("views"),
        F.count_if(on_prev & view).alias("_views_prev"),
        F.count_distinct(F.when(on_d, F.col("post_id"))).alias("unique_posts"),
        F.count_distinct(F.when(on_prev, F.col("post_id"))).alias("_posts_prev"),
    )
    return agg.select(
        F.lit(d).alias("observation_date"),
        F.lit(as_date(as_of)).alias("report_date"),
        F.col("likes").cast("long").alias("likes"),
        pct_change("likes", "_likes_prev").alias("likes_diff"),
        F.col("views").cast("long").alias("views"),
        pct_change("views", "_views_prev").alias("views_diff"),
        F.col("unique_posts").cast("long").alias("unique_posts"),
        pct_change("unique_posts", "_posts_prev").alias("post_diff"),
    )


def messenger_kpis_dod(messages: DataFrame, as_of: DateLike) -> DataFrame:
    """Distinct senders on ``D`` (labelled ``messages_sent``), their change, and the plain row count."""
    rows, on_d, on_prev, d = _two_day(messages, as_of)
    agg = rows.agg(
        F.count_distinct(F.when(on_d, F.col("user_id"))).alias("messages_sent"),
        F.count_distinct(F.when(on_prev, F.col("user_id"))).alias("_prev"),
        F.count_if(on_d).alias("message_count"),
    )
    return agg.select(
        F.lit(d).alias("observation_date"),
        F.lit(as_date(as_of)).alias("report_date"),
        F.col("messages_sent").cast("long").alias("messages_sent"),
        pct_change("messages_sent", "_prev").alias("messages_diff"),
        F.col("message_count").cast("long").alias("message_count"),
    )


def messenger_series(messages: DataFrame, as_of: DateLike, days: int = 7) -> DataFrame:
    start, end = _days(as_of, days)
    return (
        restrict_days(messages, start, end)
        .groupBy(day_of("time").alias("observation_date"))
        .agg(
            F.count_distinct("user_id").alias("messages_sent"),
            F.count(F.lit(1)).alias("message_count"),
        )
        .orderBy("observation_date")
    )


def senders(messages: DataFrame) -> DataFrame:
    """Everyone who sent a message, at any time, and the day of the first.

    A stored table of senders (``first_message_day`` per ``user_id``) may stand in for the message log
    here and in everything that asks only who sends: then no old messages are read.
    """
    if "first_message_day" in messages.columns:
        return messages.select("user_id", "first_message_day")
    return messages.groupBy("user_id").agg(F.min(day_of("time")).alias("first_message_day"))


def feed_user_days(feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Distinct ``(observation_date, user_id)`` of feed activity."""
    rows = feed if start is None else restrict_days(feed, start, end)
    return rows.select(day_of("time").alias("observation_date"), "user_id").distinct()


def cross_service_user_days(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Feed user-days of users who appear as a sender anywhere in the message log (any time).

    The feed side is reduced to distinct user-days before the semi join, so the join never
    sees more than one row per user and day.
    """
    return feed_user_days(feed, start, end).join(senders(messages), "user_id", "left_semi")


def cross_service_dau_dod(feed: DataFrame, messages: DataFrame, as_of: DateLike) -> DataFrame:
    d = observation_day(as_of)
    prev = d - dt.timedelta(days=1)
    ud = cross_service_user_days(feed, messages, prev, d)
    agg = ud.agg(
        F.count_if(F.col("observation_date") == F.lit(d)).alias("dau"),
        F.count_if(F.col("observation_date") == F.lit(prev)).alias("_prev"),
    )
    return agg.select(
        F.lit(d).alias("observation_date"),
        F.lit(as_date(as_of)).alias("report_date"),
        F.col("dau").cast("long").alias("dau"),
        pct_change("dau", "_prev").alias("dau_diff"),
    )


def cross_service_dau_series(feed: DataFrame, messages: DataFrame, as_of: DateLike, days: int = 7) -> DataFrame:
    start, end = _days(as_of, days)
    return (
        cross_service_user_days(feed, messages, start, end)
        .groupBy("observation_date")
        .agg(F.count(F.lit(1)).alias("dau"))
        .where(F.col("dau") > 0)
        .orderBy("observation_date")
    )


def cross_service_dau_no_lookahead(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per feed day: users whose first message came on or before that day, and their share."""
    ud = feed_user_days(feed).join(senders(messages), "user_id", "left")
    return ud.groupBy("observation_date").agg(
        F.count_if(F.col("first_message_day") <= F.col("observation_date")).alias("dau"),
        F.count(F.lit(1)).alias("feed_dau"),
    ).withColumn("share", safe_ratio("dau", "feed_dau"))


def kpi_dod_history(feed: DataFrame, messages: DataFrame, known_senders: DataFrame | None = None) -> DataFrame:
    """Every KPI for every day with a feed or message row, against exactly the previous calendar day."""
    fd = feed_daily(feed).select("observation_date", "likes", "views", "unique_posts")
    md = messages.groupBy(day_of("time").alias("observation_date")).agg(F.count_distinct("user_id").alias("senders"))
    xd = cross_service_user_days(feed, known_senders or messages).groupBy("observation_date").agg(F.count(F.lit(1)).alias("app_dau"))
    metrics = ["likes", "views", "unique_posts", "senders", "app_dau"]
    daily = materialize(
        fd.join(md, "observation_date", "full_outer")
        .join(xd, "observation_date", "left")
        .fillna(0, subset=metrics)
    )
    prev = daily.select(
        F.date_add("observation_date", 1).alias("observation_date"), *[F.col(m).alias(f"_prev_{m}") for m in metrics]
    )
    joined = daily.join(prev, "observation_date", "left")
    diff_names = {"likes": "likes_diff", "views": "views_diff", "unique_posts": "post_diff", "senders": "senders_diff", "app_dau": "app_dau_diff"}
    cols = [F.col("observation_date")]
    for m in metrics:
        cols.append(F.col(m).cast("long").alias(m))
        cols.append(pct_change(F.col(m), F.coalesce(F.col(f"_prev_{m}"), F.lit(0))).alias(diff_names[m]))
    return joined.select(*cols)
