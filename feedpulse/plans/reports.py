"""The daily feed report and the whole-app report, plus the long-format data of their charts.

A report is one row: the figures of ``D`` with day-over-day change, the first and last day
with feed rows in the trailing week, and a ready-to-send text. The charts' data is a
long table ``(report, metric, observation_date, value)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, as_date, day_of, restrict_days, safe_ratio
from feedpulse.plans import kpis
from feedpulse.session import materialize

DATE_FMT = "dd/MM/yyyy"


def _fmt(c) -> F.Column:
    return F.coalesce(F.date_format(c, DATE_FMT), F.lit("n/a"))


def _num(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("n/a"))


def feed_report(feed: DataFrame, as_of: DateLike, days: int = 7) -> DataFrame:
    """One row per report date, computed in a single scan of the trailing week."""
    d = kpis.observation_day(as_of)
    start = d - dt.timedelta(days=days - 1)
    day = day_of("time")
    on_d = day == F.lit(d)
    agg = restrict_days(feed, start, d).agg(
        F.count_distinct(F.when(on_d, F.col("user_id"))).alias("dau"),
        F.count_if(on_d & (F.col("action") == "like")).alias("likes"),
        F.count_if(on_d & (F.col("action") == "view")).alias("views"),
        F.min(day).alias("period_start"),
        F.max(day).alias("period_end"),
    )
    out = agg.select(
        F.lit(as_date(as_of)).alias("report_date"),
        F.lit(d).alias("observation_date"),
        F.col("dau").cast("long").alias("dau"),
        F.col("likes").cast("long").alias("likes"),
        F.col("views").cast("long").alias("views"),
        F.bround(safe_ratio("likes", "views"), 2).alias("ctr"),
        "period_start",
        "period_end",
    )
    text = F.concat(
        F.lit("Feed report for "), _fmt(F.col("observation_date")),
        F.lit(" (sent "), _fmt(F.col("report_date")), F.lit("): DAU "), _num(F.col("dau")),
        F.lit(", likes "), _num(F.col("likes")), F.lit(", views "), _num(F.col("views")),
        F.lit(", CTR "), _num(F.col("ctr")),
        F.lit(". Trailing week charted from "), _fmt(F.col("period_start")),
        F.lit(" to "), _fmt(F.col("period_end")), F.lit("."),
    )
    return out.withColumn("report_text", text)


def trailing_daily(feed: DataFrame, messages: DataFrame, as_of: DateLike, days: int = 7,
                   known_senders: DataFrame | None = None) -> DataFrame:
    """Every daily figure of both reports for ``D − days + 1 … D``, one row per day with any row.

    Materialized (a few rows), so the report row, its day-over-day changes and the chart data
    all come from one scan of each log: of these days only, if ``known_senders`` tells who ever sent a message.
    """
    start, end = kpis._days(as_of, days)
    fd = kpis.feed_daily(feed, start, end).withColumn("_feed", F.lit(True))
    md = kpis.messenger_series(messages, as_of, days)
    xd = kpis.cross_service_dau_series(feed, known_senders or messages, as_of, days).withColumnRenamed("dau", "app_dau")
    joined = fd.join(md, "observation_date", "full_outer").join(xd, "observation_date", "left")
    counters = ["dau", "likes", "views", "unique_posts", "messages_sent", "message_count", "app_dau"]
    return materialize(
        joined.select(
            "observation_date",
            F.coalesce(F.col("_feed"), F.lit(False)).alias("has_feed"),
            F.col("messages_sent").isNotNull().alias("has_messages"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters],
        )
    )


def app_report(feed: DataFrame, messages: DataFrame, as_of: DateLike, days: int = 7,
               daily: DataFrame | None = None) -> DataFrame:
    """Feed, messenger and cross-service figures of ``D`` with their change, as one row.

    ``daily`` may be a ``trailing_daily`` table already computed for the same ``as_of``.
    """
    d = kpis.observation_day(as_of)
    prev = d - dt.timedelta(days=1)
    daily = daily if daily is not None else trailing_daily(feed, messages, as_of, max(days, 2))
    on_d = F.col("observation_date") == F.lit(d)
    on_prev = F.col("observation_date") == F.lit(prev)

    def at(col, cond):
        return F.coalesce(F.max(F.when(cond, F.col(col))), F.lit(0)).cast("long")

    start = d - dt.timedelta(days=days - 1)
    in_period = F.col("has_feed") & (F.col("observation_date") >= F.lit(start))
    agg = daily.agg(
        *[at(c, on_d).alias(c) for c in ["likes", "views", "unique_posts", "messages_sent", "app_dau"]],
        *[at(c, on_prev).alias(f"_prev_{c}") for c in ["likes", "views", "unique_posts", "messages_sent", "app_dau"]],
        F.min(F.when(in_period, F.col("observation_date"))).alias("period_start"),
        F.max(F.when(in_period, F.col("observation_date"))).alias("period_end"),
    )
    out = agg.select(
        F.lit(as_date(as_of)).alias("report_date"),
        F.lit(d).alias("observation_date"),
        "likes", kpis.pct_change("likes", "_prev_likes").alias("likes_diff"),
        "views", kpis.pct_change("views", "_prev_views").alias("views_diff"),
        "unique_posts", kpis.pct_change("unique_posts", "_prev_unique_posts").alias("post_diff"),
        "messages_sent", kpis.pct_change("messages_sent", "_prev_messages_sent").alias("messages_diff"),
        F.col("app_dau").alias("dau"), kpis.pct_change("app_dau", "_prev_app_dau").alias("dau_diff"),
        "period_start", "period_end",
    )

    def pct(c):
        return F.coalesce(F.concat(F.col(c).cast("string"), F.lit("%")), F.lit("n/a"))

    text = F.concat(
        F.lit("App report for "), _fmt(F.col("observation_date")),
        F.lit(" (sent "), _fmt(F.col("report_date")), F.lit("). Feed: likes "), _num(F.col("likes")),
        F.lit(" ("), pct("likes_diff"), F.lit("), views "), _num(F.col("views")), F.lit(" ("), pct("views_diff"),
        F.lit("), posts "), _num(F.col("unique_posts")), F.lit(" ("), pct("post_diff"),
        F.lit("). Messenger: senders "), _num(F.col("messages_sent")), F.lit(" ("), pct("messages_diff"),
        F.lit("). Feed users who message: "), _num(F.col("dau")), F.lit(" ("), pct("dau_diff"),
        F.lit("). Charts cover "), _fmt(F.col("period_start")), F.lit(" to "), _fmt(F.col("period_end")), F.lit("."),
    )
    return out.withColumn("report_text", text)


def _long(df: DataFrame, report: str, metrics: list[str]) -> DataFrame:
    return df.select(
        F.lit(report).alias("report"),
        "observation_date",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("_m"),
    ).select("report", "_m.metric", "observation_date", "_m.value")


def report_series(feed: DataFrame, messages: DataFrame, as_of: DateLike, days: int = 7,
                  daily: DataFrame | None = None) -> DataFrame:
    """Chart data of both reports; days without rows give no row."""
    daily = daily if daily is not None else trailing_daily(feed, messages, as_of, days)
    start, _ = kpis._days(as_of, days)
    daily = daily.where(F.col("observation_date") >= F.lit(start))
    feed_days = daily.where(F.col("has_feed")).withColumn("ctr", F.bround(safe_ratio("likes", "views"), 3))
    feed_rows = _long(feed_days, "feed", ["dau", "likes", "views", "ctr"])
    app_feed = _long(feed_days, "app", ["likes", "views", "unique_posts"])
    app_msg = _long(daily.where(F.col("has_messages")), "app", ["messages_sent"])
    app_dau = _long(daily.where(F.col("app_dau") > 0), "app", ["app_dau"]).withColumn(
        "metric", F.lit("dau")
    )
    return feed_rows.unionByName(app_feed).unionByName(app_msg).unionByName(app_dau).orderBy("report", "metric", "observation_date")
