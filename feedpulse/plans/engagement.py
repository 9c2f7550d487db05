"""How people use the app: sessions across both services, post performance and a churn forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, as_date, count_action, day_of, safe_ratio, ts_literal
from feedpulse.session import materialize


def user_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user over feed rows and sent messages; a pause longer than the gap starts a new one.

    Events within one slot of the gap's length always share a session, so they are combined
    before anything is sorted: a user has at most one row a slot, however busy the account.
    """
    is_sent = F.col("receiver_id").isNotNull()
    events = feed.select("user_id", "time", "action", F.lit(False).alias("sent")).unionByName(
        messages.select("user_id", "time", F.lit(None).cast("string").alias("action"), is_sent.alias("sent"))
    )
    slots = events.groupBy("user_id", F.window("time", f"{gap_minutes} minutes")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"),
        count_action("view").alias("views"), count_action("like").alias("likes"), F.count_if("sent").alias("messages_sent"),
    )
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order)
    opens = F.coalesce(pause > F.expr(f"INTERVAL '{gap_minutes}' MINUTE"), F.lit(True))
    numbered = slots.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(in_order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        *(F.sum(c).cast("long").alias(c) for c in ("views", "likes", "messages_sent")),
    ).drop("_session")


def post_performance(feed: DataFrame) -> DataFrame:
    """Per post: first appearance, reach, views, likes, CTR, and what came in its first 24 hours.

    A viral post's rows are combined by reader first, and matched with its first day by
    post and calendar day, so that no task gets all of them.
    """
    readers = feed.groupBy("post_id", "user_id").agg(
        F.min("time").alias("first"), count_action("view").alias("views"), count_action("like").alias("likes")
    )
    posts = materialize(readers.groupBy("post_id").agg(
        F.min("first").alias("first_seen"), F.count(F.lit(1)).alias("reach"),
        F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"),
    ))
    first_day = day_of("first_seen")
    starts = posts.select("post_id", "first_seen", F.explode(F.array(first_day, F.date_add(first_day, 1))).alias("day"))
    early = (
        feed.select("post_id", "time", "action", day_of("time").alias("day"))
        .join(starts, ["post_id", "day"])
        .where(F.col("time") < F.col("first_seen") + F.expr("INTERVAL '24' HOUR"))
        .groupBy("post_id")
        .agg(count_action("view").alias("first_day_views"), count_action("like").alias("first_day_likes"))
    )
    return posts.join(early, "post_id").select(
        "post_id", "first_seen", "reach", "views", "likes", safe_ratio("likes", "views").alias("ctr"),
        "first_day_views", "first_day_likes",
    )


def _weekly_habits(feed: DataFrame, week: dt.date) -> DataFrame:
    """Per user and week before ``week`` (``ago`` = 1 for the last): habits so far, and whether the next week had none."""
    past = feed.where(F.col("time") < ts_literal(week)).select("user_id", day_of("time").alias("day")).distinct()
    days_ago = F.datediff(F.lit(week), F.col("day"))
    weeks = past.groupBy("user_id", F.ceil(days_ago / 7).cast("int").alias("ago")).agg(
        F.count(F.lit(1)).alias("days"), (F.min((days_ago - 1) % 7)).alias("idle")
    )
    by_user = Window.partitionBy("user_id").orderBy(F.desc("ago"))
    days_before = F.when(F.lag("ago").over(by_user) == F.col("ago") + 1, F.lag("days").over(by_user))
    came_back = F.lead("ago").over(by_user) == F.col("ago") - 1
    return weeks.select(
        "user_id", "ago", "days", "idle",
        F.coalesce(days_before, F.lit(0)).alias("days_before"),
        F.least(F.row_number().over(by_user), F.lit(4)).alias("weeks_seen"),
        (~F.coalesce(came_back, F.lit(False))).cast("int").alias("gone"),
    )


_HABITS = {"days": range(2, 8), "idle": range(1, 7), "days_before": range(1, 8), "weeks_seen": range(2, 5)}


def _indicators() -> list[Column]:
    return [(F.col(c) == v).cast("double").alias(f"{c}_{v}") for c, values in _HABITS.items() for v in values]


def churn_forecast(feed: DataFrame, week: DateLike, history_weeks: int = 5) -> DataFrame:
    """For each user active in the week before ``week`` (a Monday): the chance of no activity in ``week``.

    A logistic model of weekly habits, learned from what users of earlier weeks did next. It is
    fitted on counts of users by habit, a table whose size does not depend on the number of
    users, in a fixed order, so that the same log gives the same forecast. One made-up user of
    each outcome keeps the model defined where there is no history.
    """
    habits = materialize(_weekly_habits(feed, as_date(week)))
    learned = habits.where(F.col("ago").between(2, history_weeks + 1))
    counts = learned.groupBy(*_HABITS, "gone").agg(F.count(F.lit(1)).cast("double").alias("users"))
    prior = feed.sparkSession.createDataFrame([(1, 0, 0, 1, g, 1.0) for g in (0, 1)], counts.schema)
    names = [f"{c}_{v}" for c, values in _HABITS.items() for v in values]
    vector = VectorAssembler(inputCols=names, outputCol="habits")
    cells = counts.unionByName(prior).coalesce(1).sortWithinPartitions(*_HABITS, "gone", "users")
    model = LogisticRegression(featuresCol="habits", labelCol="gone", weightCol="users", regParam=1e-4).fit(
        vector.transform(cells.select("gone", "users", *_indicators()))
    )
    scored = model.transform(vector.transform(habits.where("ago = 1").select("user_id", *_indicators())))
    return scored.select("user_id", vector_to_array("probability")[1].alias("gone_probability"))
