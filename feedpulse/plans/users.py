"""The table of users that the logs imply: when each was active, and who they are now.

``activity`` sums up log rows in one row per user and block of 64 days. Everything in it merges:
earliest and latest times, a bit for each active day, and of each attribute the value with the
latest time. So ``merge`` of what is stored with what is new equals ``activity`` over all rows,
whatever portions they came in, and rows that are merged twice change nothing. New rows mostly fall
into the latest block, so a load rewrites that block and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import day_of

ATTRIBUTES = {
    "gender": T.IntegerType(), "age": T.IntegerType(), "os": T.StringType(),
    "source": T.StringType(), "country": T.StringType(), "exp_group": T.IntegerType(),
}
BLOCK_DAYS = 64
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("block", T.IntegerType()),
    T.StructField("first_seen", T.TimestampNTZType()), T.StructField("last_seen", T.TimestampNTZType()), T.StructField("days", T.LongType()),
    *(T.StructField(a, T.StructType([T.StructField("at", T.TimestampNTZType()), T.StructField("value", kind)])) for a, kind in ATTRIBUTES.items()),
])


def _attribute(name: str, at: str) -> Column:
    value = F.col(name)
    return F.when(value.isNotNull(), F.struct(F.col(at).alias("at"), value.alias("value"))).alias(name)


def activity(log: DataFrame) -> DataFrame:
    """One row per ``user_id`` and ``block``: times, active ``days`` as bits, attributes with their times.

    Rows without a user or a time are left out; attributes that the log lacks are null.
    """
    missing = [F.lit(None).cast(kind).alias(a) for a, kind in ATTRIBUTES.items() if a not in log.columns]
    day = F.unix_date(day_of("time"))
    rows = log.where("user_id IS NOT NULL AND time IS NOT NULL").select(
        "user_id", "time", *[a for a in ATTRIBUTES if a in log.columns], *missing,
        F.floor(day / BLOCK_DAYS).cast("int").alias("block"),
        F.expr(f"shiftleft(1L, pmod(unix_date(to_date(time)), {BLOCK_DAYS}))").alias("_day"),
    )
    # Times and bits fit a hash aggregation; the few rows it leaves are then reduced by attribute.
    few = rows.groupBy("user_id", "block", *ATTRIBUTES).agg(
        F.min("time").alias("first_seen"), F.max("time").alias("last_seen"), F.bit_or("_day").alias("days")
    )
    return merge(few.select("user_id", "block", "first_seen", "last_seen", "days", *(_attribute(a, "last_seen") for a in ATTRIBUTES)))


def merge(*parts: DataFrame) -> DataFrame:
    """Activity tables as one. Merging is exact, and the same rows may be in several parts."""
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("user_id", "block").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.bit_or("days").alias("days"),
        *(F.max(a).alias(a) for a in ATTRIBUTES),
    )


def profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user from the activity tables of both logs.

    Of each attribute the value with the latest time counts, of several at that time the greatest.
    """
    tagged = feed.withColumn("_feed", F.lit(True)).unionByName(messages.withColumn("_feed", F.lit(False)))
    blocks = tagged.groupBy("user_id", "block").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.bit_or("days").alias("days"),
        F.min(F.when(F.col("_feed"), day_of("first_seen"))).alias("first_feed_day"),
        F.min(F.when(~F.col("_feed"), day_of("first_seen"))).alias("first_message_day"),
        *(F.max(a).alias(a) for a in ATTRIBUTES),
    )
    return blocks.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.min("first_feed_day").alias("first_feed_day"), F.min("first_message_day").alias("first_message_day"),
        F.sum(F.bit_count("days")).cast("long").alias("active_days"),
        *(F.max(a)["value"].alias(a) for a in ATTRIBUTES),
    )


def active_days(blocks: str = "blocks") -> Column:
    """A user's active days, from an array of their ``block, days``."""
    in_block = lambda b: F.filter(
        F.sequence(b["block"] * BLOCK_DAYS, b["block"] * BLOCK_DAYS + BLOCK_DAYS - 1), lambda d: F.getbit(b["days"], F.pmod(d, F.lit(BLOCK_DAYS))) == 1
    )
    return F.transform(F.flatten(F.transform(blocks, in_block)), F.date_from_unix_date)


def senders(messages: DataFrame) -> DataFrame:
    """From the messages' activity table: every sender and the day of their first message."""
    return messages.groupBy("user_id").agg(F.min(day_of("first_seen")).alias("first_message_day"))
