"""Daily per-user counters and their os / gender / age slices (the daily ETL).

Plan: two pruned scans → per-user-day aggregates → null-safe full outer merge → one
expand-and-aggregate pass for all three dimensions. Aggregating before the merge keeps
the join at user-day grain, and every key carries ``event_date``, so a date range is a
backfill in one plan and days never mix.

``messages_received`` / ``users_received`` follow the slice table's established rule by default:
both equal the sender's own row count when the sender also appears as a receiver that
day, else 0, and receive-only users get no row. ``inbound_slices`` gives the true
received counts instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, count_action, day_of, restrict_days
from feedpulse.session import materialize

COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
DIMENSIONS = ["os", "gender", "age"]
SLICE_COLUMNS = ["event_date", "dimension", "dimension_value", *COUNTERS]
ATTRS = ["gender", "age", "os"]


def _period(df: DataFrame, start: DateLike | None, end: DateLike | None) -> DataFrame:
    return df if start is None else restrict_days(df, start, end)


def attribute_maxima(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str] = ATTRS) -> DataFrame:
    """Independent maxima of the attributes per key (NULLs ignored), without sorting raw rows.

    A string maximum cannot be kept in Spark's hash aggregation buffer, so taking it over raw
    events would sort every event. Distinct attribute combinations are first reduced with a
    hash aggregation (strings as keys), and only those few rows per key are sort-aggregated.
    """
    combos = rows.groupBy(*keys, *attrs).agg(F.count(F.lit(1)).alias("_n"))
    # Referring to the reducing pass's count (always > 0) keeps the optimizer from folding that
    # pass into the maxima, which it would otherwise do since max ignores duplicates.
    return combos.groupBy(*keys).agg(*[F.max(F.when(F.col("_n") > 0, F.col(a))).alias(a) for a in attrs])


def feed_user_day(feed: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Per ``(event_date, user_id)``: likes, views and independent maxima of gender, age, os.

    One scan: events are hash-aggregated per user-day and attribute combination, then the
    few combinations per user-day are summed and their attribute maxima taken (see
    ``attribute_maxima`` for why the string maximum is not taken over raw events).
    """
    rows = _period(feed, start, end).withColumn("event_date", day_of("time"))
    combos = rows.groupBy("event_date", "user_id", *ATTRS).agg(
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
    )
    return combos.groupBy("event_date", "user_id").agg(
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
        *[F.max(a).alias(a) for a in ATTRS],
    )


def message_user_day(messages: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Per sender and day: messages_sent, users_sent and the sender-based received counters."""
    rows = _period(messages, start, end).withColumn("event_date", day_of("time"))
    combos = rows.groupBy("event_date", "user_id", "receiver_id", *ATTRS).agg(F.count(F.lit(1)).alias("_n"))
    per_sender = combos.groupBy("event_date", "user_id").agg(
        F.sum(F.when(F.col("receiver_id").isNotNull(), F.col("_n")).otherwise(0)).alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
        F.sum("_n").alias("_rows"),
        *[F.max(a).alias(a) for a in ATTRS],
    )
    receivers = (
        rows.where(F.col("receiver_id").isNotNull())
        .select("event_date", F.col("receiver_id").alias("user_id"))
        .distinct()
        .withColumn("_is_receiver", F.lit(True))
    )
    received = F.when(F.col("_is_receiver"), F.col("_rows")).otherwise(F.lit(0)).cast("long")
    return per_sender.join(receivers, ["event_date", "user_id"], "left").select(
        "event_date",
        "user_id",
        F.col("messages_sent").cast("long").alias("messages_sent"),
        F.col("users_sent").cast("long").alias("users_sent"),
        received.alias("messages_received"),
        received.alias("users_received"),
        *ATTRS,
    )


def message_user_day_inbound(messages: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Per user and day: messages really sent and received, with distinct partners on each side."""
    rows = _period(messages, start, end).where(F.col("receiver_id").isNotNull()).withColumn("event_date", day_of("time"))
    sent = rows.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent")
    )
    got = rows.groupBy("event_date", F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages_received"), F.count_distinct(F.col("user_id")).alias("users_received")
    )
    counters = ["messages_sent", "users_sent", "messages_received", "users_received"]
    return (
        sent.join(got, ["event_date", "user_id"], "full_outer")
        .fillna(0, subset=counters)
        .select("event_date", "user_id", *[F.col(c).cast("long").alias(c) for c in counters])
    )


def merge_user_day(feed_ud: DataFrame, msg_ud: DataFrame) -> DataFrame:
    """Full outer merge on (event_date, user_id, gender, age, os), null matching null.

    Missing counters become 0; attributes are never filled, so a user whose attributes
    differ between the logs gets two rows.
    """
    f = feed_ud.alias("f")
    m = msg_ud.alias("m")
    keys = ["event_date", "user_id", *ATTRS]
    # Both sides hold one row per (event_date, user_id) and are already hash-partitioned on
    # it by their aggregations, so only those two are join keys (no further shuffle); the
    # attributes must also match, NULL matching NULL, which is checked on the joined pair.
    cond = [F.col("f.event_date") == F.col("m.event_date"), F.col("f.user_id") == F.col("m.user_id")]
    for a in ATTRS:
        fa, ma = F.col(f"f.{a}"), F.col(f"m.{a}")
        cond.append(F.coalesce(fa == ma, fa.isNull() & ma.isNull()))
    joined = f.join(m, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"f.{k}"), F.col(f"m.{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(f"f.{c}"), F.lit(0)).cast("long").alias(c) for c in ["views", "likes"]],
        *[
            F.coalesce(F.col(f"m.{c}"), F.lit(0)).cast("long").alias(c)
            for c in ["messages_sent", "users_sent", "messages_received", "users_received"]
        ],
    )


def _explode_dimensions(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    entries = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dims]
    return df.withColumn("_d", F.explode(F.array(*entries))).select(
        "*", F.col("_d.dimension").alias("dimension"), F.col("_d.dimension_value").alias("dimension_value")
    ).drop("_d")


def dimension_slices(user_day: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Sums of the six counters per (event_date, dimension, dimension_value), in one pass.

    ``users_*`` are sums of per-user counts, as in the slice table, not distinct users.
    A NULL attribute forms its own slice with a NULL ``dimension_value``.
    """
    return (
        _explode_dimensions(user_day, dims)
        .groupBy("event_date", "dimension", "dimension_value")
        .agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])
        .select(*SLICE_COLUMNS)
    )


def user_day_merged(feed: DataFrame, messages: DataFrame, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    return merge_user_day(feed_user_day(feed, start, end), message_user_day(messages, start, end))


def daily_slices(feed: DataFrame, messages: DataFrame, start: DateLike | None = None, end: DateLike | None = None,
                 dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """The slice table rows of every day in ``start … end`` (all days when unbounded)."""
    return dimension_slices(user_day_merged(feed, messages, start, end), dims)


def inbound_slices(feed: DataFrame, messages: DataFrame, start: DateLike, end: DateLike | None = None,
                   dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Slices whose received counters count messages truly received.

    Views, likes, messages_sent and users_sent are those of ``daily_slices``. Received
    counters group the day's rows by ``receiver_id`` (NULL receivers ignored, self-messages
    counted); a receiver belongs to the slice of its own attributes that day (maxima over
    its feed and message rows), or to ``'unknown'`` when it has no row that day.
    """
    end = start if end is None else end
    merged = materialize(user_day_merged(feed, messages, start, end))  # read for the counters and for receivers' attributes
    sent = dimension_slices(
        merged.withColumn("messages_received", F.lit(0).cast("long")).withColumn("users_received", F.lit(0).cast("long")),
        dims,
    ).drop("messages_received", "users_received")
    attrs = merged.groupBy("event_date", "user_id").agg(*[F.max(a).alias(a) for a in ATTRS]).withColumn("_known", F.lit(True))
    got = (
        _period(messages, start, end)
        .where(F.col("receiver_id").isNotNull())
        .groupBy(day_of("time").alias("event_date"), F.col("receiver_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received"))
    )
    placed = got.join(attrs, ["event_date", "user_id"], "left")
    entries = [
        F.struct(
            F.lit(d).alias("dimension"),
            F.when(F.col("_known").isNull(), F.lit("unknown")).otherwise(F.col(d).cast("string")).alias("dimension_value"),
        )
        for d in dims
    ]
    received = (
        placed.withColumn("_d", F.explode(F.array(*entries)))
        .groupBy("event_date", F.col("_d.dimension").alias("dimension"), F.col("_d.dimension_value").alias("dimension_value"))
        .agg(
            F.sum("messages_received").cast("long").alias("messages_received"),
            F.sum("users_received").cast("long").alias("users_received"),
        )
    )
    s, r = sent.alias("s"), received.alias("r")
    keys = ["event_date", "dimension", "dimension_value"]
    joined = s.join(r, [F.col(f"s.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys], "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        *[
            F.coalesce(F.col(f"s.{c}") if c in ("views", "likes", "messages_sent", "users_sent") else F.col(f"r.{c}"), F.lit(0))
            .cast("long")
            .alias(c)
            for c in COUNTERS
        ],
    )


def late_arrivals_by_day(feed: DataFrame, messages: DataFrame, load_hour: int = 7) -> DataFrame:
    """Per log and event day: rows landing at or after the next-day load (``D + 1`` at ``load_hour``)."""

    def per_log(df: DataFrame, name: str) -> DataFrame:
        day = day_of("time")
        cutoff = F.to_timestamp_ntz(F.date_add(day, 1)) + F.make_dt_interval(F.lit(0), F.lit(load_hour))
        return df.groupBy(day.alias("event_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("received_at") >= cutoff).alias("late_rows"),
            F.max("received_at").alias("last_received_at"),
        ).select(
            F.lit(name).alias("log"),
            "event_date",
            F.col("rows").cast("long").alias("rows"),
            F.col("late_rows").cast("long").alias("late_rows"),
            (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"),
            "last_received_at",
        )

    return per_log(feed, "feed").unionByName(per_log(messages, "messages"))
