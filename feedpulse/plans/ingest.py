"""Ingestion: validate raw rows, load valid ones by event day, quarantine the rest, and
collapse repeated deliveries.

Loads use dynamic partition overwrite keyed by ``event_date``, so rerunning a load over the
same input replaces the same partitions and never adds rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import day_of
from feedpulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA

VALID_ACTIONS = ["view", "like"]


def tag_feed_rows(feed: DataFrame) -> DataFrame:
    """Every stored row with ``event_date`` and ``reject_reason`` (NULL for valid rows)."""
    missing = F.lit(False)
    for c in ["user_id", "post_id", "action", "time", "exp_group"]:
        missing = missing | F.col(c).isNull()
    reason = F.when(missing, F.lit("missing_field")).when(~F.col("action").isin(*VALID_ACTIONS), F.lit("bad_action"))
    return feed.select(*FEED_SCHEMA.fieldNames(), day_of("time").alias("event_date"), reason.alias("reject_reason"))


def tag_message_rows(messages: DataFrame) -> DataFrame:
    missing = F.col("user_id").isNull() | F.col("time").isNull()
    reason = F.when(missing, F.lit("missing_field")).when(F.col("receiver_id").isNull(), F.lit("missing_receiver"))
    return messages.select(*MESSAGE_SCHEMA.fieldNames(), day_of("time").alias("event_date"), reason.alias("reject_reason"))


def dedup_deliveries(df: DataFrame, arrival_col: str = "received_at") -> DataFrame:
    """One row per event: all columns but ``arrival_col`` equal (NULL equals NULL, strings exact).

    Keeps the earliest arrival and counts the deliveries. Grouping combines repeats
    map-side before the shuffle.
    """
    keys = [c for c in df.columns if c != arrival_col]
    return df.groupBy(*keys).agg(
        F.min(arrival_col).alias(arrival_col), F.count(F.lit(1)).cast("long").alias("deliveries")
    )
