"""Builders of small logs for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedpulse.sources.logs import EXPERIMENT_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.date(2024, 6, 1)


def ts(day: dt.date = DAY, h: int = 12, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(h, m, s))


def feed_rows(spark, rows):
    """rows: dicts with any of the feed columns; missing columns default sensibly."""
    full = []
    for r in rows:
        t = r.get("time", ts())
        full.append((
            r.get("user_id", 1), r.get("post_id", 100), r.get("action", "view"), t,
            r.get("gender", 0), r.get("age", 20), r.get("os", "iOS"), r.get("source", "organic"),
            r.get("country", "Kazakhstan"), r.get("exp_group", 1), r.get("received_at", t + dt.timedelta(seconds=5)),
        ))
    return spark.createDataFrame(full, FEED_SCHEMA)


def message_rows(spark, rows):
    full = []
    for r in rows:
        t = r.get("time", ts())
        full.append((
            r.get("user_id", 1), r.get("receiver_id", 2), t, r.get("gender", 0), r.get("age", 20),
            r.get("os", "iOS"), r.get("source", "organic"), r.get("country", "Kazakhstan"),
            r.get("received_at", t + dt.timedelta(seconds=5)),
        ))
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


def experiment_rows(spark, rows):
    return spark.createDataFrame(rows, EXPERIMENT_SCHEMA)
