"""Ingestion, de-duplication and late-arrival accounting on hand-built odd rows (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.plans import ingest, slices
from tests.helpers import DAY, feed_rows, message_rows, ts


def test_reject_reasons(spark):
    feed = feed_rows(spark, [
        {"action": "view"}, {"action": "like"}, {"action": "LIKE"}, {"action": ""}, {"action": "share"},
        {"action": " view"}, {"action": "view", "gender": None, "age": 120, "os": None},
    ]).union(feed_rows(spark, [{"action": "view"}]).withColumn("post_id", F.lit(None).cast("long")))
    got = [r.reject_reason for r in ingest.tag_feed_rows(feed).collect()]
    assert sorted(got, key=str) == sorted([None, None, "bad_action", "bad_action", "bad_action", "bad_action", None, "missing_field"], key=str)


def test_message_reject_reasons(spark):
    msgs = message_rows(spark, [{"receiver_id": None}, {"receiver_id": 1, "user_id": 1}, {"receiver_id": 7}])
    got = sorted((r.reject_reason or "") for r in ingest.tag_message_rows(msgs).collect())
    assert got == ["", "", "missing_receiver"]


def test_dedup_keeps_first_arrival_and_null_equal(spark):
    t = ts(DAY, 9)
    rows = [
        {"user_id": 1, "os": None, "time": t, "received_at": t + dt.timedelta(seconds=3)},
        {"user_id": 1, "os": None, "time": t, "received_at": t + dt.timedelta(days=2)},
        {"user_id": 1, "os": None, "time": t, "received_at": t + dt.timedelta(seconds=3)},
        {"user_id": 1, "os": "iOS ", "time": t, "received_at": t + dt.timedelta(seconds=1)},
        {"user_id": 1, "os": None, "time": t + dt.timedelta(seconds=1)},
    ]
    out = ingest.dedup_deliveries(feed_rows(spark, rows)).collect()
    got = {(r.os, r.time, r.deliveries, r.received_at) for r in out}
    assert got == {
        ("iOS ", t, 1, t + dt.timedelta(seconds=1)),
        (None, t, 3, t + dt.timedelta(seconds=3)),
        (None, t + dt.timedelta(seconds=1), 1, t + dt.timedelta(seconds=6)),
    }


def test_late_arrival_cutoff_is_inclusive(spark):
    cutoff = dt.datetime.combine(DAY + dt.timedelta(days=1), dt.time(7))
    feed = feed_rows(spark, [
        {"time": ts(DAY, 0, 0, 0), "received_at": cutoff - dt.timedelta(microseconds=1)},
        {"time": ts(DAY, 23, 59, 59), "received_at": cutoff},
        {"time": ts(DAY, 12), "received_at": cutoff + dt.timedelta(days=20)},
    ])
    msgs = message_rows(spark, [{"time": ts(DAY), "received_at": ts(DAY, 12, 1)}])
    rows = {r.log: r for r in slices.late_arrivals_by_day(feed, msgs).collect()}
    assert (rows["feed"].rows, rows["feed"].late_rows) == (3, 2)
    assert rows["feed"].last_received_at == cutoff + dt.timedelta(days=20)
    assert (rows["messages"].rows, rows["messages"].late_rows, rows["messages"].late_share) == (1, 0, 0.0)


def test_intraday_boundaries(spark):
    from feedpulse.plans import audience

    feed = feed_rows(spark, [
        {"time": ts(DAY, 0, 0, 0), "action": "view"},
        {"time": ts(DAY, 0, 14, 59), "action": "like"},
        {"time": ts(DAY, 0, 15, 0), "action": "view", "user_id": 2},
        {"time": ts(DAY, 23, 59, 59), "action": "share"},
    ])
    rows = {r.window_start: r for r in audience.feed_intraday(feed).collect()}
    assert sorted(rows) == [ts(DAY, 0, 0, 0), ts(DAY, 0, 15, 0), ts(DAY, 23, 45, 0)]
    first = rows[ts(DAY, 0, 0, 0)]
    assert (first.views, first.likes, first.ctr, first.window_end) == (1, 1, 1.0, ts(DAY, 0, 15, 0))
    last = rows[ts(DAY, 23, 45, 0)]
    assert (last.views, last.likes, last.ctr, last.active_users) == (0, 0, None, 1)
