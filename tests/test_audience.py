"""Audience analyses on hand-built activity (made up for the tests)."""

import datetime as dt

from feedpulse.plans import audience, users
from tests.helpers import feed_rows, ts

MON = dt.date(2024, 6, 3)  # a Monday


def _day(k: int) -> dt.datetime:
    return ts(MON + dt.timedelta(days=k))


def test_weekly_audience_return_after_missed_week(spark):
    feed = feed_rows(spark, [
        {"user_id": 1, "time": _day(0)}, {"user_id": 1, "time": _day(6)},   # week 1, twice
        {"user_id": 2, "time": _day(1)},                                      # week 1 only
        {"user_id": 1, "time": _day(14)},                                     # week 3 (skips week 2)
        {"user_id": 3, "time": _day(15)},                                     # new in week 3
    ])
    got = {r.week_start: (r.new_users, r.old_users, r.gone_users) for r in audience.weekly_audience(users.activity(feed)).collect()}
    assert got == {
        MON: (2, 0, 0),
        MON + dt.timedelta(days=7): (0, 0, 2),
        MON + dt.timedelta(days=14): (1, 1, 0),
    }


def test_audience_drop_vanished_segment(spark):
    x = MON + dt.timedelta(days=7)
    rows = [{"user_id": u, "os": "iOS", "country": "A", "time": _day(k)} for k in range(7) for u in (1, 2)]
    rows += [{"user_id": 3, "os": "Android", "country": None, "time": _day(k)} for k in range(7)]
    rows += [{"user_id": 3, "os": "Android", "country": None, "time": ts(x)}]
    got = {(r.dimension, r.dimension_value): r for r in audience.audience_drop(feed_rows(spark, rows), x).collect()}
    ios = got[("os", "iOS")]
    assert (ios.dau, ios.baseline_dau, ios.loss, ios.loss_rank) == (0, 2.0, 2.0, 1)
    android = got[("os", "Android")]
    assert (android.dau, android.baseline_dau, android.loss, android.loss_rank) == (1, 1.0, 0.0, 2)
    assert got[("country", None)].dau == 1
