"""The daily ETL on a hand-built day, both received-count rules, and the merge quirks."""

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import slices
from tests.helpers import DAY, feed_rows, message_rows

USERS = {  # user: gender, age, os, views, likes, receivers
    1: (0, 20, "iOS", 3, 1, [2, 2, 2, 3]),
    2: (1, 30, "Android", 0, 0, [1]),
    3: (1, 20, "Android", 2, 0, []),
    4: (0, 30, "iOS", 0, 0, [2]),
    5: (0, 20, "Android", 1, 1, []),
}


@pytest.fixture()
def hand_day(spark):
    f, m = [], []
    for u, (g, a, o, views, likes, recv) in USERS.items():
        attrs = {"user_id": u, "gender": g, "age": a, "os": o}
        f += [dict(attrs, action="view", post_id=10 + i) for i in range(views)]
        f += [dict(attrs, action="like", post_id=10 + i) for i in range(likes)]
        m += [dict(attrs, receiver_id=r) for r in recv]
    return feed_rows(spark, f), message_rows(spark, m)


def _os_rows(df):
    return {r.dimension_value: tuple(r[c] for c in slices.COUNTERS) for r in df.where(F.col("dimension") == "os").collect()}


def test_default_rule_os_slice(hand_day):
    feed, msgs = hand_day
    got = _os_rows(slices.daily_slices(feed, msgs, DAY, DAY))
    # views, likes, messages_received, messages_sent, users_received, users_sent
    assert got == {"Android": (3, 1, 1, 1, 1, 1), "iOS": (3, 1, 4, 5, 4, 3)}


def test_inbound_rule_os_slice(hand_day):
    feed, msgs = hand_day
    got = _os_rows(slices.inbound_slices(feed, msgs, DAY, DAY))
    assert got == {"Android": (3, 1, 5, 1, 3, 1), "iOS": (3, 1, 1, 5, 1, 3)}


def test_dimensions_sum_to_same_totals(hand_day):
    feed, msgs = hand_day
    df = slices.daily_slices(feed, msgs, DAY, DAY)
    totals = df.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in slices.COUNTERS]).collect()
    assert len({tuple(r[c] for c in slices.COUNTERS) for r in totals}) == 1


def test_attribute_mismatch_gives_two_rows_and_null_slice(spark):
    feed = feed_rows(spark, [{"user_id": 7, "os": "iOS"}, {"user_id": 8, "os": None}])
    msgs = message_rows(spark, [{"user_id": 7, "os": "Android", "receiver_id": 8}, {"user_id": 8, "os": None, "receiver_id": 7}])
    merged = slices.user_day_merged(feed, msgs).where(F.col("user_id") == 7).collect()
    assert len(merged) == 2
    null_user = slices.user_day_merged(feed, msgs).where(F.col("user_id") == 8).collect()
    assert len(null_user) == 1 and null_user[0].views == 1 and null_user[0].messages_sent == 1
    os_slices = _os_rows(slices.daily_slices(feed, msgs))
    assert None in os_slices


def test_receive_only_user_gets_no_row(spark):
    msgs = message_rows(spark, [{"user_id": 1, "receiver_id": 99}])
    rows = slices.message_user_day(msgs).collect()
    assert [r.user_id for r in rows] == [1]
    assert rows[0].messages_received == 0


def test_days_never_mix(spark):
    import datetime as dt

    d2 = DAY + dt.timedelta(days=1)
    from tests.helpers import ts

    feed = feed_rows(spark, [{"user_id": 1}, {"user_id": 1, "time": ts(d2, 0, 0, 0)}])
    msgs = message_rows(spark, [{"user_id": 1, "receiver_id": 2, "time": ts(d2, 23, 59, 59)}])
    ud = slices.user_day_merged(feed, msgs).orderBy("event_date").collect()
    assert [(r.event_date, r.views, r.messages_sent) for r in ud] == [(DAY, 1, 0), (d2, 1, 1)]
