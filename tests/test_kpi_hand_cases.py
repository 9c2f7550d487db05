"""Day-over-day figures and service overlap, worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from feedpulse.plans import audience, kpis
from tests.helpers import DAY, feed_rows, message_rows, ts

NEXT, REPORT = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2)
FEED = {
    DAY: [(1, "view", 100), (1, "view", 101), (1, "like", 100), (2, "view", 100)],
    NEXT: [(1, "view", 100), (1, "like", 100), (1, "like", 101), (3, "view", 102), (3, "LIKE", 103)],
}
MESSAGES = {DAY: [(1, 2), (4, 1)], NEXT: [(4, 1), (4, 2), (5, 1), (6, 5)], REPORT: [(3, 1)]}


@pytest.fixture(scope="module")
def logs(spark):
    feed = [{"user_id": u, "action": a, "post_id": p, "time": ts(d)} for d, rows in FEED.items() for u, a, p in rows]
    messages = [{"user_id": u, "receiver_id": r, "time": ts(d)} for d, rows in MESSAGES.items() for u, r in rows]
    return feed_rows(spark, feed), message_rows(spark, messages)


def test_changes_of_one_report_date(logs):
    feed, messages = logs
    assert tuple(kpis.feed_kpis_dod(feed, REPORT).first()) == (NEXT, REPORT, 2, 100.0, 2, -33.3, 4, 100.0)
    assert tuple(kpis.messenger_kpis_dod(messages, REPORT).first()) == (NEXT, REPORT, 3, 50.0, 4)
    # user 3 counts by a message sent only later
    assert tuple(kpis.cross_service_dau_dod(feed, messages, REPORT).first()) == (NEXT, REPORT, 2, 100.0)


def test_senders_known_by_the_day(logs):
    rows = {r.observation_date: (r.dau, r.feed_dau, r.share) for r in kpis.cross_service_dau_no_lookahead(*logs).collect()}
    assert rows == {DAY: (1, 2, 0.5), NEXT: (1, 2, 0.5)}


def test_history_of_changes(logs):
    rows = {r[0]: tuple(r)[1:] for r in kpis.kpi_dod_history(*logs).collect()}
    assert rows == {
        DAY: (1, None, 3, None, 2, None, 2, None, 1, None),
        NEXT: (2, 100.0, 2, -33.3, 4, 100.0, 3, 50.0, 2, 100.0),
        REPORT: (0, -100.0, 0, -100.0, 0, -100.0, 1, -66.7, 0, -100.0),
    }


def test_service_overlap(logs):
    rows = {r.event_date: (r.feed_only, r.messenger_only, r.both, r.total) for r in audience.service_overlap(*logs).collect()}
    assert rows == {DAY: (1, 1, 1, 3), NEXT: (2, 3, 0, 5), REPORT: (0, 1, 0, 1)}
