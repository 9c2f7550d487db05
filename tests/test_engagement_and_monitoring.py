"""Sessions, posts, forecasts, alerts and experiment checks on small logs. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import catalog, engagement, experiments, monitoring
from feedpulse.sources.logs import TRAFFIC_SCHEMA, read_feed
from tests.helpers import DAY, experiment_rows, feed_rows, message_rows, ts

MINUTE, ONE = dt.timedelta(minutes=1), dt.timedelta(days=1)


def test_sessions_end_after_a_pause_longer_than_the_gap(spark):
    night = ts(h=23, m=50)
    feed = feed_rows(spark, [{"time": night}, {"time": night}, {"time": night + 60 * MINUTE, "action": "like"}])
    messages = message_rows(spark, [
        {"time": night + 30 * MINUTE}, {"time": night + 90 * MINUTE + dt.timedelta(microseconds=1)}, {"user_id": 2, "receiver_id": None},
    ])
    got = {(r.user_id, r.session_start, r.session_end, r.views, r.likes, r.messages_sent) for r in engagement.user_sessions(feed, messages).collect()}
    last = night + 90 * MINUTE + dt.timedelta(microseconds=1)
    assert got == {(1, night, night + 60 * MINUTE, 2, 1, 1), (1, last, last, 0, 0, 1), (2, ts(), ts(), 0, 0, 0)}


def test_first_day_of_a_post_leaves_out_its_last_moment(spark):
    rows = [{"action": "share"}, {"time": ts() + ONE - MINUTE}, {"time": ts() + ONE}, {"user_id": 2, "action": "like"}, {"post_id": 7, "action": "like"}]
    got = {r.post_id: tuple(r)[1:] for r in engagement.post_performance(feed_rows(spark, rows)).collect()}
    assert got == {100: (ts(), 2, 2, 1, 0.5, 1, 1), 7: (ts(), 1, 0, 1, None, 0, 1)}


def test_forecast_beats_the_base_rate_and_sees_no_future(spark, data_root):
    feed = read_feed(spark, str(data_root / "sf0.1"))
    week = catalog.FORECAST_WEEK
    scored = engagement.churn_forecast(feed, week)
    returned = feed.where((F.col("time") >= F.lit(week)) & (F.col("time") < F.lit(week + 7 * ONE))).select("user_id", F.lit(1).alias("back")).distinct()
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), "gone_probability"))
    loss = scored.join(returned, "user_id", "left").select(
        F.avg(-F.log(F.when(F.col("back").isNull(), p).otherwise(1 - p))).alias("loss"), F.avg(F.col("back").isNull().cast("int")).alias("share")
    ).selectExpr("loss / -(share * ln(share) + (1 - share) * ln(1 - share)) AS ratio").first()
    assert loss.ratio < 0.85
    blind = engagement.churn_forecast(feed.where(F.col("time") < F.lit(week)), week)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, blind.collect()))


def test_forecast_without_history_is_defined(spark):
    monday = dt.date(2024, 6, 3)
    rows = engagement.churn_forecast(feed_rows(spark, [{"user_id": 5}, {"user_id": 6, "time": ts(monday)}]), monday).collect()
    assert [r.user_id for r in rows] == [5] and rows[0].gone_probability == pytest.approx(0.5, abs=1e-3)
    assert engagement.churn_forecast(feed_rows(spark, []), monday).count() == 0


def test_an_outage_and_a_peak_raise_alerts(spark):
    steady = [{"user_id": u, "time": ts(DAY + i * ONE)} for i in range(7) for u in range(4)]
    peak = [{"user_id": u, "time": ts(DAY + 7 * ONE, m=15)} for u in range(2)]
    got = {(r.metric, r.window_start, r.value, r.lower, r.upper) for r in
           monitoring.metric_alerts(feed_rows(spark, steady + peak), message_rows(spark, [])).collect()}
    noon, later = ts(DAY + 7 * ONE), ts(DAY + 7 * ONE, m=15)
    assert got == {(m, *x) for m in ("active_users", "views") for x in ((noon, 0, 4.0, 4.0), (later, 2, 0.0, 0.0))}


def test_traffic_split_by_hand(spark):
    registry = experiment_rows(spark, [
        (1, "a", 1, "control", DAY, DAY), (1, "a", 2, "treatment", DAY, DAY), (2, "b", 3, "control", DAY, DAY),
        (3, "c", 1, "control", DAY, DAY), (3, "c", 2, "treatment", DAY, DAY), (4, "d", 8, "control", DAY, DAY), (4, "d", 9, "treatment", DAY, DAY),
    ])
    shares = [(1, 1, 0.1), (1, 2, 0.3), (2, 3, 0.5), (3, 1, 0.0), (3, 2, 0.5), (4, 8, 0.2), (4, 9, 0.2)]
    feed = feed_rows(spark, [{"user_id": u, "exp_group": 1 + u % 2} for u in range(8)] * 2 + [{"user_id": 90, "time": ts(DAY + ONE)}])
    rows = monitoring.experiment_srm_check(feed, registry, spark.createDataFrame(shares, TRAFFIC_SCHEMA)).collect()
    got = {(r.experiment_id, r.exp_group): (r.users, r.expected_users, r.chi_square, r.passed) for r in rows}
    # 4 and 4 users against 2 and 6: 4/2 + 4/6
    assert got[1, 1] == (4, pytest.approx(2.0), pytest.approx(8 / 3), True) and got[1, 2][1] == pytest.approx(6.0)
    assert next(r.p_value for r in rows if r.experiment_id == 1) == pytest.approx(0.10247043485974937, abs=1e-9)
    assert got[2, 3] == (0, 0.0, None, None) and got[3, 1] == (4, None, None, None) and got[4, 8] == (0, 0.0, None, None)


def test_guardrails_by_hand(spark):
    registry = experiment_rows(spark, [
        (1, "a", 1, "control", DAY, DAY + ONE), (1, "a", 2, "treatment", DAY, DAY + ONE), (2, "b", 7, "control", DAY, DAY), (2, "b", 8, "treatment", DAY, DAY),
    ])
    feed = feed_rows(spark, [
        {"user_id": 1}, {"user_id": 1, "time": ts(DAY + ONE)}, {"user_id": 1, "time": ts(DAY + 8 * ONE)}, {"user_id": 2, "action": "like"},
        {"user_id": 3, "exp_group": 2}, {"user_id": 3, "exp_group": 2, "time": ts(DAY + 9 * ONE)},
    ])
    messages = message_rows(spark, [{"user_id": 1}, {"user_id": 1}, {"user_id": 1, "receiver_id": None}, {"user_id": 3, "time": ts(DAY + 2 * ONE)}])
    rows = monitoring.experiment_guardrails(feed, messages, experiments.experiments_from_registry(registry)).collect()
    got = {(r.experiment_id, r.metric): (r.n_control, r.n_treatment, r.mean_control, r.mean_treatment, r.reject) for r in rows}
    means = {"active_days": (1.5, 1.0), "views": (1.0, 1.0), "likes": (0.5, 0.0), "messages_sent": (1.0, 0.0), "returned": (0.5, 0.0)}
    assert got == {(1, m): (2, 1, *v, None) for m, v in means.items()} | {(2, m): (0, 0, None, None, None) for m in means}
