"""The late-data rerun when a step fails, on made-up logs."""

import datetime as dt

import pytest

from feedpulse.operators import preview
from feedpulse.plans import rerun
from tests.helpers import DAY, feed_rows, message_rows, ts

MARK = ts(DAY + dt.timedelta(days=1), 7)


@pytest.fixture()
def late_logs(spark):
    late = MARK + dt.timedelta(hours=3)
    feed = feed_rows(spark, [{"user_id": 1}, {"user_id": 2, "received_at": late}, {"user_id": 3, "time": ts(DAY - dt.timedelta(days=1))}])
    return feed, message_rows(spark, [{"user_id": 1}])


@pytest.mark.parametrize("failing", ["before the days are replaced", "after the days are replaced"])
def test_failed_rerun_loses_no_day(spark, late_logs, scratch, monkeypatch, failing):
    table, marks = f"{scratch}/slices", f"{scratch}/marks"
    replace = rerun.overwrite_partitions

    def fail(*args):
        if failing.startswith("after"):
            replace(*args)
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(rerun, "overwrite_partitions", fail)
        with pytest.raises(OSError, match="made up"):
            rerun.rerun_late_days(spark, *late_logs, MARK, table, marks)
    assert rerun.last_mark(spark, marks) is None

    rows = rerun.rerun_late_days(spark, *late_logs, MARK, table, marks).where("dimension = 'os'").collect()
    assert [(r.event_date, r.views) for r in rows] == [(DAY, 2)]
    assert rerun.last_mark(spark, marks) == MARK + dt.timedelta(hours=3)


def test_preview_takes_the_first_rows_by_key(spark):
    rows = spark.createDataFrame([(n * 7 % 10, n) for n in range(10)], "k int, n int")
    assert [r.k for r in preview(rows, ["k"], 3).collect()] == [0, 1, 2]
