"""Streaming jobs: several micro-batches, late rows revising their day, restart without loss."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import kpis, slices
from feedpulse.session import dataset_tables, warehouse_root
from feedpulse.sources.logs import read_feed, read_messages
from feedpulse.streaming import jobs
from tests.helpers import DAY, feed_rows, message_rows, ts


def _write(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r[: len(key)]))


@pytest.fixture()
def landing(spark, scratch):
    d2 = DAY + dt.timedelta(days=1)
    first = feed_rows(spark, [
        {"user_id": 1, "action": "view", "time": ts(DAY, 0, 0, 0)},
        {"user_id": 1, "action": "like", "time": ts(DAY, 10)},
        {"user_id": 2, "action": "view", "time": ts(d2, 23, 59, 59)},
    ])
    msgs = message_rows(spark, [{"user_id": 1, "receiver_id": 2, "time": ts(DAY)}, {"user_id": 2, "receiver_id": None, "time": ts(d2)}])
    _write(first, scratch, "feed_actions")
    _write(msgs, scratch, "message_actions")
    return scratch


def test_feed_kpis_stream_restart_and_late_rows(spark, landing):
    first = _rows(jobs.feed_kpis_stream(spark, landing, max_files_per_trigger=1), ["observation_date"])
    assert [r[0] for r in first] == [DAY, DAY + dt.timedelta(days=1)]
    # rows arriving later, one of them late for the first day and one a repeated delivery
    late = feed_rows(spark, [
        {"user_id": 3, "action": "view", "time": ts(DAY, 9), "received_at": ts(DAY + dt.timedelta(days=4))},
        {"user_id": 1, "action": "like", "time": ts(DAY, 10), "received_at": ts(DAY + dt.timedelta(days=5))},
    ])
    _write(late, landing, "feed_actions")
    second = jobs.feed_kpis_stream(spark, landing, max_files_per_trigger=1)
    batch = kpis.feed_daily(read_feed(spark, landing)).select(
        "observation_date", "dau", "likes", "views",
        F.bround(F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")), 3).alias("ctr"),
    )
    assert _rows(second, ["observation_date"]) == _rows(batch, ["observation_date"])
    day1 = [r for r in second.collect() if r.observation_date == DAY][0]
    assert (day1.dau, day1.likes, day1.views) == (2, 2, 2)
    third = jobs.feed_kpis_stream(spark, landing)
    assert _rows(third, ["observation_date"]) == _rows(second, ["observation_date"])


@pytest.mark.parametrize("name, logs", [("feed_intraday", ["feed"]), ("feed_kpis", ["feed"]), ("slices", ["feed", "messages"])])
def test_tasks_that_land_a_batch_follow_its_size(spark, scratch, name, logs):
    """A day's rows are dealt to more tasks when there are more of them, not to a fixed number."""
    times = [{"user_id": u, "time": ts(DAY, u % 24, u % 60)} for u in range(2400)]
    feed_rows(spark, [{"action": "view", **t} for t in times]).repartition(8).write.parquet(f"{scratch}/feed_actions.parquet")
    message_rows(spark, [{"receiver_id": 1, **t} for t in times]).repartition(8).write.parquet(f"{scratch}/message_actions.parquet")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    old = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        getattr(jobs, f"{name}_stream")(spark, scratch)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    for log in logs:
        landed = spark.read.parquet(f"{dataset_tables(spark, scratch)}/streams/{name}/landing/*/{log}")
        assert landed.count() == 2400
        assert len(landed.inputFiles()) > spark.sparkContext.defaultParallelism


def test_slices_stream_matches_batch(spark, landing):
    more = message_rows(spark, [{"user_id": 2, "receiver_id": 1, "time": ts(DAY, 8), "received_at": ts(DAY + dt.timedelta(days=9))}])
    jobs.slices_stream(spark, landing, max_files_per_trigger=1)
    _write(more, landing, "message_actions")
    got = jobs.slices_stream(spark, landing, max_files_per_trigger=1)
    want = slices.daily_slices(read_feed(spark, landing), read_messages(spark, landing))
    key = ["event_date", "dimension", "dimension_value"]
    assert _rows(got, key) == _rows(want.select(*got.columns), key)


def test_messenger_stream_tables_live_under_dataset(spark, landing):
    out = jobs.messenger_activity_stream(spark, landing)
    assert {r.observation_date for r in out.collect()} == {DAY, DAY + dt.timedelta(days=1)}
    assert dataset_tables(spark, landing).startswith(warehouse_root(spark))


def test_stream_restarts_cleanly_when_output_was_removed(spark, landing, tmp_path):
    from feedpulse.session import WAREHOUSE_CONF

    first = jobs.messenger_activity_stream(spark, landing).count()
    old = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "other-warehouse"))
    try:
        assert jobs.messenger_activity_stream(spark, landing).count() == first
    finally:
        spark.conf.set(WAREHOUSE_CONF, old)
