"""Physical plans: day filters reach the Parquet scan, scans are pruned, raw events are hash-aggregated."""

import datetime as dt

import pytest

from feedpulse.plans import catalog, kpis, slices
from feedpulse.sources.logs import read_feed, read_messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def logs(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    d = str(data_root / "sf0.01")
    return d, read_feed(spark, d), read_messages(spark, d)


def test_day_filter_is_pushed_and_columns_pruned(logs):
    _, feed, _ = logs
    plan = _plan(kpis.feed_kpis(feed, "2024-06-30"))
    assert "GreaterThanOrEqual(time,2024-06-29T00:00)" in plan and "LessThan(time,2024-06-30T00:00)" in plan
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in plan


def test_experiment_scan_prunes_period_and_arms(spark, logs):
    d, _, _ = logs
    plan = _plan(catalog.user_ctr(spark, d))
    assert "In(exp_group, [1,2])" in plan and "GreaterThanOrEqual(time,2024-05-31T00:00)" in plan


def test_daily_etl_hash_aggregates_raw_events_once_per_log(logs):
    _, feed, msgs = logs
    day = dt.date(2024, 6, 30)
    plan = _plan(slices.daily_slices(feed, msgs, day, day))
    scans = plan.count("FileScan parquet")
    # feed once, messages twice (sender counters and the receivers of the day)
    assert scans == 3
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_shared_intermediates_scan_each_log_once(spark, logs):
    d, _, _ = logs
    for job in (catalog.retention_by_source, catalog.weekly_audience, catalog.ctr_histogram, catalog.experiment_tests_all):
        assert _plan(job(spark, d)).count("FileScan parquet") == 0  # reads only its checkpointed intermediate


def test_semi_join_against_distinct_senders(logs):
    _, feed, msgs = logs
    plan = _plan(kpis.cross_service_dau_series(feed, msgs, "2024-07-01"))
    assert "LeftSemi" in plan


def test_day_partitioned_logs_prune_partitions(spark, logs, scratch):
    d, feed, msgs = logs
    from feedpulse.functions.columns import day_of
    from feedpulse.sources.logs import FEED_SCHEMA, MESSAGE_SCHEMA

    feed.withColumn("event_date", day_of("time")).write.partitionBy("event_date").parquet(f"{scratch}/feed_actions.parquet")
    msgs.withColumn("event_date", day_of("time")).write.partitionBy("event_date").parquet(f"{scratch}/message_actions.parquet")
    pfeed = spark.read.schema(FEED_SCHEMA).parquet(f"{scratch}/feed_actions.parquet")
    pmsgs = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/message_actions.parquet")
    assert "event_date" in pfeed.columns
    day = dt.date(2024, 6, 30)
    df = slices.daily_slices(pfeed, pmsgs, day, day)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    want = slices.daily_slices(feed, msgs, day, day)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, want.collect()))
