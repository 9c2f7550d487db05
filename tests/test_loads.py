"""Incremental loads: only new files are read, failures leave the old table, and the user table merges forward. Rows are made up."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import catalog, ingest, kpis, users
from feedpulse.session import dataset_tables
from feedpulse.sources import loads
from feedpulse.sources.logs import read_feed, read_messages, table_path
from tests.helpers import DAY, feed_rows, message_rows, ts

LATER = DAY + dt.timedelta(days=70)


def _add(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _rows(df):
    return sorted(map(str, df.collect()))


def _expected_profiles(spark, folder):
    return _rows(users.profiles(users.activity(read_feed(spark, folder)), users.activity(read_messages(spark, folder))))


@pytest.fixture()
def logs(spark, scratch):
    _add(feed_rows(spark, [{"user_id": 1}, {"user_id": 2, "action": "LIKE"}]), scratch, "feed_actions")
    _add(message_rows(spark, [{"user_id": 2}, {"user_id": 3, "receiver_id": None}]), scratch, "message_actions")
    return scratch


def _part_files(folder, name):
    return sorted(Path(folder, f"{name}.parquet").glob("part-*"))


def test_second_load_reads_new_files_only(spark, logs, monkeypatch):
    assert catalog.feed_actions_ingest(spark, logs).count() == 2
    read = []
    tag = ingest.tag_feed_rows
    monkeypatch.setattr(ingest, "tag_feed_rows", lambda rows: read.append(rows.inputFiles()) or tag(rows))
    assert catalog.feed_actions_ingest(spark, logs).count() == 2 and sum(map(len, read)) == 0
    old = set(_part_files(logs, "feed_actions"))
    _add(feed_rows(spark, [{"user_id": 9, "time": ts(LATER)}]), logs, "feed_actions")
    assert sorted(r.user_id for r in catalog.feed_actions_ingest(spark, logs).collect()) == [1, 2, 9]
    new, = set(_part_files(logs, "feed_actions")) - old
    assert [Path(f).name for f in sum(read, [])] == [new.name]


def test_changed_and_removed_files_take_their_rows_along(spark, logs):
    with_setting = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _add(feed_rows(spark, [{"user_id": 5}]), logs, "feed_actions")
        assert catalog.feed_actions_ingest(spark, logs).count() == 3
        _add(feed_rows(spark, [{"user_id": 6}]), logs, "feed_actions")
        catalog.user_profiles(spark, logs)
        assert catalog.feed_actions_ingest(spark, logs).count() == 4
        feed_rows(spark, [{"user_id": 7, "time": ts(LATER)}, {"user_id": 1}]).write.mode("overwrite").parquet(f"{logs}/feed_actions.parquet")
        assert sorted(r.user_id for r in catalog.feed_actions_ingest(spark, logs).collect()) == [1, 7]
        assert _rows(catalog.user_profiles(spark, logs)) == _expected_profiles(spark, logs)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", with_setting)


def test_one_of_several_files_changes(spark, logs):
    catalog.feed_actions_ingest(spark, logs)
    _add(feed_rows(spark, [{"user_id": 5}]), logs, "feed_actions")
    _add(feed_rows(spark, [{"user_id": 6}]), logs, "feed_actions")
    catalog.feed_actions_ingest(spark, logs)
    spark.catalog.clearCache()
    corrected = f"{logs}/corrected"
    feed_rows(spark, [{"user_id": 66}, {"user_id": 67}]).coalesce(1).write.parquet(corrected)
    six = next(f for f in _part_files(logs, "feed_actions") if spark.read.parquet(str(f)).first().user_id == 6)
    six.write_bytes(next(Path(corrected).glob("part-*")).read_bytes())
    (six.parent / f".{six.name}.crc").unlink()
    assert sorted(r.user_id for r in catalog.feed_actions_ingest(spark, logs).collect()) == [1, 2, 5, 66, 67]


def test_failed_load_leaves_the_old_table(spark, logs, monkeypatch):
    catalog.feed_actions_ingest(spark, logs)
    table = f"{dataset_tables(spark, logs)}/feed_actions_clean"
    before = loads.current_state(spark, table)
    _add(feed_rows(spark, [{"user_id": 8}]), logs, "feed_actions")

    def broken(*_):
        raise OSError("store went away")

    with monkeypatch.context() as m:
        m.setattr(loads, "commit", broken)
        with pytest.raises(OSError):
            catalog.feed_actions_ingest(spark, logs)
    assert loads.current_state(spark, table) == before
    assert spark.read.parquet(*before.rows).count() == 2
    assert catalog.feed_actions_ingest(spark, logs).count() == 3


def test_of_two_loads_at_once_one_fails(spark, scratch):
    loads.commit(spark, scratch, loads.TableState(0, ["a"], []))
    with pytest.raises(loads.LoadConflict):
        loads.commit(spark, scratch, loads.TableState(0, ["b"], []))
    assert loads.current_state(spark, scratch) == loads.TableState(1, ["a"], [])


def test_user_table_in_portions_equals_all_at_once(spark, logs):
    portions = [
        [{"user_id": 1, "os": None, "age": 31, "time": ts(LATER, 9)}, {"user_id": 1, "os": "a", "time": ts(LATER, 9)}, {"user_id": 1, "os": "é", "time": ts(LATER, 9)}],
        [{"user_id": 1, "os": "late row", "time": ts(DAY, 1)}, {"user_id": 4, "time": ts(dt.date(1969, 12, 31), 23)}],
        [{"user_id": 1, "os": "a", "time": ts(LATER, 9)}],
    ]
    for rows in portions:
        _add(feed_rows(spark, rows), logs, "feed_actions")
        _add(message_rows(spark, [{**r, "user_id": r["user_id"] + 1} for r in rows]), logs, "message_actions")
        got = catalog.user_profiles(spark, logs)
        assert _rows(got) == _rows(catalog.user_profiles(spark, logs)) == _expected_profiles(spark, logs)
    one = {r.user_id: r for r in got.collect()}
    assert (one[1].os, one[1].age, one[1].active_days, one[1].first_feed_day, one[1].first_message_day) == ("é", 31, 2, DAY, None)
    assert (one[4].first_feed_day, one[3].first_message_day, one[3].exp_group) == (dt.date(1969, 12, 31), None if 3 not in one else DAY, None)


def test_latest_day_of_a_partitioned_log_reads_no_times(spark, logs):
    catalog.feed_actions_ingest(spark, logs)
    clean = spark.read.option("basePath", f"{dataset_tables(spark, logs)}/feed_actions_clean/rows").parquet(
        *loads.current_state(spark, f"{dataset_tables(spark, logs)}/feed_actions_clean").rows
    )
    assert catalog.latest_event_day(clean) == catalog.latest_event_day(read_feed(spark, logs)) == DAY


def test_cross_service_figures_read_no_old_messages(spark, logs):
    report = DAY + dt.timedelta(days=1)
    assert catalog.cross_service_dau_dod(spark, logs, report).first().dau == 1
    assert _rows(catalog.message_senders(spark, logs)) == _rows(kpis.senders(read_messages(spark, logs)))
    plan = catalog.cross_service_dau_dod(spark, logs, report)._jdf.queryExecution().executedPlan().toString()
    assert table_path(logs, "message_actions") not in plan
    _add(message_rows(spark, [{"user_id": 1, "time": ts(LATER)}]), logs, "message_actions")
    assert catalog.cross_service_dau_dod(spark, logs, report).first().dau == 2
    by_day = catalog.cross_service_dau_no_lookahead(spark, logs).first()
    assert (by_day.dau, by_day.feed_dau) == (1, 2)
