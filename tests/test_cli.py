"""The command-line entry, the slice writer modes and the daily unit of work."""

import datetime as dt

import pytest

from feedpulse.__main__ import jobs, main
from feedpulse.plans import catalog
from feedpulse.sources.tables import write_slices


def test_cli_lists_and_runs(spark, data_root, capsys, scratch):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "feed_kpis" in listed and "ab_test_run" in listed and "slices_stream" in listed
    assert set(jobs()) >= {"feed_kpis", "daily_slices_etl", "daily_run"}
    out = f"{scratch}/kpis"
    assert main(["feed_kpis", str(data_root / "sf0.01"), "--as-of", "2024-06-23", "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.observation_date == dt.date(2024, 6, 22)


def test_write_slices_modes(spark, scratch):
    df = spark.createDataFrame([(dt.date(2024, 6, 1), "os", "iOS", 1)], "event_date date, dimension string, dimension_value string, views long")
    path = f"{scratch}/slices"
    write_slices(df, path)
    write_slices(df, path)
    assert spark.read.parquet(path).count() == 1
    write_slices(df, path, mode="append")
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(ValueError):
        write_slices(df, path, mode="merge")


def test_daily_run(spark, data_root):
    parts = catalog.daily_run(spark, str(data_root / "sf0.01"), as_of="2024-06-30")
    assert set(parts) == {"slices", "feed_report", "app_report"}
    assert {r.event_date for r in parts["slices"].collect()} == {dt.date(2024, 6, 29)}
    assert parts["feed_report"].first().observation_date == dt.date(2024, 6, 29)
