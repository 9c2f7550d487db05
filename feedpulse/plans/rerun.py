"""Late-data rerun of the slice table, driven by a ``received_at`` high-water mark.

Rows that land after a daily load are never seen by it. Given the mark of the last load,
the affected days are the event days of rows received after it; only those days are
recomputed (over all their stored rows) and replaced in the slice table. The new mark is
the latest arrival in either log, so a second run with it affects no day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import day_of, time_between_days
from feedpulse.plans import slices
from feedpulse.sources.tables import overwrite_partitions, table_exists

MARK_SCHEMA = T.StructType(
    [
        T.StructField("previous_mark", T.TimestampNTZType()),
        T.StructField("new_mark", T.TimestampNTZType()),
        T.StructField("affected_days", T.IntegerType()),
    ]
)


def arrivals_by_day(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Latest arrival per event day over both logs (one row per calendar day)."""
    both = feed.select(day_of("time").alias("d"), "received_at").unionByName(
        messages.select(day_of("time").alias("d"), "received_at")
    )
    return both.groupBy("d").agg(F.max("received_at").alias("last"))


def scan_marks(feed: DataFrame, messages: DataFrame, mark: dt.datetime) -> tuple[list[dt.date], dt.datetime | None]:
    """Event days with rows received after ``mark``, and the latest arrival, in one pass over both logs."""
    rows = arrivals_by_day(feed, messages).collect()
    days = sorted(r["d"] for r in rows if r["d"] is not None and r["last"] is not None and r["last"] > mark)
    latest = max((r["last"] for r in rows if r["last"] is not None), default=None)
    return days, latest


def affected_days(feed: DataFrame, messages: DataFrame, mark: dt.datetime) -> list[dt.date]:
    """Event days of rows received after ``mark`` in either log (at most one per calendar day)."""
    return scan_marks(feed, messages, mark)[0]


def _blocks(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Contiguous runs of days, so each run becomes one pushed-down time range."""
    out: list[tuple[dt.date, dt.date]] = []
    for d in days:
        if out and d == out[-1][1] + dt.timedelta(days=1):
            out[-1] = (out[-1][0], d)
        else:
            out.append((d, d))
    return out


def slices_for_days(feed: DataFrame, messages: DataFrame, days: list[dt.date]) -> DataFrame:
    cond = None
    for lo, hi in _blocks(days):
        c = time_between_days(lo, hi)
        cond = c if cond is None else (cond | c)

    def keep(df: DataFrame) -> DataFrame:
        if "event_date" in df.columns:  # day-partitioned table: prune partitions too
            return df.where(cond & F.col("event_date").isin(days))
        return df.where(cond)

    return slices.daily_slices(keep(feed), keep(messages))


def rerun_late_days(spark: SparkSession, feed: DataFrame, messages: DataFrame, mark: dt.datetime,
                    table_path: str, marks_path: str) -> DataFrame:
    """Replace the affected days in the slice table, record the new mark, return the replaced rows."""
    days, latest = scan_marks(feed, messages, mark)
    record = spark.createDataFrame([(mark, max(latest or mark, mark), len(days))], MARK_SCHEMA)
    if not days:
        record.write.mode("append").parquet(marks_path)
        return spark.createDataFrame([], slices.daily_slices(feed, messages).schema)
    fresh = slices_for_days(feed, messages, days)
    overwrite_partitions(fresh, table_path, ["event_date"])
    # the mark comes last: after a failure before this point the next run finds the same days again
    record.write.mode("append").parquet(marks_path)
    back = spark.read.parquet(table_path).where(F.col("event_date").isin(days))
    return back.select(*[F.col(c).cast(t) for c, t in fresh.dtypes])


def last_mark(spark: SparkSession, marks_path: str) -> dt.datetime | None:
    """The latest stored mark; None before the first run."""
    if not table_exists(spark, marks_path):
        return None
    return spark.read.schema(MARK_SCHEMA).parquet(marks_path).agg(F.max("new_mark").alias("m")).first()["m"]
