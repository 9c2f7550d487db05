"""Day keys, period predicates, counters, safe ratios and percent change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A wall-clock (TIMESTAMP_NTZ) literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_of(col: str | Column = "time") -> Column:
    """Calendar day of a wall-clock timestamp (``toDate``)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def time_between_days(start: DateLike, end: DateLike, col: str = "time") -> Column:
    """Rows whose day lies in ``start … end``, both ends inclusive.

    Written as a half-open range on the raw timestamp so Parquet receives it as pushed
    min/max filters (row groups outside the period are skipped).
    """
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    c = F.col(col)
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def restrict_days(df, start: DateLike, end: DateLike, col: str = "time", partition_col: str = "event_date"):
    """Keep the rows of ``start … end``.

    The predicate on the timestamp is pushed into the Parquet scan; when the table is
    partitioned by day (an ``event_date`` column, as in the clean tables the ingest jobs
    write), the same bounds on that column prune whole partitions before any file is read.
    """
    cond = time_between_days(start, end, col)
    if partition_col in df.columns:
        cond = cond & F.col(partition_col).between(F.lit(as_date(start)), F.lit(as_date(end)))
    return df.where(cond)


def count_action(name: str, col: str = "action") -> Column:
    """Number of rows whose action is exactly ``name`` (case and white space matter)."""
    return F.count_if(F.col(col) == F.lit(name))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE, NULL when ``den`` is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def pct_change(cur: Column | str, prev: Column | str, digits: int = 1) -> Column:
    """``(cur − prev) / prev × 100`` rounded half to even; NULL when ``prev`` is 0 or NULL."""
    c = F.col(cur) if isinstance(cur, str) else cur
    p = F.col(prev) if isinstance(prev, str) else prev
    return F.bround(safe_ratio(c - p, p) * F.lit(100.0), digits)
