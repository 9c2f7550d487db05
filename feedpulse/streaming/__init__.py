"""Structured Streaming versions of the daily KPI, intraday, messenger and slice jobs."""

from feedpulse.streaming.jobs import (
    DayRecompute,
    feed_intraday_stream,
    feed_kpis_stream,
    messenger_activity_stream,
    run_day_recompute_stream,
    slices_stream,
    stream_source,
)

__all__ = [
    "DayRecompute",
    "feed_intraday_stream",
    "feed_kpis_stream",
    "messenger_activity_stream",
    "run_day_recompute_stream",
    "slices_stream",
    "stream_source",
]
