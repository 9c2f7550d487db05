"""Column expressions shared by the jobs. All run inside the JVM."""

from feedpulse.functions.columns import (
    as_date,
    count_action,
    day_of,
    pct_change,
    restrict_days,
    safe_ratio,
    time_between_days,
    ts_literal,
)
from feedpulse.functions.hashing import poisson1, uniform01, xxh64_bucket
from feedpulse.functions.stats import normal_two_sided_p, student_t_two_sided_p

__all__ = [
    "as_date",
    "count_action",
    "day_of",
    "normal_two_sided_p",
    "pct_change",
    "restrict_days",
    "poisson1",
    "safe_ratio",
    "student_t_two_sided_p",
    "time_between_days",
    "ts_literal",
    "uniform01",
    "xxh64_bucket",
]
