"""A deterministic look at the first rows of a result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``keys`` (a top-k: Spark keeps only ``n`` rows per task before merging)."""
    return df.orderBy(*keys).limit(n)
