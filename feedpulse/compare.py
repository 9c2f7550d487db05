"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Used by the test-suite: rows are matched as multisets, numbers within a relative
tolerance, NULL equal to NULL.
"""

from __future__ import annotations

import math
from collections import Counter

TABLES = ["feed_actions", "message_actions", "experiments", "ad_campaigns"]


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def compare(spark_df, data_dir: str, sql: str, digits: int = 9) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when they agree)."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} duckdb={cols}")
        common = [c for c in cols if c in spark_df.columns]
        idx = [cols.index(c) for c in common]
        expected = [tuple(r[i] for i in idx) for r in expected]
        spark_df = spark_df.select(*common)
    got = [tuple(r) for r in spark_df.collect()]
    a = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if a != b:
        only_a = sorted((a - b).elements(), key=_key)[:5]
        only_b = sorted((b - a).elements(), key=_key)[:5]
        problems.append(f"rows differ ({len(got)} vs {len(expected)}): spark-only {only_a} duckdb-only {only_b}")
    return problems
