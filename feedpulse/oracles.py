"""DuckDB statements of what the jobs return, used to test the Spark plans.

Each statement lives in ``feedpulse/plans/sql/<job>.sql``, reads views named after the
tables (``feed_actions``, ``message_actions``, ``experiments``, ``ad_campaigns``) and uses
the same default parameters as ``feedpulse.plans.catalog``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracles()
