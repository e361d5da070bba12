"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes a query's full result over the tables
registered as views under their own names, with the default parameters of
:mod:`powercohort.plans.jobs`.  They are written in the long, literal form
(windows, centred sums, correlated steps) so that they check the Spark plans'
rewrites independently.  Tests compare each query with its file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
