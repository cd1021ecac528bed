"""Reference SQL for DuckDB, stating exactly what a job returns.

Each ``<job>.sql`` file beside the job modules is a self-contained query over the input
tables registered as views under their own names. Tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
