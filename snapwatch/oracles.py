"""Reference SQL of the jobs, for testing them against DuckDB.

Each ``<job>.sql`` file beside the job's module states in plain SQL what the
job returns, over the stored tables registered as views under their names.
Jobs whose result SQL cannot state (HTML parsing, the sticky walk, streams)
have no file.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text, from every ``.sql`` file of the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}


ORACLE_SQL = reference_sql()
