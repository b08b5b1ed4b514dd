"""Expected-result SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file sits beside the code that computes the job, and the scoring
reports' SQL is in :mod:`slarisk.operators.scoring_sql`.  All of it runs in DuckDB over
the data folder's tables registered as views under their names; the test suite
compares every such job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def expected_sql_files() -> dict[str, Path]:
    """Job name -> path of its expected-result SQL file."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def all_expected_sql() -> dict[str, str]:
    """Job name -> expected-result SQL text: the ``.sql`` files and the scoring SQL constants."""
    from slarisk.operators.scoring_sql import SCORING_EXPECTED_SQL

    out = {name: path.read_text() for name, path in expected_sql_files().items()}
    out.update(SCORING_EXPECTED_SQL)
    return out


def expected_sql(name: str) -> str:
    """The expected-result SQL text of job ``name``."""
    return all_expected_sql()[name]
