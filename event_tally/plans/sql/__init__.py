"""Brute-force SQL (DuckDB dialect) stating what several batch jobs return.

Each file reads the project's tables as views named after them and computes
one job's result by brute force.  Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def load(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """All brute-force SQL names available."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
