"""Reference implementations of the jobs in DuckDB SQL.

The queries favour clarity over speed and are written independently of the Spark plans. The jobs
never run them; the tests use them to verify the Spark results.
"""

from __future__ import annotations

from importlib.resources import files


def get_sql_definitions() -> dict[str, str]:
    """Return the available reference queries, keyed by job name."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in ("intentcast.plans", "intentcast.streaming")
        for path in sorted((files(package) / "sql").iterdir(), key=str)
        if path.name.endswith(".sql")
    }
