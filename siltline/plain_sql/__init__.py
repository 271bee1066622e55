"""Reference DuckDB SQL defining each job's expected result, not optimized for scale.

A job's query is ``sql/<job>.sql`` next to its module, and the tests compare the job against it. The
``.sql`` files in this folder define CTEs shared by several queries, such as ``csv_records``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def _collect_ctes(query: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for name in _TABLE_NAME.findall(query):
        sql_path = Path(__file__).with_name(f"{name}.sql")
        if sql_path.exists():
            sql = sql_path.read_text("utf-8")
            ctes |= {**_collect_ctes(sql), name: sql}
    return ctes


def with_ctes(query: str) -> str:
    """Make a query self-contained by prepending the shared CTEs it references."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _collect_ctes(query).items()
    ]
    if "seen_uploads" in _TABLE_NAME.findall(query):
        ctes.insert(
            0, Path(__file__).with_name("uploads_as_landing.sql").read_text("utf-8")
        )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, or None for estimates and models, which have no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_ctes(sql_path.read_text("utf-8")) if sql_path.exists() else None
