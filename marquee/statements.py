"""Reference DuckDB SQL queries that define each job's expected output.

Each query is stored next to its job's code, in a file named after the job, and may select from
other queries by name. They are written for clarity, not speed: the tests compare job output against
them, and they can be used to spot-check results on a small extract.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def get_job_sql(job: Callable) -> str | None:
    """Return a self-contained query over the source tables, or None if the job has no SQL form."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return prepend_ctes(path.read_text(encoding="utf-8")) if path.exists() else None


def prepend_ctes(sql: str) -> str:
    """Prepend the named queries that ``sql`` depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if name in _SQL_FILES:
            query = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies
