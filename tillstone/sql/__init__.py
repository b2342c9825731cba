"""Reference implementations of the jobs in plain DuckDB SQL.

A job's statement is stored in ``sql/JOB.sql`` next to the job's module. It is written for clarity
rather than speed, and the tests compare the job's output against it. CTEs shared by several
statements, such as ``sales``, are defined once, each in its own file in this directory.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_job_statement(job: Callable) -> str | None:
    """Return a job's SQL with its shared CTEs, or None. Table names match the data directory."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return prepend_shared_ctes(_read(path)) if path.exists() else None


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, in dependency order."""
    unvisited_ctes = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}
    definitions = []

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in unvisited_ctes:
                definition = _read(unvisited_ctes.pop(name))
                collect_ctes(definition)
                definitions.append(f"{name} AS (\n{definition}\n)")

    collect_ctes(query)
    if not definitions:
        return query
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{query}\n)"


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()
