"""Reference implementations of the jobs in DuckDB SQL over the input tables, one file per job.

The queries favour clear correctness over performance, and the tests compare job output to them.
Shared views, such as `candidates`, are defined once in `views/`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def _read_sql_files(folder) -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sorted(folder.iterdir(), key=str)
        if path.name.endswith(".sql")
    }


def prepend_views(query: str) -> str:
    """Return the query as a single statement, with the views it depends on prepended as CTEs."""
    views = _read_sql_files(_SQL_DIR / "views")
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_dependencies(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def load_statements() -> dict[str, str]:
    """Return a runnable SQL statement for each job that has one, keyed by job name."""
    return {
        name: prepend_views(query) for name, query in _read_sql_files(_SQL_DIR).items()
    }
