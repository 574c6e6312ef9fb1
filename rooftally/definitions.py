"""Reference SQL definitions of the jobs with exact results, run by DuckDB against the raw tables.

Each job's query is in ``sql/<job>.sql`` next to its module. The queries favour readability over scalability: they
cross join searches with listings and sort entire groups. The tests check each job's output against its query.
"""

import inspect
import re
from collections.abc import Callable, Iterator
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "plans" / "sql" / "views"


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def _resolve_view_dependencies(query: str) -> Iterator[Path]:
    """Yield the paths of the shared views a query references, recursively and in dependency order."""
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if (view_path := _VIEWS_DIR / f"{name}.sql").exists():
            yield from _resolve_view_dependencies(view_path.read_text())
            yield view_path


def prepend_views(query: str) -> str:
    """Return the query with the shared views it depends on prepended as CTEs."""
    ctes = [
        f"{path.stem} AS (\n{path.read_text()})"
        for path in dict.fromkeys(_resolve_view_dependencies(query))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def has_sql_definition(job: Callable) -> bool:
    """Return whether the job has reference SQL. Jobs with implementation-specific ids, estimates or wording don't."""
    return _get_sql_path(job).exists()


def definition(job: Callable) -> str:
    """Return the self-contained reference query for the job with its default parameters."""
    return prepend_views(_get_sql_path(job).read_text())
