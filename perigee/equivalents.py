"""Equivalent SQL queries for validating job results with DuckDB.

A job's query is stored in `sql/<job name>.sql` next to its module. It reads each extract as a
view of the same name and may reference the CTEs defined in the shared files listed below.
"""

from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

_SHARED_RELATIONS = (
    ("perigee.sources", "decoded_inputs"),
    ("perigee.plans", "loaded_tables"),
    ("perigee.sources", "recorded_answers"),
)


def has_equivalent_sql(job: Callable) -> bool:
    """Return whether the job has a SQL equivalent. Estimates, models and file layouts have none."""
    return _get_job_sql_file(job).is_file()


def equivalent_sql(job: Callable) -> str:
    """Return a self-contained SQL query that produces the same rows as the job."""
    return with_shared_relations(_get_job_sql_file(job).read_text(encoding="utf-8"))


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTE definitions to a query."""
    ctes = ",\n".join(
        _file(*resource).read_text(encoding="utf-8").strip()
        for resource in _SHARED_RELATIONS
    )
    return f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{query})"


def _get_job_sql_file(job: Callable) -> Traversable:
    return _file(job.__module__.rpartition(".")[0], job.__name__)


def _file(package: str, name: str) -> Traversable:
    return resources.files(package) / "sql" / f"{name}.sql"
