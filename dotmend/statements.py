"""Reference SQL queries that define the expected job results.

Each job with an exact result has a ``sql/<job>.sql`` file next to its code, written in DuckDB's
dialect using the shared CTEs in ``plans/sql/shared_terms.sql``. The queries favour clarity over
speed, and the tests compare job output against them.
"""

from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in (files("dotmend") / package / "sql").iterdir()
}
_SHARED_CTES_FILE = _SQL_FILES.pop("shared_terms")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_SQL_FILES)


def get_result_sql(job_name: str) -> str:
    """Return the SQL that computes a job's expected result from the platform's tables."""
    return with_shared_ctes(_SQL_FILES[job_name].read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    return f"{_SHARED_CTES_FILE.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
