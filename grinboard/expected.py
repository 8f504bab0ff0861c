"""Reference DuckDB SQL queries that define the expected output of the jobs.

Each ``.sql`` file is stored next to its job and named after it. The queries favor clarity over
scalability, and the tests compare job output against them. They expect each table to be
registered as a view of the same name, and may use the shared CTEs in ``definitions.sql``.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_reports_with_sql() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/**/*.sql"))


def load_expected_sql(name: str) -> str:
    """Load the reference query for the job ``name``, including the shared CTEs."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return with_common_ctes(path.read_text(encoding="utf-8"))


def with_common_ctes(query: str) -> str:
    """Wrap ``query`` so that the shared CTEs are in scope."""
    common_ctes = (_PACKAGE_DIR / "definitions.sql").read_text(encoding="utf-8")
    return f"{common_ctes}\nSELECT * FROM (\n{query}\n)"
