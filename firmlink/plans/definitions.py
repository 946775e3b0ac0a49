"""DuckDB reference queries that define the expected output of the built-in jobs.

They read the input tables as views of the same names and share the views in `sql/_shared.sql`.
Queries in `sql/partial` omit columns that the inputs do not determine, such as processing times.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query for their full output."""
    names = (
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
    return sorted(name for name in names if not name.startswith("_"))


def load_sql_definition(name: str) -> str:
    """Load the reference query for a job or for `partial/<name>`, including the shared views."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text("utf-8"))


def with_shared_views(query: str) -> str:
    """Wrap `query` so that the shared views are in scope."""
    return f"{(_SQL_DIR / '_shared.sql').read_text('utf-8')}\nSELECT * FROM (\n{query})"
