"""DuckDB SQL reference implementations of the queries, used by tests to verify their output.

The statements favour readability over performance. Each table must be registered as a view of the same name.
"""

from importlib.resources import files


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs from ``terms.sql``, such as ``kept`` and ``offences``, to a query."""
    return f"{_read_sql_file('terms')}\nSELECT * FROM (\n{query}\n)"


def load_statement(name: str) -> str:
    """Load the SQL statement for the named query, including the shared CTEs."""
    return prepend_shared_ctes(_read_sql_file(name))


def list_statement_names() -> list[str]:
    """List the names of the queries that have a reference SQL statement."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in names if name != "terms")


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
