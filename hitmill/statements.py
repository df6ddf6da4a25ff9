"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package has one statement per exact query in its ``sql`` folder. The statements define the
expected results without regard for scalability, and the tests compare the Spark jobs against them.
They reference the input tables by name, along with the views in ``operators/sql/log_views.sql``.
"""

from importlib.resources import files
from types import ModuleType


def build_statement(queries: ModuleType, name: str) -> str:
    """Return the SQL for query ``name`` of a ``queries`` module, prefixed with the log views."""
    views = _read_sql_file("hitmill.operators", "log_views")
    return f"{views}\nSELECT * FROM (\n{read_raw_statement(queries, name)})"


def read_raw_statement(queries: ModuleType, name: str) -> str:
    """Return the SQL without the log views, for a query that does not read the log."""
    return _read_sql_file(queries.__package__, name)


def _read_sql_file(package: str, name: str) -> str:
    return (
        files(package)
        .joinpath("sql")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )
