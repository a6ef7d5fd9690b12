"""DuckDB SQL reference implementations of selected queries, used to verify results in tests."""

from pathlib import Path


def get_sql_statement(query_name: str) -> str:
    """Return the SQL for a function in `queries`. It expects views named after the input tables."""
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text("utf-8")
