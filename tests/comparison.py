"""Order-insensitive row comparison, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from coldhaul.queries import plain_sql
from coldhaul.queries.dataset import TABLE_SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB and return its rows. It may use `plain_sql`'s shared relations."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(
            plain_sql.expand_statement(statement.strip())
        ).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        sql_types = [
            (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
        ]
        assert result_df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_types
        ]
        assert_same_rows(result_df, cursor.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    mismatches = [(a, b) for a, b in zip(left, right) if not _rows_match(a, b)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, such as {mismatches[:2]}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected_rows), key=sort_key)


def _rows_match(left: tuple, right: tuple) -> bool:
    return left == right or (
        len(left) == len(right) and all(map(_values_match, left, right))
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
