"""Helpers for comparing a job's result with its reference SQL query."""

import math
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from dealcast.jobs import load_sql_statements
from dealcast.sources.tables import SCHEMAS

SQL_STATEMENTS = load_sql_statements()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql_statement(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL statement against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(SQL_STATEMENTS[name])


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as the named SQL statement."""
    expected = run_sql_statement(name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df.collect(), expected.fetchall())


def to_pandas(relation: duckdb.DuckDBPyRelation) -> pd.DataFrame:
    """Convert a DuckDB relation to a pandas DataFrame."""
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)
