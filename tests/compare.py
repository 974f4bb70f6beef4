"""Helpers for querying a data directory with DuckDB and for order-insensitive row comparison."""

import math
from collections import Counter
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from matchup_analytics.plans.catalog import JOBS
from matchup_analytics.schemas import INPUT_COLUMNS

# Reference SQL by job name, for the jobs that have a SQL equivalent.
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def connect(data_dir):
    """Return a DuckDB connection loaded with the input tables in ``data_dir``.

    The tables are copied in because DuckDB relies on Parquet statistics, which do not account for NaN.
    """
    connection = duckdb.connect()
    for name in INPUT_COLUMNS:
        connection.from_arrow(pq.read_table(Path(data_dir) / f"{name}.parquet")).create(
            name
        )
    return connection


def query(data_dir, statement):
    """Run a SQL statement and return the result as a pandas DataFrame."""
    with connect(data_dir) as connection:
        return connection.execute(statement).df()


def assert_matches_sql(df, data_dir, statement):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    with connect(data_dir) as connection:
        result = connection.execute(statement)
        expected_schema = [(name, str(dtype)) for name, dtype, *_ in result.description]
        assert [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
        ] == expected_schema
        assert_rows(df, result.fetchall())


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame has exactly the expected rows, in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def count_rows_written(root):
    """Count the rows written to each table under ``root``, including earlier table versions."""
    counts = Counter()
    for file in Path(root).glob("*/data/**/*.parquet"):
        counts[file.relative_to(root).parts[0]] += pq.read_metadata(file).num_rows
    return counts


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
