"""Helpers for reading job output and comparing it with reference SQL or expected rows."""

import csv
import datetime
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starwright.plain_sql import with_common_ctes

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(input_dir).glob("*.parquet"):
        source = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def query_rows(input_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the exports, with the common CTEs in scope, and return its rows."""
    return connect(input_dir).execute(with_common_ctes(statement)).fetchall()


def read_csv_output(directory: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and rows from a directory of CSV part files, in file order."""
    parts = [
        list(csv.reader(part.open(newline="", encoding="utf-8")))
        for part in sorted(directory.glob("part-*"))
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


def assert_matches_sql(result: DataFrame, input_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    cursor = connect(input_dir).execute(statement)
    columns = [
        (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in cursor.description
    ]
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(result.collect(), cursor.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (index, round(value, 6))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
