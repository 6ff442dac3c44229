"""Helpers for comparing results regardless of row order."""

import math
import os
from collections.abc import Iterable
from datetime import datetime
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tonegauge.sources.tables import TABLE_SCHEMAS, table_path


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    rows = [tuple(map(_strip_timezone, row)) for row in result]
    return sorted(rows, key=lambda row: [repr(_round_if_float(value)) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Floats get a tolerance, since summation order affects rounding."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    expected = run_in_duckdb(query, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _strip_timezone(value: Any) -> Any:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _round_if_float(value: Any) -> Any:
    return round(value + 1e-8, 4) + 0.0 if isinstance(value, float) else value


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
