"""Helpers for comparing results from Spark, DuckDB and plain Python."""

import datetime as dt
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shoptrail.sources.inputs import INPUT_SCHEMAS


def to_records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Convert rows to dictionaries, normalizing timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [{name: _to_utc(value) for name, value in row.items()} for row in result]


def read_input_records(data_dir: str, table_name: str) -> list[dict]:
    return to_records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a small tolerance."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_utc(value):
    if isinstance(value, dt.datetime):
        return (
            value.astimezone(dt.UTC) if value.tzinfo else value.replace(tzinfo=dt.UTC)
        )
    return value


def _sort_key(row: dict):
    values = [row[name] for name in sorted(row)]
    exact_key = [repr(0.0 if isinstance(value, float) else value) for value in values]
    return exact_key, [value for value in values if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
