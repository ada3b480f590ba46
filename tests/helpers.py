"""Test helpers for comparing against DuckDB, collecting results and injecting write failures."""

import io
import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from stockwarden.crosscheck import build_crosscheck_sql
from tests.feeds import FEED_COLUMNS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def stopping_at(folder: str, damage: str = "nothing") -> Iterator[None]:
    """Raise `SimulatedFailure` on Parquet writes to `folder` after writing `nothing`, `part` or `all`."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer: DataFrameWriter, path: str, **options) -> None:
        if path != folder:
            return original_write(writer, path, **options)
        existing_files = data_files(folder)
        if damage != "nothing":
            original_write(writer, path, **options)
        if damage == "part":
            min(data_files(folder) - existing_files).unlink()
        raise SimulatedFailure(folder)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        yield


@contextmanager
def watching_writes(look: Callable[[DataFrame], object]) -> Iterator[list]:
    """Call `look` on the DataFrame before each Parquet write and record the results."""
    original_write = DataFrameWriter.parquet
    observations = []

    def inspect_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        observations.append(look(writer._df))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield observations


def max_shuffle_partitions(df: DataFrame, key: str) -> int:
    """Return the largest partition count among planned shuffles whose first key is `key`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    partition_counts = re.findall(
        rf"Exchange \w+partitioning\({key}#.*, (\d+)\), [A-Z]", plan.getvalue()
    )
    return max(map(int, partition_counts), default=0)


def data_files(folder: str) -> set[Path]:
    """Return the Parquet files under a local directory. Spark names each output file uniquely."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def values(df: DataFrame, *exprs: str) -> list:
    """Collect SQL expressions as sorted tuples, or as sorted scalars for a single expression."""
    rows = sorted(map(tuple, df.selectExpr(*exprs).collect()), key=_sort_key)
    return rows if len(exprs) > 1 else [value for (value,) in rows]


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the feeds in `folder` and return Spark-style dtypes and the rows."""
    with duckdb.connect() as conn:
        for feed_name in FEED_COLUMNS:
            conn.sql(f"CREATE VIEW {feed_name} AS FROM '{folder}/{feed_name}.parquet'")
        result = conn.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def crosscheck_rows(folder: str, query_name: str) -> list[dict]:
    """Run a cross-check query and return its rows as dictionaries."""
    dtypes, rows = run_sql(folder, build_crosscheck_sql(query_name))
    return [dict(zip(dict(dtypes), row, strict=True)) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return non_float_key, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, datetime) and isinstance(expected, datetime):
        return actual.astimezone(UTC) == expected.replace(tzinfo=UTC)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert rows match in any order, counting duplicates and tolerating float summation error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for actual_row, expected_row in pairs:
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query's result."""
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows)
