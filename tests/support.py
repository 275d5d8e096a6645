"""Test helpers for comparing Spark results with DuckDB results and literal rows."""

import math
import tracemalloc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from scorecellar.plans.ratings.study import ID_COLUMNS


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def with_transient_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 50)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")
            yield batch.slice(50)

    return df.mapInArrow(fail_first_attempt, df.schema)


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    """Return the peak memory allocated by Python and NumPy while ``func`` runs, in MB."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL on the Parquet tables in ``data_dir`` and return column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


def table(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table with IDs as strings, so null is a regular key and no precision is lost."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    ids = {
        key: list(map(str, arrow_table[key].to_pylist()))
        for key in ID_COLUMNS
        if key in arrow_table.column_names
    }
    return arrow_table.to_pandas().assign(**ids)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""

    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return [
        tuple(map(strip_timezone, row.values())) for row in df.toArrow().to_pylist()
    ]


def _sort_key(row: Sequence) -> tuple:
    """Order by non-float values first, so rounding errors cannot reorder rows that have a key."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        (value is None, value or 0) for value in row if isinstance(value, float | None)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return type(actual) is type(expected) and actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan before adaptive query execution changes it."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the output row count of the single scan in ``df``, after Parquet data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
