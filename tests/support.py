"""Helpers for comparing results, injecting failures and inspecting query plans."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from typing import TypeVar
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import SCHEMAS
from tierhouse import Lakehouse
from tierhouse.sources.scratch import generate_unique_suffix

T = TypeVar("T")


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, ignoring order but preserving duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(values.to_pylist() for values in rows.columns))
    return Counter(_to_hashable(tuple(row)) for row in rows)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with the raw tables under `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert to_multiset(actual) == to_multiset(expected)


def _normalize_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_normalize_type(dtype.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def reopen_lakehouse(spark: SparkSession, root: Path) -> Lakehouse:
    """Simulate a process restart by opening the lakehouse at `root` with an empty catalog namespace."""
    return Lakehouse(spark, str(root), namespace=f"test_{generate_unique_suffix()}")


def read_silver_view(lakehouse: Lakehouse, name: str) -> DataFrame:
    return lakehouse.spark.table(lakehouse.silver(name).name)


def run_concurrently(
    names: Iterable[str], func: Callable[[str], T]
) -> dict[str, Future[T]]:
    """Call `func` for each name in a thread pool. Small Spark jobs mostly wait, so this is much faster."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session config for the duration of a `with` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_task_failure(df: DataFrame, condition: Column) -> DataFrame:
    """Return `df` with its last column set to fail the task when evaluated for a row matching `condition`."""
    last_col = df.columns[-1]
    return df.withColumn(
        last_col,
        F.when(condition, F.raise_error("made to fail")).otherwise(F.col(last_col)),
    )


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_after(owner: type, method: str, calls: int):
    """Patch `method` to run normally `calls` times, then raise `SimulatedCrash` on every later call."""
    original = getattr(owner, method)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= calls:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]
