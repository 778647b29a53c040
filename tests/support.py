"""Test helpers for running SQL, comparing results, and inspecting query plans and output files."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.sources.tables import TABLE_SCHEMAS, table_path
from quotelake.workspace import create_small_df

SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        result = connection.sql(sql)
        types = [
            SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows."""
    return run_sql(sql, data_dir)[1]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(df.select(*(columns or ("*",))).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors don't reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]
        return exact_values, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Iterable, dtype: str = "string"
) -> list:
    """Apply a column function to the given values and collect the results."""
    df = create_small_df(spark, ([value] for value in values), {"value": dtype})
    return [result for (result,) in df.select(function(col("value"))).collect()]


def to_naive_utc(timestamp: datetime | None) -> datetime | None:
    """Convert a datetime to naive UTC, matching the timestamps that these tests collect."""
    return timestamp and timestamp.astimezone(UTC).replace(tzinfo=None)


def get_file_mtimes(root: str) -> dict[str, int]:
    """Return the modification time of each file under ``root``, excluding Hadoop checksum files."""
    files = (
        path
        for path in Path(root).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    monkeypatch, target, name: str, when: Callable[..., bool] = lambda *_: True
) -> None:
    """Patch a function to raise ``SimulatedCrash`` if its positional arguments satisfy ``when``."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
