"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tagtide.plans.catalog import Plan

UNSCALABLE_OPERATORS = (
    "BatchEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)
TABLES = ("posts", "post_lines", "post_feed", "watch_terms")

_SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the dataset and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the context, including scratch tables."""
    plans = []
    original_write = ClassicDataFrame.write.fget

    def record_plan(df: DataFrame) -> object:
        plans.append(get_physical_plan(df))
        return original_write(df)

    with mock.patch.object(ClassicDataFrame, "write", property(record_plan)):
        yield plans


def run_with_scalability_check(
    plan: Plan, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a plan and return its result, asserting that no final or intermediate query uses an unscalable operator."""
    with recorded_plans() as plans:
        result_df = plan.run(spark, data_dir)
    plan_text = "".join([*plans, get_physical_plan(result_df)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan_text]
    return result_df


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, converting timestamps to naive UTC regardless of the session time zone."""
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    )
    return list(zip(*columns))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual = collect_rows(df)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), dtype))
            for name, dtype in zip(result.columns, result.types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows_equal(df, result.fetchall())
