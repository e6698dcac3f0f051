"""Helpers for comparing DataFrames with DuckDB results, other DataFrames and expected rows."""

import math
from collections.abc import Callable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, raise_error, when

from marquee.sources.schemas import SOURCE_COLUMNS
from marquee.statements import get_job_sql, prepend_ctes


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for table in SOURCE_COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
        )
    return connection


def run_job_sql(job: Callable, source_dir: str) -> pa.Table:
    """Run the job's reference SQL in DuckDB and return an Arrow table."""
    return pa.table(connect_duckdb(source_dir).sql(get_job_sql(job)))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order.

    Doubles are compared to nine significant digits.
    """
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.count)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            is_close = (
                name in double_columns
                and None not in (actual_value, expected_value)
                and math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                )
            )
            assert (
                actual_value == expected_value or is_close
            ), f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert_same_table(actual_df, expected_df.toArrow())


def inject_failure(df: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Add a filter that fails any task processing a row that matches ``condition``."""
    failure = raise_error("made-up failure").cast("boolean")
    return df.where(when(lit(condition), failure).otherwise(True))


def query_rows(source_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the source tables and the library's CTEs, and return its rows."""
    return connect_duckdb(source_dir).sql(prepend_ctes(sql)).fetchall()


def query_pandas(source_dir: str, sql: str) -> pd.DataFrame:
    """Like :func:`query_rows`, but return a pandas DataFrame."""
    return connect_duckdb(source_dir).sql(prepend_ctes(sql)).df()
