"""Helpers for comparing Spark results with DuckDB results on the same Parquet files."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pactmill import queries
from pactmill.sources.schemas import INPUT_SCHEMAS

SQL_FILES = {path.stem: path for path in Path(queries.__file__).parent.glob("*/*.sql")}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Load the input tables that a query references into DuckDB and run it."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if table_name in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {table_name} AS FROM read_parquet('{file_pattern}')"
                )
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the reference SQL files stored alongside the jobs."""
    return run_sql(SQL_FILES[query_name].read_text("utf-8"), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted in ascending order."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [value for value in row if not isinstance(value, float)]
        rounded_floats = [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]
        return str(list(map(str, exact_values))), str(rounded_floats)

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return type(left) is type(right) and left == right
