"""Helpers for comparing Spark results with DuckDB SQL results on the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokelake.sources.tables import TABLE_SCHEMAS, get_table_location


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            location = Path(get_table_location(data_dir, name))
            if location.exists():
                path_pattern = location / "*.parquet" if location.is_dir() else location
                conn.read_parquet(str(path_pattern)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    assert actual.column_names == expected.column_names
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{name} differs: {actual.slice(mismatch_index, 1).to_pylist()}"
                f" is not {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort the rows, using float columns as the last sort keys."""
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    with duckdb.connect() as conn:
        relation = conn.from_arrow(table.cast(pa.schema(fields)))
        return relation.order(
            ", ".join(f'"{field.name}"' for field in sort_fields)
        ).to_arrow_table()
