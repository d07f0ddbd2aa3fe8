"""Helpers for comparing Spark results with DuckDB SQL results over the same tables."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from beatbook.plans.shared_sql import INCIDENTS_CTE


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, query: str, **views: DataFrame) -> pd.DataFrame:
    """Run a query against the parsed ``incidents`` and ``reports`` CTEs and any extra ``views``."""
    connection = connect_duckdb(data_dir)
    for name, df in views.items():
        connection.register(name, df.toArrow())
    return connection.sql(f"WITH {INCIDENTS_CTE} SELECT * FROM ({query})").df()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and values match DuckDB's, with doubles to nine digits."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in floats_last]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next((a, b) for a, b in row_pairs if a[name] != b[name])
            )


def get_physical_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("\n+- == Initial Plan ==")[0]


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
