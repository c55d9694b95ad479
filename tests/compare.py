"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run DuckDB SQL against the input tables that exist in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    df = table.to_pandas(integer_object_nulls=True)
    sort_keys = df.round({name: 7 for name in float_columns})
    order = sort_keys.sort_values(
        [name for name in df if name not in float_columns] + float_columns
    ).index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types, null counts and rows match, with a tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    profiles = [
        [(f.name, f.type, t[f.name].null_count) for f in t.schema]
        for t in (actual, expected)
    ]
    assert profiles[0] == profiles[1], f"{profiles[0]} != {profiles[1]}"
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-11
    )
