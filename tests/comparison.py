"""Helpers for comparing Spark results with DuckDB query results over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual_table = _sorted(actual.toArrow())
    expected_table = _sorted(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema} is not {expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for name in actual_table.column_names:
        assert (
            actual_table[name].is_null().equals(expected_table[name].is_null())
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual_table[name].type):
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-10,
                atol=1e-10,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(
                expected_table[name]
            ), f"values differ in {name}"


def _sorted(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and sort by all columns, with floating-point columns last."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
