"""Compare Spark and DuckDB results, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratelab.sources import tables

RELATIVE_TOLERANCE = 1e-8
ABSOLUTE_TOLERANCE = 1e-13


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables.SCHEMAS:
            connection.read_parquet(tables.path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, within a tolerance for floating-point values."""
    actual = _normalize_schema(actual_df.toArrow())
    expected = _normalize_schema(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_compare_values(actual[name], expected[name]))
        assert mismatches.size == 0, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Strip engine-specific schema details: time zones, nullability and list item names."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(dtype):
            return pa.timestamp("us")
        return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort with floating-point columns last, so that rounding errors cannot misalign the rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(actual.type):
        return np.array(
            [a == b for a, b in zip(actual.to_pylist(), expected.to_pylist())], bool
        )
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if not pa.types.is_floating(actual.type):
        return both_null | pc.equal(actual, expected).fill_null(False).to_numpy()
    neither_null = pc.and_(actual.is_valid(), expected.is_valid()).to_numpy()
    is_close = np.isclose(
        actual.to_numpy(),
        expected.to_numpy(),
        rtol=RELATIVE_TOLERANCE,
        atol=ABSOLUTE_TOLERANCE,
        equal_nan=True,
    )
    return both_null | (neither_null & is_close)
