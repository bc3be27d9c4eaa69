"""Compare results as multisets of rows, within a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, tables_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``tables_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    exact_columns = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    rounded_columns = {
        name: pc.round(column, 6)
        for name, column in columns.items()
        if name not in exact_columns
    }
    sort_keys = pa.table({**exact_columns, **rounded_columns})
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same schema and rows, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        actual_values = actual[name]
        expected_values = expected[name]
        assert actual_values.is_null().equals(
            expected_values.is_null()
        ), f"{name} is null on other rows"
        actual_values = actual_values.drop_null().to_numpy()
        expected_values = expected_values.drop_null().to_numpy()
        if pa.types.is_floating(expected[name].type):
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=TOLERANCE,
                atol=TOLERANCE,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
