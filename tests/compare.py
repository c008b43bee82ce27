"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airloom.queries import sql
from airloom.sources.tables import SCHEMAS


def run_reference_sql(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that schemas and rows match, ignoring row order. A list of tuples or dicts uses ``actual``'s schema."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        rows = [
            r if isinstance(r, dict) else dict(zip(actual.column_names, r, strict=True))
            for r in expected
        ]
        expected = pa.Table.from_pylist(
            rows, pa.schema([(f.name, f.type) for f in actual.schema])
        )
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            diff_index = pc.index(pc.not_equal(actual_col, expected_col), True).as_py()
            raise AssertionError(
                f"{name}: {actual.slice(diff_index, 1).to_pylist()} != {expected.slice(diff_index, 1).to_pylist()}"
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Flatten arrays into one column per element, then sort rows by the non-float columns followed by the floats."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            max_length = pc.max(pc.list_value_length(column)).as_py() or 0
            columns |= {
                f"{name}[{index}]": pc.list_element(column, index)
                for index in range(max_length)
            }
        else:
            columns[name] = column
    exact_columns = [
        column for column in columns.values() if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column.cast(pa.float32())
        for column in columns.values()
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            f"key{index}": column
            for index, column in enumerate(exact_columns + float_columns)
        }
    )
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
