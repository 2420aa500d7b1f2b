"""Compare DataFrames with each other and with DuckDB query results, ignoring row order."""

from __future__ import annotations

import json
import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from martflow.sources.tables import SCHEMAS, file_name


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / file_name(name)
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_nulls_first_key
    )


def assert_tables_equal(
    actual: DataFrame,
    expected: DataFrame | pa.Table,
    json_columns: Collection[str] = (),
) -> None:
    """Assert that column names, types and rows match. JSON columns are normalized first."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(
        _sorted_rows(actual_table, json_columns),
        _sorted_rows(expected_table, json_columns),
        strict=True,
    ):
        assert all(map(_values_equal, left, right)), f"{left} differs from {right}"


def _sorted_rows(table: pa.Table, json_columns: Collection[str]) -> list[tuple]:
    columns = [
        (
            [json.dumps(json.loads(text)) for text in values]
            if name in json_columns
            else values
        )
        for name, values in table.to_pydict().items()
    ]
    return sorted(zip(*columns, strict=True), key=_nulls_first_key)


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right
