"""Helpers for comparing Spark results with DuckDB results, each other and expected rows."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridlake import crosscheck
from gridlake.tables.merged import MergedTable
from gridlake.tables.table import Table

Rows = DataFrame | pa.Table


def run_duckdb_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of an archive."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_crosscheck_sql(folder: str | Path, name: str) -> pa.Table:
    """Run the named cross-check query in DuckDB."""
    return run_duckdb_sql(folder, crosscheck.build_query(name))


def to_tuples(rows: Rows) -> list[tuple]:
    """Return rows as tuples in their original order, with timezone-naive UTC timestamps."""
    return list(
        zip(*(column.to_pylist() for column in _to_normalized_arrow(rows).columns))
    )


def assert_rows(actual: Rows, expected: Iterable[tuple]) -> None:
    """Assert that a table contains exactly the expected rows, in any order."""
    table, expected = _to_normalized_arrow(actual), list(expected)
    assert all(len(row) == table.num_columns for row in expected), table.schema.names
    columns = [
        pa.array([row[i] for row in expected], f.type)
        for i, f in enumerate(table.schema)
    ]
    assert_same_table(table, pa.table(columns, names=table.schema.names))


def assert_same_table(actual: Rows, expected: Rows) -> None:
    """Assert equal column names, types and rows, in any row order, with a tolerance for doubles."""
    got = _sorted(_to_normalized_arrow(actual))
    want = _sorted(_to_normalized_arrow(expected))
    assert (
        got.schema.names == want.schema.names
    ), f"{got.schema.names} != {want.schema.names}"
    assert (
        got.schema.types == want.schema.types
    ), f"{got.schema.types} != {want.schema.types}"
    if got.num_rows != want.num_rows or not all(
        map(_columns_match, got.columns, want.columns)
    ):
        actual_rows = set(to_tuples(got))
        expected_rows = set(to_tuples(want))
        raise AssertionError(
            f"got {got.num_rows} rows, expected {want.num_rows}; "
            f"unexpected: {sorted(actual_rows - expected_rows, key=repr)[:3]}; "
            f"missing: {sorted(expected_rows - actual_rows, key=repr)[:3]}"
        )


def local_path(location: str) -> Path:
    """Convert a local table location to a filesystem path."""
    return Path(location.removeprefix("file:"))


def files_by_partition(table: Table | MergedTable) -> dict[str, set[str]]:
    """Return a table's data file names by partition.

    Each write generates new file names, so unchanged names mean a partition was not rewritten.
    """
    if isinstance(table, MergedTable):
        return files_by_partition(table.base) | files_by_partition(table.changes)
    folders = local_path(table.location).glob("*=*")
    return {
        folder.name: {file.name for file in folder.glob("*.parquet")}
        for folder in folders
    }


def _to_normalized_arrow(rows: Rows) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.schema.names)


def _sorted(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _columns_match(left: pa.ChunkedArray, right: pa.ChunkedArray) -> bool:
    if not pa.types.is_float64(left.type):
        return left.equals(right)
    return left.is_null().equals(right.is_null()) and np.allclose(
        left.fill_null(0), right.fill_null(0), rtol=1e-9, atol=1e-11
    )
