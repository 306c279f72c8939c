"""Helpers that compare result tables as multisets of rows, tolerating only floating-point error."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        (index, float(f"{value:.9g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows with the same counts, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _is_close(left, right)
    ]
    example = mismatches[:1] or actual[-3:]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {example}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows."""
    assert actual.column_names == expected.column_names
    for name, actual_type, expected_type in zip(
        actual.column_names, actual.schema.types, expected.schema.types
    ):
        assert (
            actual_type.id == expected_type.id
        ), f"{name} is {actual_type} instead of {expected_type}"
    assert_same_rows(
        *(list(zip(*table.to_pydict().values())) for table in (actual, expected))
    )
