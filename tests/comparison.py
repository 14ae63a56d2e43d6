"""Helpers for comparing Spark results with the reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from deedworks.sources.tables import SCHEMAS
from deedworks.sql_definitions import build_statement


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` against the input tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(build_statement(name)).to_arrow_table()


def _sort_key(row: dict) -> str:
    return repr(
        [
            f"{value:.6g}" if isinstance(value, float) else value
            for value in row.values()
        ]
    )


def _rows_match(left: dict, right: dict) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left.values(), right.values())
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _rows_match(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"
