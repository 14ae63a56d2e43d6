"""Fixtures for the corpus operators."""

from collections.abc import Callable

import duckdb
import pytest


@pytest.fixture(scope="session")
def defined_rows(larger_dir: str) -> Callable[[str], list[tuple]]:
    """Return a function that runs reference SQL in DuckDB against the larger provided corpus."""

    def run_sql(sql: str) -> list[tuple]:
        with duckdb.connect() as connection:
            connection.read_parquet(f"{larger_dir}/documents.parquet").create_view(
                "documents"
            )
            return connection.sql(sql).fetchall()

    return run_sql
