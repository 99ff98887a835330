"""Test helpers for precomputing results and comparing them with each other and with DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest


@contextmanager
def run_ahead(request, run):
    """Submit ``run(**parameters)`` for every selected test that uses the requesting fixture.

    A small Spark job leaves most cores idle, so several run concurrently. Yields a function that
    blocks until the given test's result is ready and returns it.
    """
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        test: pool.submit(run, **test.callspec.params)
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    }
    try:
        yield lambda test: futures.pop(test).result()
    finally:
        pool.shutdown(cancel_futures=True)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(df.select(*columns or df.columns).collect())


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by their non-float values with nulls first."""

    def sort_key(row):
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
