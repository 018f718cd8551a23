"""Helpers to collect results, compare them with reference SQL and simulate job crashes."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from meterbook.schema import LANDED_SCHEMAS
from meterbook.sinks.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_before(table: str, version: int | None = None) -> Iterator[None]:
    """Inject and expect a crash between writing and publishing a version of ``table``."""
    original_rename = Folder.rename

    def rename_or_crash(folder: Folder, name: str, new_name: str) -> bool:
        if re.search(rf"/{table}/versions/{version or '.*'}\Z", folder / new_name):
            raise SimulatedCrash(f"stopped before {new_name} of {table}")
        return original_rename(folder, name, new_name)

    with mock.patch.object(Folder, "rename", rename_or_crash), pytest.raises(
        Exception, match="stopped before"
    ):
        yield


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference query, ``<JOB>_SQL`` in its sibling ``_sql`` module, if any."""
    return getattr(
        import_module(f"{job.__module__}_sql"), f"{job.__name__.upper()}_SQL", None
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in LANDED_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last, with timezone-aware timestamps."""
    return _sort_rows(
        _table_to_rows((df.select(*columns) if columns else df).toArrow())
    )


def collect_rows_in_order(df: DataFrame) -> list[tuple]:
    """Collect rows like ``collect_sorted_rows``, but preserve the DataFrame's row order."""
    return _table_to_rows(df.toArrow())


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str | Path, sql: str
) -> None:
    """Assert that schema, rows and final ORDER BY match the query, with a tolerance for doubles."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_rows_equal(
        _sort_rows(_table_to_rows(actual)), _sort_rows(_table_to_rows(expected))
    )
    if order_by_match := re.search(r"ORDER BY ([\w, ]+)\s*\Z", sql):
        sort_keys = [term.split()[0] for term in order_by_match[1].split(",")]
        _assert_rows_equal(
            _table_to_rows(actual.select(sort_keys)),
            _table_to_rows(expected.select(sort_keys)),
        )


def _assert_rows_equal(ours: list[tuple], theirs: list[tuple]) -> None:
    if len(ours) != len(theirs) or not all(map(_same_row, ours, theirs)):
        unexpected = Counter(ours) - Counter(theirs)
        missing = Counter(theirs) - Counter(ours)
        raise AssertionError(
            f"{len(ours)} rows for {len(theirs)} expected\n"
            f"surplus: {list(unexpected)[:3]}\nlacking: {list(missing)[:3]}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _table_to_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _same_row(ours: tuple, theirs: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(ours, theirs, strict=True)
    )
