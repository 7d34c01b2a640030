"""Helpers for comparing Spark results with reference SQL, other results and expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-7

RowsLike = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(feed_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a feed directory."""
    with duckdb.connect() as connection:
        for path in Path(feed_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(rows: RowsLike) -> list[tuple]:
    """Return the rows as tuples, in an order that floating-point error is unlikely to affect."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: RowsLike, expected: RowsLike) -> None:
    """Assert that the rows match in any order, counting duplicates. Floats use ``TOLERANCE``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        rows_match = (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_values_match, got, wanted))
        )
        assert (
            rows_match
        ), f"{got} is not {wanted} ({len(actual)} rows, {len(expected)} expected)"
    unmatched_rows = (actual[len(expected) :] or expected[len(actual) :])[:3]
    assert (
        not unmatched_rows
    ), f"{len(actual)} rows instead of {len(expected)}, such as {unmatched_rows}"


def assert_matches_sql(result_df: DataFrame, feed_dir: str | Path, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    actual = result_df.toArrow()
    expected = run_sql(feed_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Order by non-numeric values, then by rounded numbers, with exact numbers as a tiebreaker."""
    labels, numbers = [], []
    for value in row:
        if isinstance(value, float | int) and not math.isnan(value):
            labels.append("number")
            numbers.append(value)
        else:
            labels.append(repr(tuple(value) if isinstance(value, tuple) else value))
    return labels, [round(number, 5) for number in numbers], numbers
