"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ticketlake.sources.datasets import SCHEMAS, dataset_path


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the datasets in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(dataset_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def assert_same_rows(actual: list[tuple], expected: list[tuple], context: str) -> None:
    """Assert that two lists contain the same rows in any order, comparing floats with a small tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    assert len(actual) == len(
        expected
    ), f"{context}: {len(actual)} rows should be {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{context}: {actual_row} should be {expected_row}"


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, sql: str, ignored_columns: tuple[str, ...] = ()
) -> None:
    """Assert that `actual_df`, excluding `ignored_columns`, has the same columns and rows as the DuckDB query."""
    columns, expected = run_sql(data_dir, sql)
    assert [
        name for name in actual_df.columns if name not in ignored_columns
    ] == columns
    assert_same_rows(
        [tuple(row) for row in actual_df.select(*columns).collect()], expected, data_dir
    )
