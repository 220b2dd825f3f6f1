"""Helpers for comparing query results with reference SQL or other results, ignoring row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.plans.expected_sql import with_relations
from tillflow.sources.schemas import TABLES

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SELECT in DuckDB over the input tables in ``data_dir`` and the relations in ``plans/sql``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return conn.sql(with_relations(statement)).to_arrow_table()


def collect_rows(result: Rows) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return list(result)


def assert_matches_sql(result: DataFrame, data_dir: str, relation: str) -> None:
    expected = run_sql(data_dir, f"SELECT * FROM {relation}")
    assert (
        result.columns == expected.column_names
    ), f"columns {result.columns}, expected {expected.column_names}"
    assert_same_rows(result, expected)


def assert_summary_matches_sql(summary_df: DataFrame, data_dir: str, feed: str) -> None:
    """Assert that an invalid-record summary matches the SQL. Only ``affected_files`` may differ, by up to 20% + 2."""
    columns = [
        name
        for name in summary_df.columns
        if name not in ("affected_files", "file_sketch")
    ] + ["affected_files"]
    expected = run_sql(
        data_dir,
        f"SELECT {', '.join(columns)} FROM exact_invalid_summaries WHERE feed = '{feed}'",
    )
    actual_rows = sorted(collect_rows(summary_df.select(*columns)))
    expected_rows = sorted(collect_rows(expected))
    assert_same_rows(
        [row[:-1] for row in actual_rows], [row[:-1] for row in expected_rows]
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert (
            abs(row[-1] - expected_row[-1]) <= 0.2 * expected_row[-1] + 2
        ), f"{row} has {expected_row[-1]} files"


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error caused by summation order."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    count_message = f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for index, (actual_row, expected_row) in enumerate(zip(actual_rows, expected_rows)):
        assert _values_close(
            actual_row, expected_row
        ), f"{count_message}; row {index}:\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{count_message}; unmatched: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def _row_sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [float(f"{value:.7g}") + 0.0 for value in row if isinstance(value, float)]
    )


def _values_close(one: object, other: object) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return one == other or (
            len(one) == len(other) and all(map(_values_close, one, other))
        )
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
