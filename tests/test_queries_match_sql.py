"""Test that every query with reference SQL in ``plans/sql`` matches it on typical and edge-case tables."""

from __future__ import annotations

import pytest

from tests.builders import (
    make_cost,
    day,
    make_delivery,
    make_order,
    make_order_line,
    product,
    write_tables,
)
from tests.compare import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables
from tests.side_by_side import run_cases_concurrently
from tillflow.plans import operations
from tillflow.plans.catalog import QUERIES
from tillflow.plans.expected_sql import SQL_FOLDER
from tillflow.sources.schemas import TABLES

QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    yield from run_cases_concurrently(
        request,
        lambda name: assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, name),
    )


@pytest.fixture(scope="module")
def on_typical_tables(request, spark, small_dir):
    yield from run_cases_concurrently(
        request,
        lambda name: assert_matches_sql(
            QUERIES[name](spark, small_dir), small_dir, name
        ),
    )


def test_full_refresh_writes_empty_tables_for_empty_input(spark, tmp_path):
    tables = dict.fromkeys(TABLES, []) | {
        "process_watermarks": generate_edge_case_tables()["process_watermarks"]
    }
    counts = operations.full_refresh_job(
        spark, write_tables(tmp_path, **tables)
    ).collect()
    assert [row.row_count for row in counts] == [0] * 24
