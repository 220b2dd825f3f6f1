"""Tests for sketch-based queries: exact columns must match the reference and estimates must be within error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, date_add, lit

from tests.compare import collect_rows, run_sql
from tillflow.jobs import range_sketches
from tillflow.plans import sales


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: list[int], estimates: dict[float, int], rank_error: float
) -> None:
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - rank_error) * len(values))
        max_rank = math.ceil((quantile + rank_error) * len(values))
        assert estimate in sorted(values)[max(min_rank - 1, 0) : max_rank]


def test_basket_value_quantiles(spark, data_dir):
    basket_values_sql = """SELECT store_id, date_trunc('week', transaction_date)::DATE, list(value)
                 FROM (SELECT transaction_date, store_id, transaction_id, sum(total_amount)::BIGINT AS value
                       FROM sales_silver GROUP BY ALL) GROUP BY ALL"""
    values_by_group = {
        (store, week): values
        for store, week, values in collect_rows(run_sql(data_dir, basket_values_sql))
    }
    for row in sales.basket_value_quantiles(spark, data_dir).collect():
        values = values_by_group.pop((row.store_id, row.week_start))
        assert (row.baskets, row.max_value) == (len(values), max(values))
        assert_quantiles(
            values, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, rank_error=0.01
        )
    assert not values_by_group


def test_load_delay_quantiles(spark, data_dir):
    delays_sql = """SELECT transaction_date, list(floor(epoch(load_timestamp - transaction_date_time::TIMESTAMP)))
                FROM sales_bronze WHERE transaction_date IS NOT NULL GROUP BY ALL"""
    delays_by_date = dict(collect_rows(run_sql(data_dir, delays_sql)))
    for row in sales.load_delay_quantiles(spark, data_dir).collect():
        delays = delays_by_date.pop(row.transaction_date)
        assert (row.row_count, row.over_two_hours) == (
            len(delays),
            sum(delay > 7200 for delay in delays),
        )
        assert_quantiles(
            delays, {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}, rank_error=0.005
        )
    assert not delays_by_date


def test_distinct_products_sold(spark, data_dir):
    counts_sql = """SELECT store_id, week, count(*), count(DISTINCT product_id)
                FROM (SELECT *, date_trunc('week', transaction_date)::DATE AS week FROM sales_silver)
                GROUP BY CUBE (store_id, week)"""
    counts_by_group = {
        row[:2]: row[2:] for row in collect_rows(run_sql(data_dir, counts_sql))
    }
    for row in sales.distinct_products_sold(spark, data_dir).collect():
        line_count, product_count = counts_by_group.pop((row.store_id, row.week_start))
        assert (
            row.line_count == line_count
            and abs(row.products - product_count) <= 0.05 * product_count + 1
        )
    assert not counts_by_group


def test_merged_sketches_stay_accurate_at_high_cardinality(spark):
    line_items_df = spark.range(600_000).select(
        (col("id") % 3).cast("string").alias("store_id"),
        date_add(lit("2024-10-14"), (col("id") % 7).cast("int")).alias(
            "transaction_date"
        ),
        (col("id") % 200_000).cast("string").alias("product_id"),
    )
    estimates = range_sketches.estimate_distinct_products(
        range_sketches.build_daily_sketches(line_items_df)
    ).collect()
    assert [row.products for row in estimates] == pytest.approx([200_000] * 8, rel=0.03)
