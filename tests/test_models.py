"""Test the trained models on holdout data and the replenishment orders generated from them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, when

from tests.builders import (
    parse_timestamp,
    make_basket_json,
    make_cost,
    day,
    make_delivery,
    make_dataframe,
    product,
    make_sale,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tillflow.feeds import ORDERS, SALES
from tillflow.models import demand, elasticity, replenishment
from tillflow.plans import forecasts, stock
from tillflow.plans.dataset import Dataset
from tillflow.reports.suppliers import order_header_mismatches
from tillflow.session import materialize

SALES_SCHEMA = "store_id string, product_id string, transaction_date date, quantity int"
HOLDOUT_WEEK_SQL = """
    SELECT p.store_id, p.product_id, day, coalesce(now.sold, 0), coalesce(earlier.sold, 0)
    FROM (SELECT store_id, product_id, last_day - unnest(range(7))::INTEGER AS day
          FROM (SELECT *, max(stock_date) OVER () AS last_day FROM daily_units_sold)
          GROUP BY store_id, product_id, last_day HAVING min(stock_date) < last_day - 6) p
    LEFT JOIN daily_units_sold now ON (now.store_id, now.product_id, now.stock_date) = (p.store_id, p.product_id, day)
    LEFT JOIN daily_units_sold earlier
           ON (earlier.store_id, earlier.product_id, earlier.stock_date) = (p.store_id, p.product_id, day - 7)"""


def test_demand_forecast_beats_seasonal_naive_and_zero_baselines(spark, medium_dir):
    forecast_df = materialize(forecasts.demand_forecast(spark, medium_dir))
    assert_same_rows(
        forecast_df.drop("forecast_units"), run_sql(medium_dir, HOLDOUT_WEEK_SQL)
    )
    forecast_pdf = forecast_df.toPandas()
    predictions = forecast_pdf.forecast_units, forecast_pdf.naive_units, 0
    model_sse, naive_sse, zero_sse = (
        ((forecast_pdf.actual_units - predicted) ** 2).sum()
        for predicted in predictions
    )
    assert forecast_pdf.forecast_units.between(0, 1e6).all()
    assert model_sse <= 0.8 * naive_sse and model_sse < zero_sse


def test_demand_forecast_has_no_holdout_leakage(spark, small_dir):
    silver_df = materialize(Dataset(spark, small_dir).silver(SALES))
    is_holdout = col("transaction_date") > date_sub(
        silver_df.agg(F.max("transaction_date")).scalar(), 7
    )
    inflated_df = silver_df.withColumn(
        "quantity", when(is_holdout, 1000).otherwise(col("quantity"))
    )
    assert_same_rows(
        demand.backtest(inflated_df).drop("actual_units"),
        demand.backtest(silver_df).drop("actual_units"),
    )


def test_demand_forecast_handles_sparse_edge_case_data(spark, odd_dir):
    forecast_df = materialize(forecasts.demand_forecast(spark, odd_dir))
    assert_same_rows(
        forecast_df.drop("forecast_units"), run_sql(odd_dir, HOLDOUT_WEEK_SQL)
    )
    assert forecast_df.toPandas().forecast_units.between(0, 1e6).all()


@pytest.mark.parametrize("products", [10, 1500])
def test_demand_forecast_learns_sunday_closures_regardless_of_product_count(
    spark, products
):
    rng = np.random.default_rng(0)
    dates = [day("2024-09-02") + dt.timedelta(days=offset) for offset in range(83)]
    rates = rng.gamma(2, 5, products)
    lines = [
        ("S1", f"P{index}", date, int(units))
        for date in dates
        for index, units in enumerate(rng.poisson(rates))
        if units and date.isoweekday() < 7
    ]
    forecast_pdf = demand.backtest(
        make_dataframe(spark, SALES_SCHEMA, lines)
    ).toPandas()
    model_sse, naive_sse = (
        ((forecast_pdf.actual_units - predicted) ** 2).sum()
        for predicted in (forecast_pdf.forecast_units, forecast_pdf.naive_units)
    )
    assert model_sse <= 0.8 * naive_sse
    assert (
        forecast_pdf.forecast_units[
            forecast_pdf.forecast_date == day("2024-11-17")
        ].mean()
        < 0.1
    )


def test_as_of_date_ignores_future_dated_sale_and_outlier_quantity_is_flagged(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        daily_sales=[
            make_sale(),
            make_sale(transaction_date_time="2042-10-01 10:00:00"),
        ],
        inbound_deliveries=[make_delivery(expiry_date="2024-10-05")],
        supplier_orders=[],
        product_updates=[product()],
        supplier_cost_updates=[make_cost()],
        safety_thresholds=[],
    )
    assert stock.expiring_stock(spark, data_dir).first().days_left == 3
    assert (
        stock.expiring_stock(spark, data_dir, as_of=day("2024-10-06")).first().days_left
        == -1
    )
    assert forecasts.replenishment_orders(spark, data_dir).first().order_date == day(
        "2024-10-03"
    )

    write_tables(
        tmp_path,
        daily_sales=[
            make_sale(product_details_json=make_basket_json(("P1", 2**31 - 1, 5)))
        ],
    )
    (line,) = forecasts.replenishment_orders(spark, data_dir).first().line_items
    assert (line.priority, line.forecasted_demand) == (replenishment.NEEDS_REVIEW, None)


def test_elasticity_recovers_known_slope(spark):
    lines = [
        (
            "D1",
            product_id,
            day("2024-10-14") + dt.timedelta(weeks=week),
            base_demand // price**2,
            base_demand // price,
        )
        for product_id, base_demand in (("P1", 1600), ("P2", 32000))
        for week, price in enumerate([1, 2, 4, 5])
    ]
    schema = "department_id string, product_id string, transaction_date date, quantity int, total_amount bigint"
    constant_price_lines = [
        (None, "P3", day("2024-10-14"), 1, 5),
        (None, "P3", day("2024-10-21"), 2, 10),
    ]
    elasticity_df = elasticity.price_elasticity(
        make_dataframe(spark, schema, lines + constant_price_lines)
    )
    assert_same_rows(elasticity_df, [("D1", 2, 8, -2.0, 1.0), (None, 1, 2, None, None)])


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_replenishment_orders_pass_order_feed_validation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lineage = {
        "source_file": lit("proposal"),
        "arrived_at": lit(parse_timestamp("2024-11-25")).cast("timestamp_ntz"),
    }
    orders_df = materialize(
        forecasts.replenishment_orders(spark, data_dir).withColumns(lineage)
    )
    checked_df = ORDERS.check(
        ORDERS.bronze(orders_df), Dataset(spark, data_dir).master(ORDERS)
    )
    assert (
        0
        < checked_df.count()
        == ORDERS.silver(checked_df).select("store_id", "product_id").distinct().count()
    )
    assert orders_df.select("order_id").distinct().count() == orders_df.count()
    assert order_header_mismatches(orders_df).isEmpty()
