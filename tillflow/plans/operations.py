"""Operational and monitoring queries across all three feeds."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillflow.feeds import DELIVERIES, FEEDS, ORDERS, SALES, Feed
from tillflow.feeds.monitors import compute_health_from_checked
from tillflow.jobs.backout import IMPACT, back_out
from tillflow.jobs.feed import feed_job
from tillflow.master.dimensions import DIMENSIONS, PRODUCTS
from tillflow.operators.joins import union_all
from tillflow.plans.dataset import Dataset
from tillflow.reports import quality
from tillflow.session import run_in_parallel
from tillflow.warehouse import Inputs, Warehouse

# First date that the daily refresh loads incrementally, with one run per day.
FIRST_DAILY_RUN = dt.date(2024, 11, 24)

_FEED_LAYERS = ("bronze", "silver", "quarantine", "invalid_summary", "health_metrics")
# Tables written by a refresh, keyed by the name of the query that returns the same rows.
_REFRESHED_TABLES = {
    "product_master_job": "product_master",
    "product_price_history_job": "product_price_history",
    "supplier_cost_history_job": "supplier_costprice_history",
    "daily_sales_job": "sales_gold",
    "inbound_deliveries_job": "deliveries_gold",
    "supplier_orders_job": "orders_gold",
    "daily_profits_job": "daily_profits",
    "stock_movements_sales_job": "stock_movements_sales",
    "stock_movements_deliveries_job": "stock_movements_deliveries",
    **{
        f"{feed}_{layer}": f"{feed}_{layer}" for feed in FEEDS for layer in _FEED_LAYERS
    },
}


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full warehouse refresh and return the row count of each table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(
        spark, Inputs.from_folder(dataset.folder), dataset.output("warehouse")
    )
    warehouse.refresh()

    def count_rows(query_name: str, table: str) -> DataFrame:
        return warehouse.table(table).agg(
            lit(query_name).alias("dataset"), count("*").alias("row_count")
        )

    return union_all(
        *run_in_parallel(
            spark, *(partial(count_rows, *names) for names in _REFRESHED_TABLES.items())
        )
    )


def daily_refresh_job(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAILY_RUN,
    schema: str = "tillflow",
) -> DataFrame:
    """Backfill data before ``first_day``, load each remaining day incrementally and return the final daily profits."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(
        spark,
        Inputs.from_folder(dataset.folder),
        dataset.output("warehouse"),
        schema=schema,
    )
    warehouse.backfill(before=first_day)
    load_dates = (
        dataset.bronze(feed).selectExpr("processing_date AS day")
        for feed in FEEDS.values()
    )
    update_dates = (
        dataset.updates(dim).selectExpr("date(ingested_at) AS day")
        for dim in DIMENSIONS.values()
    )
    for (day,) in sorted(
        union_all(*load_dates, *update_dates)
        .filter(col("day") >= first_day)
        .distinct()
        .collect()
    ):
        warehouse.advance(day)
    return warehouse.table("daily_profits").drop("run_timestamp")


def feed_file_backout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds, back out duplicate files and return the impact per store and product."""
    dataset = Dataset(spark, data_dir)

    def run_backout(feed: Feed) -> DataFrame:
        return (
            back_out(dataset.run(feed_job, feed), feed)
            .read(IMPACT)
            .select(lit(feed.name).alias("feed"), "*")
        )

    return union_all(
        *run_in_parallel(
            spark, *(partial(run_backout, feed) for feed in FEEDS.values())
        )
    )


def unaccounted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that reach neither silver nor quarantine and would be silently dropped."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        *(feed.unaccounted(dataset.checked(feed)) for feed in FEEDS.values())
    )


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows of each loaded file by processing outcome."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        *(
            quality.file_reconciliation(feed, dataset.checked(feed))
            for feed in FEEDS.values()
        )
    )


def quality_target_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a feed missed its target success rate."""
    dataset = Dataset(spark, data_dir)
    return quality.target_breaches(
        {
            name: compute_health_from_checked(feed, dataset.checked(feed))
            for name, feed in FEEDS.items()
        }
    )


def invalid_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a rejection type spiked relative to the preceding week."""
    dataset = Dataset(spark, data_dir)
    return quality.spike_alerts(
        {name: feed.findings(dataset.checked(feed)) for name, feed in FEEDS.items()}
    )


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product IDs that appear in the feeds but are missing from the product master."""
    dataset = Dataset(spark, data_dir)
    sales, deliveries, orders = (
        dataset.lines(feed) for feed in (SALES, DELIVERIES, ORDERS)
    )
    return quality.unknown_products(
        sales, deliveries, orders, dataset.history(PRODUCTS)
    )
