"""Queries on the supplier order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import DELIVERIES, ORDERS, SALES
from tillflow.feeds.monitors import (
    HEALTH_METRICS,
    INVALID_SUMMARY,
    build_expectation_report,
)
from tillflow.feeds.orders import LINE_COLUMNS
from tillflow.functions.schema import conform_to_schema
from tillflow.jobs import feed
from tillflow.jobs.order_matching import STATUSES, order_matching_job
from tillflow.jobs.order_sheets import SHEETS, export_sheets
from tillflow.plans.dataset import Dataset
from tillflow.reports import suppliers


def supplier_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order feed end to end and return the gold order lines."""
    return Dataset(spark, data_dir).run(feed.feed_job, ORDERS).read(ORDERS.gold_table)


def orders_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw nested orders with their load timestamp (London time) and source file."""
    return Dataset(spark, data_dir).ingest(ORDERS)


def orders_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line, including invalid lines."""
    return conform_to_schema(Dataset(spark, data_dir).lines(ORDERS), LINE_COLUMNS)


def orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a current product, the agreed price and a quantity within the safety limit."""
    return (
        Dataset(spark, data_dir).run(feed.silver_job, ORDERS).read(ORDERS.silver_table)
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected orders and order lines, with one row per record and failure type."""
    return (
        Dataset(spark, data_dir)
        .run(feed.quarantine_job, ORDERS)
        .read(ORDERS.quarantine_table)
    )


def orders_invalid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected orders by day, type and reason, with an approximate count of affected files."""
    store = Dataset(spark, data_dir).run(feed.invalid_summary_job, ORDERS)
    return store.read(INVALID_SUMMARY.table).drop("first_seen", "file_sketch")


def orders_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily success rate of the order feed."""
    store = Dataset(spark, data_dir).run(feed.health_metrics_job, ORDERS)
    return store.read(HEALTH_METRICS.table).drop("refreshed_at")


def orders_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines that fail each warn-only expectation, before and after validation."""
    return build_expectation_report(ORDERS, Dataset(spark, data_dir).checked(ORDERS))


def orders_supplier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid order lines by order date, supplier and delivery date."""
    return suppliers.order_totals(Dataset(spark, data_dir).silver(ORDERS))


def orders_supplier_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an order sheet per supplier and order date, then read back the exported entries."""
    dataset = Dataset(spark, data_dir)
    return export_sheets(dataset.silver(ORDERS), dataset.output("sheets")).read(SHEETS)


def orders_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header totals do not match their line items."""
    return suppliers.order_header_mismatches(
        Dataset(spark, data_dir).table(ORDERS.source_name)
    )


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's fill rate: the share of the quantity ordered for a week delivered in that week."""
    dataset = Dataset(spark, data_dir)
    return suppliers.fill_rate(dataset.silver(ORDERS), dataset.silver(DELIVERIES))


def order_delivery_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to deliveries and classify each ordered item as on time, late or undelivered."""
    dataset = Dataset(spark, data_dir)
    job = order_matching_job(
        dataset.stream(ORDERS), dataset.stream(DELIVERIES), dataset.output("matching")
    )
    return job.run().read(STATUSES)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the order model's demand forecasts with actual sales."""
    dataset = Dataset(spark, data_dir)
    return suppliers.forecast_accuracy(dataset.lines(ORDERS), dataset.silver(SALES))
