"""Queries on the deliveries feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import DELIVERIES
from tillflow.feeds.deliveries import REJECTION_COLUMNS
from tillflow.feeds.monitors import (
    HEALTH_METRICS,
    INVALID_SUMMARY,
    build_expectation_report,
)
from tillflow.functions.schema import conform_to_schema
from tillflow.jobs import feed
from tillflow.master.dimensions import COSTS
from tillflow.plans.dataset import Dataset
from tillflow.reports import pricing, suppliers


def inbound_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full deliveries pipeline and return its gold totals per shipment date, store, product and cost."""
    return (
        Dataset(spark, data_dir)
        .run(feed.feed_job, DELIVERIES)
        .read(DELIVERIES.gold_table)
    )


def deliveries_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw delivery rows with their load timestamp (London time) and source file."""
    return Dataset(spark, data_dir).ingest(DELIVERIES)


def deliveries_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid deliveries of current products at their supplier's current price."""
    return (
        Dataset(spark, data_dir)
        .run(feed.silver_job, DELIVERIES)
        .read(DELIVERIES.silver_table)
    )


def deliveries_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rejected delivery and failure type."""
    store = Dataset(spark, data_dir).run(feed.quarantine_job, DELIVERIES)
    return conform_to_schema(store.read(DELIVERIES.quarantine_table), REJECTION_COLUMNS)


def deliveries_invalid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected deliveries by day, type and reason, with an approximate count of affected files."""
    store = Dataset(spark, data_dir).run(feed.invalid_summary_job, DELIVERIES)
    return store.read(INVALID_SUMMARY.table).drop("file_sketch")


def deliveries_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily success rate of the deliveries feed."""
    store = Dataset(spark, data_dir).run(feed.health_metrics_job, DELIVERIES)
    return store.read(HEALTH_METRICS.table).drop("refreshed_at")


def deliveries_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that fail each warn-only expectation, before and after validation."""
    return build_expectation_report(
        DELIVERIES, Dataset(spark, data_dir).checked(DELIVERIES)
    )


def deliveries_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover deliveries that were quarantined because of late-arriving product or price master data."""
    columns = (
        "receipt_id shipment_date store_id supplier_id product_id quantity_shipped unit_cost price_at_load "
        "rejected_as source_file load_timestamp"
    )
    return Dataset(spark, data_dir).replay(DELIVERIES).select(*columns.split())


def deliveries_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery with the supplier terms in effect on its shipment date."""
    dataset = Dataset(spark, data_dir)
    return pricing.delivery_terms(dataset.bronze(DELIVERIES), dataset.history(COSTS))


def deliveries_replenishment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery frequency and quantity per store and product."""
    return suppliers.replenishment_summary(Dataset(spark, data_dir).silver(DELIVERIES))


def deliveries_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract email addresses from delivery remarks and flag whether each is well formed."""
    return suppliers.contact_emails(
        Dataset(spark, data_dir).table(DELIVERIES.source_name)
    )


def deliveries_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely product match for each unknown product ID."""
    dataset = Dataset(spark, data_dir)
    return suppliers.product_suggestions(
        DELIVERIES.findings(dataset.checked(DELIVERIES)), dataset.master(DELIVERIES)
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly scores per supplier for acceptance, price disputes and expired goods."""
    return suppliers.supplier_scorecard(Dataset(spark, data_dir).checked(DELIVERIES))
