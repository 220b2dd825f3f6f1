"""Queries on the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import SALES
from tillflow.feeds.monitors import (
    HEALTH_METRICS,
    INVALID_SUMMARY,
    build_expectation_report,
)
from tillflow.feeds.sales import LINE_COLUMNS
from tillflow.functions.schema import conform_to_schema
from tillflow.jobs import change_feed, load_windows, feed, range_sketches, sales_streams
from tillflow.master.dimensions import COSTS, PRICES, PRODUCTS
from tillflow.plans.dataset import Dataset
from tillflow.reports import baskets, pricing, quality, sales


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales feed end to end and return the gold totals per day, store, product and price."""
    return Dataset(spark, data_dir).run(feed.feed_job, SALES).read(SALES.gold_table)


def sales_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions with their date, load timestamp (London time) and source file."""
    return Dataset(spark, data_dir).ingest(SALES)


def sales_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item of each parseable basket, including invalid lines."""
    return conform_to_schema(Dataset(spark, data_dir).lines(SALES), LINE_COLUMNS)


def sales_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed sales lines for current products, enriched with product attributes."""
    return Dataset(spark, data_dir).run(feed.silver_job, SALES).read(SALES.silver_table)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected transactions and lines, with one row per record and failure type."""
    return (
        Dataset(spark, data_dir)
        .run(feed.quarantine_job, SALES)
        .read(SALES.quarantine_table)
    )


def sales_invalid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected sales by day, type and reason, with an approximate count of affected files."""
    store = Dataset(spark, data_dir).run(feed.invalid_summary_job, SALES)
    return store.read(INVALID_SUMMARY.table).drop("file_sketch")


def sales_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily success rate of the sales feed."""
    store = Dataset(spark, data_dir).run(feed.health_metrics_job, SALES)
    return store.read(HEALTH_METRICS.table).drop("refreshed_at")


def sales_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales lines that fail each warn-only expectation, before and after validation."""
    return build_expectation_report(SALES, Dataset(spark, data_dir).checked(SALES))


def sales_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay lines that were quarantined because their product reached the master data after they were loaded."""
    columns = (
        "transaction_id transaction_date store_id product_id product_name category_id quantity unit_price "
        "total_amount source_file load_timestamp"
    )
    return Dataset(spark, data_dir).replay(SALES).select(*columns.split())


def sales_gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that each daily load applied to gold sales."""
    dataset = Dataset(spark, data_dir)
    return change_feed.apply_loads(
        dataset.silver(SALES), dataset.output("change-feed")
    ).read(change_feed.CHANGE_LOG)


def sales_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions and count how many times each was received."""
    return (
        Dataset(spark, data_dir)
        .run(sales_streams.dedup_job, SALES)
        .read(sales_streams.UNIQUE_SALES)
    )


def sales_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and resent transactions inflate the gold totals per store and day."""
    dataset = Dataset(spark, data_dir)
    deduplicated = sales_streams.without_copies(dataset.table(SALES.source_name))
    return quality.duplicate_impact(
        SALES.check(
            SALES.bronze(deduplicated), dataset.master(SALES).without_descriptions()
        )
    )


def sales_load_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted sales into hourly windows by arrival time."""
    dataset = Dataset(spark, data_dir)
    job = load_windows.load_windows_job(
        dataset.stream(SALES), dataset.output("windows")
    )
    return job.run().read(load_windows.LOAD_WINDOWS)


def sales_changing_master_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold sales, validating and enriching each line with the product master as of its load time."""
    dataset = Dataset(spark, data_dir)
    updates = dataset.folder[PRODUCTS.updates_table]
    job = sales_streams.changing_master_job(
        dataset.stream(SALES), updates, dataset.output("gold")
    )
    return job.run().read(SALES.gold_table).drop("processing_date")


def sales_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by each product's department and category as of the transaction date."""
    dataset = Dataset(spark, data_dir)
    return sales.category_as_of(dataset.lines(SALES), dataset.history(PRODUCTS))


def sales_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with the list price at the time of sale, per store and day."""
    dataset = Dataset(spark, data_dir)
    return pricing.price_audit(dataset.silver(SALES), dataset.history(PRICES))


def profit_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily profit using the supplier price in effect at the time of each sale."""
    dataset = Dataset(spark, data_dir)
    return pricing.profit_at_historic_cost(
        dataset.silver(SALES), dataset.history(COSTS)
    )


def sales_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a store sent no sales."""
    return quality.sales_feed_gaps(Dataset(spark, data_dir).bronze(SALES))


def load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the ingestion latency from sale to load."""
    return sales.load_delay_quantiles(Dataset(spark, data_dir).bronze(SALES))


def sales_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last load timestamps and the late-arriving revenue per store and day."""
    return sales.late_revisions(Dataset(spark, data_dir).silver(SALES))


def store_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue, trend and rank."""
    return sales.store_daily_performance(Dataset(spark, data_dir).silver(SALES))


def top_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per store and week."""
    return sales.top_products_by_store(Dataset(spark, data_dir).silver(SALES))


def department_sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by product, with subtotals rolled up to chain level."""
    return sales.department_subtotals(Dataset(spark, data_dir).silver(SALES))


def price_point_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and price point."""
    return sales.price_points(Dataset(spark, data_dir).silver(SALES))


def basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per store and week."""
    return sales.basket_value_quantiles(Dataset(spark, data_dir).silver(SALES))


def distinct_products_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of products sold by merging stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    store = range_sketches.write_daily_sketches(
        dataset.silver(SALES), dataset.output("sketches")
    )
    return range_sketches.estimate_distinct_products(
        store.read(range_sketches.DAILY_SKETCHES)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.frequent_product_sets(Dataset(spark, data_dir).silver(SALES))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are linked by high-lift co-purchases."""
    return baskets.affinity_groups(Dataset(spark, data_dir).silver(SALES))
