"""Queries that combine sales and deliveries: profit, stock movements and stock valuation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow.feeds import DELIVERIES, SALES, Feed, deliveries
from tillflow.jobs.inventory import inventory_job, inventory_table
from tillflow.jobs.profits import PROFITS, store_profits
from tillflow.jobs.stock import (
    MOVEMENT_COLUMNS,
    PROCESSES,
    STAGING_COLUMNS,
    overlap_with_stock,
    stage_movements,
)
from tillflow.operators.joins import union_all
from tillflow.plans.dataset import Dataset
from tillflow.reports import stock
from tillflow.sources.side_tables import FolderTable


def daily_profits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profit per day, product and store, then read back the result."""
    dataset = Dataset(spark, data_dir)
    store = store_profits(
        dataset.gold(SALES), dataset.gold(DELIVERIES), dataset.output("profits")
    )
    return store.read(PROFITS).drop("run_timestamp")


def stock_movements_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage negative stock movements for the sales loaded since the inventory watermark."""
    return _load_movements(Dataset(spark, data_dir), SALES)


def stock_movements_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage positive stock movements for the deliveries loaded since the inventory watermark."""
    return _load_movements(Dataset(spark, data_dir), DELIVERIES)


def stock_movement_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portion of staged movements loaded before the watermark and therefore already counted in stock."""
    dataset = Dataset(spark, data_dir)
    watermarks = dataset.table("process_watermarks")
    return union_all(
        *(
            overlap_with_stock(dataset.silver(process.feed), watermarks, process)
            for process in PROCESSES.values()
        )
    )


def inventory_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock on hand per store and product, upserted from the sales and delivery streams."""
    dataset = Dataset(spark, data_dir)
    job = inventory_job(
        dataset.stream(SALES), dataset.stream(DELIVERIES), dataset.output("inventory")
    )
    return job.run().read(inventory_table())


def stock_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily stock ledger per store and product."""
    dataset = Dataset(spark, data_dir)
    return stock.daily_balance(dataset.silver(SALES), dataset.silver(DELIVERIES))


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which stock stayed below its safety threshold."""
    thresholds = Dataset(spark, data_dir).table("safety_thresholds")
    return stock.low_stock_spells(stock_daily_balance(spark, data_dir), thresholds)


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily FIFO cost of sales, using deliveries regardless of their supplier or price."""
    dataset = Dataset(spark, data_dir)
    return stock.fifo_cost_of_sales(dataset.silver(SALES), _load_lots(dataset))


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value daily stock at a moving average cost that is updated on each delivery."""
    dataset = Dataset(spark, data_dir)
    return stock.moving_average_cost(dataset.silver(SALES), _load_lots(dataset))


def expiring_stock(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Return unsold stock that has expired or expires within two weeks of ``as_of`` (default: the last load date)."""
    dataset = Dataset(spark, data_dir)
    return stock.expiring_stock(
        dataset.silver(SALES),
        _load_lots(dataset),
        lit(as_of or dataset.last_load_date()),
    )


def _load_lots(dataset: Dataset) -> DataFrame:
    """Load all well-formed deliveries, including those with a disputed price, since the goods were still received."""
    return dataset.bronze(DELIVERIES).filter(deliveries.is_well_formed())


def _load_movements(dataset: Dataset, feed: Feed) -> DataFrame:
    staging = FolderTable(dataset.output("staging"), STAGING_COLUMNS)
    watermarks = dataset.table("process_watermarks")
    ledger = stage_movements(
        feed.source_name,
        dataset.gold(feed),
        watermarks,
        staging,
        dataset.output("stock"),
    )
    return ledger.read(PROCESSES[feed.source_name].ledger_table).select(
        *MOVEMENT_COLUMNS
    )
