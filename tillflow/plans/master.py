"""Queries on products, selling prices and supplier costs over time."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow.feeds import SALES
from tillflow.jobs.history import (
    current_job,
    current_table,
    further_values,
    history_job,
    history_table,
)
from tillflow.jobs.staging import staging_job
from tillflow.master.dimensions import COSTS, DIMENSIONS, PRICES, PRODUCTS, Dimension
from tillflow.operators.joins import union_all
from tillflow.plans.dataset import Dataset
from tillflow.reports import pricing, quality
from tillflow.session import run_in_parallel
from tillflow.streaming.store import Store


def product_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of all products."""
    return _load_history(Dataset(spark, data_dir), PRODUCTS)


def product_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of selling prices per product and store."""
    return _load_history(Dataset(spark, data_dir), PRICES)


def supplier_cost_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's supplier and cost."""
    return _load_history(Dataset(spark, data_dir), COSTS)


def workbooks_to_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage newly uploaded workbooks, merge them into the product history and return the result."""
    return _load_history_with_workbooks(Dataset(spark, data_dir), PRODUCTS)


def workbooks_to_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage newly uploaded workbooks, merge them into the selling price history and return the result."""
    return _load_history_with_workbooks(Dataset(spark, data_dir), PRICES)


def workbooks_to_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage newly uploaded workbooks, merge them into the supplier cost history and return the result."""
    return _load_history_with_workbooks(Dataset(spark, data_dir), COSTS)


def master_schema_evolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three histories with the extra workbook columns added by buyers, one row per version and value."""
    dataset = Dataset(spark, data_dir)

    def load_evolved_history(dimension: Dimension) -> DataFrame:
        dimension = replace(dimension, tracks_further=True)
        extra_values = further_values(_merge_workbooks(dataset, dimension), dimension)
        return extra_values.select(lit(dimension.updates_table).alias("dataset"), "*")

    # Prices come first, since only they have all the columns.
    return union_all(
        *run_in_parallel(
            spark,
            *(partial(load_evolved_history, dim) for dim in (PRICES, PRODUCTS, COSTS)),
        )
    )


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current product. All feeds are validated against this list."""
    return _load_current_records(Dataset(spark, data_dir), PRODUCTS)


def current_selling_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's current price list."""
    return _load_current_records(Dataset(spark, data_dir), PRICES).drop("is_active")


def current_supplier_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current supplier and agreed cost."""
    return _load_current_records(Dataset(spark, data_dir), COSTS)


def master_update_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged updates that are not reflected in the history tables, with the reason for each."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        *(
            quality.master_update_rejects(dim, dataset.updates(dim))
            for dim in DIMENSIONS.values()
        )
    )


def price_list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each store's price list at the start of each trading week."""
    dataset = Dataset(spark, data_dir)
    return pricing.weekly_price_lists(dataset.bronze(SALES), dataset.history(PRICES))


def margin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of constant unit margin per product and store."""
    dataset = Dataset(spark, data_dir)
    return pricing.margin_history(dataset.history(PRICES), dataset.history(COSTS))


def _merge(
    dataset: Dataset, dimension: Dimension, staging_path: str | None = None
) -> Store:
    updates = dataset.folder[dimension.updates_table]
    return history_job(
        dataset.spark, dimension, updates, dataset.output(dimension.name), staging_path
    ).run()


def _merge_workbooks(dataset: Dataset, dimension: Dimension) -> Store:
    staging_store = staging_job(
        dataset.spark,
        dimension.name,
        dataset.folder["master_workbooks"],
        dataset.output("staging"),
    ).run()
    return _merge(dataset, dimension, staging_store.path)


def _load_history(dataset: Dataset, dimension: Dimension) -> DataFrame:
    return _merge(dataset, dimension).read(history_table(dimension))


def _load_history_with_workbooks(dataset: Dataset, dimension: Dimension) -> DataFrame:
    return _merge_workbooks(dataset, dimension).read(history_table(dimension))


def _load_current_records(dataset: Dataset, dimension: Dimension) -> DataFrame:
    job = current_job(
        dataset.spark,
        dimension,
        dataset.folder[dimension.updates_table],
        dataset.output(dimension.name),
    )
    return dimension.existing(job.run().read(current_table(dimension)))
