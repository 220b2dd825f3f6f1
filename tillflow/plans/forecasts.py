"""Queries that train and apply predictive models on the feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import DELIVERIES, ORDERS, SALES
from tillflow.jobs.order_matching import match, ordered_items, shipments
from tillflow.models import delivery_risk, demand, elasticity, replenishment
from tillflow.plans.dataset import Dataset


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily demand per store and product for the held-out final week."""
    return demand.backtest(Dataset(spark, data_dir).silver(SALES))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly unit sales per department."""
    return elasticity.price_elasticity(Dataset(spark, data_dir).silver(SALES))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted late-delivery risk and actual outcome for held-out order items."""
    return delivery_risk.backtest(_get_order_statuses(Dataset(spark, data_dir)))


def replenishment_orders(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Propose supplier orders to place after ``as_of`` (default: the last load date), in the orders feed schema."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.silver(SALES)
    deliveries = dataset.silver(DELIVERIES)
    as_of = as_of or dataset.last_load_date()
    return replenishment.propose_orders(
        sales, deliveries, _get_order_statuses(dataset), dataset.master(ORDERS), as_of
    )


def _get_order_statuses(dataset: Dataset) -> DataFrame:
    return match(
        ordered_items(dataset.silver(ORDERS)), shipments(dataset.silver(DELIVERIES))
    )
