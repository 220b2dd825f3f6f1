"""Reports that compare sales and deliveries with point-in-time prices and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    when,
)

from tillflow.feeds import deliveries, sales
from tillflow.functions.dates import week_start
from tillflow.master.lookups import exceeds_price_tolerance
from tillflow.operators.intervals import join_as_of, join_overlapping
from tillflow.operators.rules import all_not_null, holds


def price_audit(sales_silver: DataFrame, price_history: DataFrame) -> DataFrame:
    """Summarize lines charged below or above the store's list price at the time of sale, per store and day."""
    lines = join_as_of(
        sales_silver,
        price_history.drop("is_active"),
        ["product_id", "store_id"],
        sales.sale_timestamp(),
    )
    price_diff = col("unit_price") - col("selling_price")
    is_undercharged = col("unit_price") < col("selling_price")
    is_overcharged = col("unit_price") > col("selling_price")
    return lines.groupBy("transaction_date", "store_id").agg(
        count("*").alias("line_count"),
        count_if(isnull("selling_price")).alias("unlisted_lines"),
        count_if(is_undercharged).alias("under_lines"),
        count_if(is_overcharged).alias("over_lines"),
        F.sum(
            when(is_undercharged, col("quantity") * -price_diff).otherwise(0.0)
        ).alias("undercharged"),
        F.sum(when(is_overcharged, col("quantity") * price_diff).otherwise(0.0)).alias(
            "overcharged"
        ),
    )


def delivery_terms(deliveries_bronze: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Check well-formed, dated deliveries against the agreed supplier and cost as of the start of the shipment day."""
    shipments = deliveries_bronze.withColumn("shipment_day", deliveries.shipment_day())
    shipments = shipments.filter(
        deliveries.is_well_formed() & isnotnull("shipment_day")
    )
    terms = cost_history.withColumnsRenamed(
        {"supplier_id": "agreed_supplier_id", "supplier_price": "agreed_price"}
    )
    status = (
        when(~all_not_null("agreed_supplier_id", "agreed_price"), "NO_TERMS")
        .when(~holds(col("supplier_id") == col("agreed_supplier_id")), "OTHER_SUPPLIER")
        .when(exceeds_price_tolerance("unit_cost", "agreed_price"), "PRICE_MISMATCH")
        .otherwise("OK")
    )
    overcharge = (col("unit_cost") - col("agreed_price")) * col("quantity_shipped")
    return join_as_of(
        shipments, terms, ["product_id"], col("shipment_day").cast("timestamp_ntz")
    ).select(
        "receipt_id",
        "shipment_day",
        "store_id",
        "supplier_id",
        "product_id",
        "quantity_shipped",
        "unit_cost",
        "agreed_supplier_id",
        "agreed_price",
        status.alias("status"),
        when(status == "PRICE_MISMATCH", overcharge).otherwise(0.0).alias("overcharge"),
    )


def weekly_price_lists(sales_bronze: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return a snapshot of each store's price list as of Monday 00:00 for every week with sales."""
    # The array is small (one entry per week), so each price version can filter it to the Mondays in its validity interval.
    trading_weeks = sales_bronze.agg(
        collect_set(week_start("transaction_date").cast("timestamp_ntz"))
    ).scalar()
    covered_mondays = F.filter(
        "mondays",
        lambda monday: (col("start_at") <= monday) & ~holds(col("end_at") <= monday),
    )
    return (
        price_history.withColumn("mondays", trading_weeks)
        .withColumn("monday", explode(covered_mondays))
        .select(
            col("monday").cast("date").alias("week_start"),
            "product_id",
            "store_id",
            "selling_price",
            col("start_at").alias("in_force_since"),
        )
    )


def margin_history(price_history: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Return the unit margin for each interval in which a store's selling price and the supplier terms were constant."""
    return join_overlapping(price_history, cost_history, ["product_id"]).select(
        "product_id",
        "store_id",
        "start_at",
        "end_at",
        "selling_price",
        "supplier_id",
        "supplier_price",
        (col("selling_price") - col("supplier_price")).alias("unit_margin"),
    )


def profit_at_historic_cost(
    sales_silver: DataFrame, cost_history: DataFrame
) -> DataFrame:
    """Compute daily profit, costing each line at the supplier price in effect at the time of sale.

    Lines without a supplier price are included in revenue but excluded from cost and profit.
    """
    lines = join_as_of(
        sales_silver,
        cost_history.drop("supplier_id"),
        ["product_id"],
        sales.sale_timestamp(),
    )
    has_cost = isnotnull("supplier_price")
    cost = F.sum(col("quantity") * col("supplier_price"))
    return lines.groupBy("transaction_date", "store_id", "product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("revenue"),
        F.sum(when(has_cost, 0).otherwise(col("quantity"))).alias("uncosted_quantity"),
        cost.alias("cost"),
        F.round(F.sum(when(has_cost, col("total_amount"))) - cost, 6).alias("profit"),
    )
