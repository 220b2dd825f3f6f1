"""Stock levels and valuation per store and product.

Movements are pre-aggregated by day, so even a high-volume key's time series is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    desc,
    element_at,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillflow.functions.dates import strict_date
from tillflow.master.lookups import get_max_thresholds
from tillflow.operators.joins import union_all
from tillflow.operators.runs import calendar_day_window, streak_id
from tillflow.reports.sales import daily_units
from tillflow.session import materialize, task_count

STORE_PRODUCT_KEYS = ("store_id", "product_id")
EXPIRY_WARNING_DAYS = 14


def _aggregate_daily_movements(
    sales_silver: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Aggregate sales by transaction date and deliveries by load date. Delivery totals are null on days with no delivery."""
    movements = union_all(
        sales_silver.select(
            *STORE_PRODUCT_KEYS, col("transaction_date").alias("stock_date"), "quantity"
        ),
        deliveries.select(
            *STORE_PRODUCT_KEYS,
            col("processing_date").alias("stock_date"),
            "quantity_shipped",
            "unit_cost",
        ),
    )
    return movements.groupBy(*STORE_PRODUCT_KEYS, "stock_date").agg(
        F.sum("quantity_shipped").alias("delivered"),
        F.sum(col("quantity_shipped") * col("unit_cost")).alias("delivered_value"),
        zeroifnull(F.sum("quantity")).alias("sold"),
    )


def daily_balance(sales_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Build the stock ledger: daily deliveries and sales, with a running balance that starts at 0 and may go negative."""
    running_window = calendar_day_window(STORE_PRODUCT_KEYS, "stock_date")
    return (
        _aggregate_daily_movements(sales_silver, deliveries_silver)
        .select(
            *STORE_PRODUCT_KEYS,
            "stock_date",
            zeroifnull("delivered").alias("delivered"),
            "sold",
        )
        .withColumn(
            "balance",
            F.round(
                F.sum("delivered").over(running_window)
                - F.sum("sold").over(running_window),
                6,
            ),
        )
    )


def low_stock_spells(ledger: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Find runs of consecutive ledger rows with a balance below the safety threshold."""
    max_thresholds = get_max_thresholds(thresholds).filter(
        "threshold_quantity IS NOT NULL"
    )
    is_low_stock = col("balance") < col("threshold_quantity")
    return (
        ledger.join(max_thresholds, list(STORE_PRODUCT_KEYS))
        .withColumn("spell", streak_id(STORE_PRODUCT_KEYS, "stock_date", is_low_stock))
        .withColumn(
            "next_date",
            lead("stock_date").over(
                calendar_day_window(STORE_PRODUCT_KEYS, "stock_date")
            ),
        )
        .filter(is_low_stock)
        .groupBy(*STORE_PRODUCT_KEYS, "spell", "threshold_quantity")
        .agg(
            F.min("stock_date").alias("first_day"),
            max_by("next_date", "stock_date").alias("recovered_on"),
            F.min("balance").alias("lowest_balance"),
            F.sum("sold").alias("sold_in_spell"),
        )
        .select(
            *STORE_PRODUCT_KEYS,
            "first_day",
            "recovered_on",
            "threshold_quantity",
            "lowest_balance",
            "sold_in_spell",
        )
    )


def fifo_cost_of_sales(sales_silver: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute the daily FIFO cost of sales. Lots from the same day are consumed cheapest first.

    Lots and daily sales are each mapped to intervals of cumulative quantity. The segment between two adjacent
    endpoints belongs to one lot and one sales day, so a sort replaces a range join between lots and days.
    The partition count scales with the row count to limit how much each task aggregates and sorts.
    """
    lines = materialize(
        sales_silver.select(*STORE_PRODUCT_KEYS, "transaction_date", "quantity")
    )
    lots = lots.select(
        *STORE_PRODUCT_KEYS,
        col("processing_date").alias("day"),
        "unit_cost",
        "quantity_shipped",
    )
    # Use a weight of 2 because each task sorts its rows twice.
    num_partitions = task_count(union_all(lines, lots), weight=2)
    grouped_lots = lots.repartition(num_partitions, *STORE_PRODUCT_KEYS, "day").groupBy(
        *STORE_PRODUCT_KEYS, "day", "unit_cost"
    )
    daily_sales = daily_units(
        lines.repartition(num_partitions, *STORE_PRODUCT_KEYS, "transaction_date")
    )
    movements = union_all(
        grouped_lots.agg(F.sum("quantity_shipped").alias("shipped")),
        daily_sales.withColumn("day", col("transaction_date")),
    ).repartition(num_partitions, *STORE_PRODUCT_KEYS)
    fifo_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy("day", "unit_cost")
    cumulative_units = when(
        isnull("sold"), F.sum("shipped").over(fifo_window)
    ).otherwise(F.sum("sold").over(fifo_window))
    descending_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy(desc("end"))
    backfill_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    segments = movements.withColumn("end", cumulative_units).select(
        *STORE_PRODUCT_KEYS,
        "sold",
        (col("end") - lead("end", default=0.0).over(descending_window)).alias("units"),
        last("transaction_date", ignorenulls=True)
        .over(backfill_window)
        .alias("transaction_date"),
        last("unit_cost", ignorenulls=True).over(backfill_window).alias("unit_cost"),
    )

    def sum_covered_segments(amount: Column) -> Column:
        return F.round(
            F.sum(
                when(isnotnull("unit_cost") & (col("units") > 0), amount).otherwise(0.0)
            ),
            6,
        )

    return (
        segments.filter("transaction_date IS NOT NULL")
        .groupBy(*STORE_PRODUCT_KEYS, "transaction_date")
        .agg(
            F.sum("sold").alias("sold"),
            sum_covered_segments(col("units")).alias("covered"),
            sum_covered_segments(col("units") * col("unit_cost")).alias(
                "cost_of_sales"
            ),
        )
    )


def expiring_stock(
    sales_silver: DataFrame, lots: DataFrame, as_of: Column
) -> DataFrame:
    """Return the unsold units and cost of expired or soon-to-expire stock per store, product and expiry date.

    Assumes that lots are sold in FIFO order, with same-day lots ordered by earliest expiry.
    """
    movements = union_all(
        lots.groupBy(
            *STORE_PRODUCT_KEYS,
            "processing_date",
            strict_date("expiry_date").alias("expires_on"),
        ).agg(
            F.sum("quantity_shipped").alias("units"),
            F.sum(col("quantity_shipped") * col("unit_cost")).alias("cost"),
        ),
        # Total sales have a null date and sort first, forming a negative opening balance that the lots offset.
        sales_silver.groupBy(*STORE_PRODUCT_KEYS).agg(
            (-F.sum("quantity")).alias("units")
        ),
    )
    fifo_window = Window.partitionBy(*STORE_PRODUCT_KEYS).orderBy(
        asc_nulls_first("processing_date"), asc_nulls_last("expires_on")
    )
    unsold = F.round(least("units", F.sum("units").over(fifo_window)), 6)
    return (
        movements.withColumns(
            {"unsold": unsold, "days_left": datediff("expires_on", as_of)}
        )
        .filter((col("unsold") > 0) & (col("days_left") <= EXPIRY_WARNING_DAYS))
        .groupBy(*STORE_PRODUCT_KEYS, "expires_on", "days_left")
        .agg(
            F.sum("unsold").alias("units"),
            expr("sum(unsold * cost / units)").alias("stock_value"),
        )
    )


def moving_average_cost(sales_silver: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute daily closing stock and its moving average cost. Stock is floored at 0; shortfalls are not carried forward.

    Each day depends on the previous day's result, which a window frame cannot express, so each key's
    daily movements are collected into an array and folded in date order.
    """
    daily_movement = struct("stock_date", "sold", "delivered", "delivered_value")
    series = (
        _aggregate_daily_movements(sales_silver, lots)
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(sort_array(collect_list(daily_movement)).alias("days"))
    )
    opening_balance = expr(
        "array(struct(0D AS stock, CAST(NULL AS DOUBLE) AS average_cost))"
    )

    def append_closing_balance(balances: Column, movement: Column) -> Column:
        previous = element_at(balances, -1)
        available = previous.stock + zeroifnull(movement.delivered)
        average_cost = try_divide(
            zeroifnull(previous.stock * previous.average_cost)
            + movement.delivered_value,
            available,
        )
        stock = greatest(available - movement.sold, lit(0.0))
        closing_balance = struct(
            stock.alias("stock"),
            coalesce(average_cost, previous.average_cost).alias("average_cost"),
        )
        return concat(balances, array(closing_balance))

    closing_balances = F.slice(
        aggregate("days", opening_balance, append_closing_balance), 2, size("days")
    )
    return series.select(
        *STORE_PRODUCT_KEYS,
        inline(arrays_zip("days", closing_balances.alias("closing"))),
    ).select(
        *STORE_PRODUCT_KEYS,
        "days.stock_date",
        "days.sold",
        F.round("closing.stock", 6).alias("stock"),
        "closing.average_cost",
        (col("days.sold") * col("closing.average_cost")).alias("cost_of_sales"),
    )
