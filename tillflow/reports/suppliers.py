"""Reports on supplier orders and deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tillflow.feeds import DELIVERIES, deliveries
from tillflow.functions.dates import month_start, strict_date, week_start
from tillflow.functions.text import ascii_lower, is_valid_email, equals_ignore_case
from tillflow.master.lookups import MasterData
from tillflow.operators.fuzzy import find_closest_names
from tillflow.operators.joins import lookup, union_all
from tillflow.operators.rules import all_not_null, holds
from tillflow.reports.sales import daily_units
from tillflow.session import materialize

# Maximum allowed difference between an order's header value and the sum of its line items.
HEADER_VALUE_TOLERANCE = 0.01
# Demand forecast horizon for an order line, starting on the order date.
FORECAST_DAYS = 7
# Maximum edit distance between a delivered product's name and a suggested match.
MAX_SUGGESTION_DISTANCE = 3


def order_totals(orders_silver: DataFrame) -> DataFrame:
    """Aggregate order lines by order date, supplier and expected delivery date."""
    return orders_silver.groupBy(
        "order_date", "supplier_id", "expected_delivery_date"
    ).agg(
        count_distinct("store_id").alias("total_stores"),
        count_distinct("product_id").alias("total_items"),
        F.sum("recommended_quantity").alias("total_quantity"),
        F.sum("total_cost").alias("total_order_value"),
        count_if(equals_ignore_case("priority", "critical")).alias("critical_items"),
    )


def order_header_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose header line count or value does not match their line items. Requires no shuffle."""
    line_costs = coalesce(col("line_items.total_cost"), array().cast("array<double>"))
    totals = orders.select(
        "order_id",
        "order_date",
        "source_file",
        col("order_summary.total_line_items").alias("stated_count"),
        size(line_costs).alias("line_count"),
        col("order_summary.total_order_value").alias("stated_value"),
        F.round(
            aggregate(line_costs, lit(0.0), lambda acc, cost: acc + zeroifnull(cost)), 6
        ).alias("line_value"),
    )
    value_diff = F.round(F.abs(col("stated_value") - col("line_value")), 6)
    return totals.withColumns(
        {
            "count_differs": holds(col("stated_count") != col("line_count")),
            "value_differs": holds(value_diff > HEADER_VALUE_TOLERANCE),
        }
    ).filter("count_differs OR value_differs")


def replenishment_summary(deliveries_silver: DataFrame) -> DataFrame:
    """Summarize receipts, quantity, cost, last shipment and longest gap between shipments per store and product."""
    shipment_dates = col("days")
    gaps = zip_with(
        F.slice(shipment_dates, 2, size(shipment_dates)), shipment_dates, datediff
    )
    return (
        deliveries_silver.groupBy("store_id", "product_id")
        .agg(
            count_distinct("receipt_id").alias("delivery_count"),
            F.sum("quantity_shipped").alias("delivered_quantity"),
            F.sum("total_cost").alias("total_delivery_cost"),
            F.min("load_timestamp").alias("first_load_timestamp"),
            sort_array(collect_set(deliveries.shipment_day())).alias("days"),
        )
        .withColumns(
            {
                "last_shipment_date": array_max(shipment_dates),
                "longest_gap_days": array_max(gaps),
            }
        )
        .drop("days")
    )


def contact_emails(delivery_records: DataFrame) -> DataFrame:
    """Count tokens containing '@' in each supplier's remarks and flag those that are valid email addresses."""
    return (
        delivery_records.filter(col("remarks").contains("@"))
        .select(
            "supplier_id", explode(split("remarks", r"[ \t\n\r]+")).alias("address")
        )
        .filter(col("address").contains("@"))
        .groupBy("supplier_id", "address")
        .agg(count("*").alias("mentions"))
        .withColumn("is_valid", is_valid_email("address"))
    )


def product_suggestions(
    deliveries_quarantine: DataFrame, master: MasterData
) -> DataFrame:
    """Fuzzy-match deliveries with an unknown product ID to the same supplier's closest product name, if any."""
    normalized_name = ascii_lower(trim("product_name")).alias("name")
    unknown_products = materialize(
        deliveries_quarantine.filter("invalidation_type = 'PRODUCT_NOT_FOUND'")
        .groupBy("supplier_id", "product_id", "product_name")
        .agg(count("*").alias("row_count"))
        .select("*", normalized_name)
    )
    catalogue = master.products.join(master.costs, "product_id")
    candidates = catalogue.select(
        "supplier_id", normalized_name, col("product_id").alias("id")
    )
    best_matches = find_closest_names(
        unknown_products, candidates, "supplier_id", MAX_SUGGESTION_DISTANCE
    )
    suggestions = best_matches.withColumnRenamed("id", "suggested_product_id")
    return lookup(unknown_products, suggestions, ["supplier_id", "name"]).drop("name")


def supplier_scorecard(checked_deliveries: DataFrame) -> DataFrame:
    """Summarize accepted deliveries, price mismatches and goods shipped after expiry per supplier and month."""
    is_accepted = DELIVERIES.accepted()
    is_mismatch = deliveries.has_price_mismatch()
    quantity, unit_cost, agreed_price = map(
        col, ("quantity_shipped", "unit_cost", "supplier_price")
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0.0))

    return checked_deliveries.groupBy(
        "supplier_id", month_start("processing_date").alias("month_start")
    ).agg(
        count("*").alias("delivered_rows"),
        count_if(is_accepted).alias("accepted_rows"),
        sum_if(is_accepted, quantity * unit_cost).alias("accepted_value"),
        (count_if(is_accepted) / count("*")).alias("acceptance_rate"),
        count_if(is_mismatch).alias("mismatch_rows"),
        sum_if(
            is_mismatch & (unit_cost > agreed_price),
            quantity * (unit_cost - agreed_price),
        ).alias("overcharged"),
        sum_if(
            is_mismatch & (unit_cost < agreed_price),
            quantity * (agreed_price - unit_cost),
        ).alias("undercharged"),
        count_if(strict_date("expiry_date") < deliveries.shipment_day()).alias(
            "expired_rows"
        ),
    )


def fill_rate(orders_silver: DataFrame, deliveries_silver: DataFrame) -> DataFrame:
    """Compute, per supplier and week, the fraction of the ordered quantity delivered to the right store that week.

    The filled quantity is capped per store and product, so over-delivery of one cannot offset a shortage of another.
    """
    group_keys = ("supplier_id", "store_id", "product_id")
    orders_and_deliveries = union_all(
        orders_silver.select(
            *group_keys,
            col("expected_delivery_date").alias("day"),
            "recommended_quantity",
        ),
        deliveries_silver.select(
            *group_keys, deliveries.shipment_day().alias("day"), "quantity_shipped"
        ),
    )
    return (
        orders_and_deliveries.filter("day IS NOT NULL")
        .groupBy(*group_keys, week_start("day").alias("week_start"))
        .agg(
            zeroifnull(F.sum("recommended_quantity")).alias("ordered"),
            zeroifnull(F.sum("quantity_shipped")).alias("delivered"),
        )
        .groupBy("supplier_id", "week_start")
        .agg(
            F.sum("ordered").alias("ordered_quantity"),
            F.sum("delivered").alias("delivered_quantity"),
            F.sum(least("ordered", "delivered")).alias("filled_quantity"),
        )
        .withColumn("fill_rate", try_divide("filled_quantity", "ordered_quantity"))
    )


def forecast_accuracy(order_lines: DataFrame, sales_silver: DataFrame) -> DataFrame:
    """Compare demand forecasts with actual sales per model version and order week.

    Only forecasts whose full horizon falls within the date range of the sales data are evaluated.
    """
    keys = ("store_id", "product_id")
    daily_sales = materialize(daily_units(sales_silver))
    min_date, max_date = (
        daily_sales.agg(agg_fn("transaction_date")).scalar()
        for agg_fn in (F.min, F.max)
    )
    start = col("order_date")
    end = date_add("order_date", FORECAST_DAYS - 1)
    forecasts = order_lines.filter(
        all_not_null(*keys, "forecasted_demand")
        & (start >= min_date)
        & (end <= max_date)
    )
    series = daily_sales.groupBy(*keys).agg(
        collect_list(struct("transaction_date", "sold")).alias("series")
    )
    horizon_sales = F.filter(
        "series", lambda day: day.transaction_date.between(start, end)
    )
    actual_units = zeroifnull(
        aggregate(horizon_sales, lit(0).cast("long"), lambda acc, day: acc + day.sold)
    )
    abs_error = F.abs(col("forecasted_demand") - col("actual"))
    return (
        lookup(forecasts, series, keys)
        .withColumn("actual", actual_units)
        .groupBy(
            col("model_metadata.model_version").alias("model_version"),
            week_start(start).alias("week_start"),
        )
        .agg(
            count("*").alias("line_count"),
            F.sum("forecasted_demand").alias("forecast_units"),
            F.sum("actual").alias("actual_units"),
            avg(abs_error).alias("mean_absolute_error"),
            try_divide(F.sum(abs_error), F.sum("actual")).alias("weighted_error"),
        )
    )
