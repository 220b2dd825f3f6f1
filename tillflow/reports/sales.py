"""Sales reports by store and product. Inputs are silver sales lines unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
)

from tillflow.feeds import sales
from tillflow.functions import sum_columns
from tillflow.functions.dates import month_start, seconds_between, week_start
from tillflow.operators.intervals import join_as_of
from tillflow.operators.runs import calendar_day_window
from tillflow.session import materialize

# Transaction IDs are reused, so the basket key also includes the store and date.
BASKET_KEYS = ("transaction_date", "store_id", "transaction_id")
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _sum_units_and_revenue() -> list[Column]:
    return [F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue")]


def store_daily_performance(silver: DataFrame) -> DataFrame:
    """Compute revenue, transactions and distinct products per store and day, with a seven-day trend and chain rank."""
    daily_totals = silver.groupBy("transaction_date", "store_id").agg(
        count_distinct("transaction_id").alias("transactions"),
        count_distinct("product_id").alias("products"),
        *_sum_units_and_revenue(),
    )
    store_window = calendar_day_window(["store_id"], "transaction_date")
    return daily_totals.withColumns(
        {
            "mean_basket": col("revenue") / col("transactions"),
            "revenue_7d": F.sum("revenue").over(store_window.rangeBetween(-6, 0)),
            "revenue_week_before": F.sum("revenue").over(
                store_window.rangeBetween(-7, -7)
            ),
            "chain_rank": F.rank().over(
                Window.partitionBy("transaction_date").orderBy(desc("revenue"))
            ),
        }
    )


def late_revisions(silver: DataFrame) -> DataFrame:
    """Measure revenue arriving after the first load date per store and day, to show how soon gold totals are reliable."""
    store_day_keys = ("transaction_date", "store_id")
    loads = silver.groupBy(*store_day_keys, "processing_date").agg(
        F.min("load_timestamp").alias("first"),
        F.max("load_timestamp").alias("last"),
        *sum_columns("total_amount"),
    )
    return (
        loads.groupBy(*store_day_keys)
        .agg(
            F.min("first").alias("first_load_timestamp"),
            F.max("last").alias("last_load_timestamp"),
            count("*").alias("load_days"),
            F.sum("total_amount").alias("revenue"),
            (F.sum("total_amount") - min_by("total_amount", "processing_date")).alias(
                "late_revenue"
            ),
        )
        .withColumn("late_share", col("late_revenue") / col("revenue"))
    )


def top_products_by_store(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per store and week, with their share of the store's weekly revenue."""
    store_week_keys = ("week_start", "store_id")
    product_totals = materialize(
        silver.withColumn("week_start", week_start("transaction_date"))
        .groupBy(*store_week_keys, "product_id")
        .agg(F.max("product_name").alias("product_name"), *_sum_units_and_revenue())
    )
    # Aggregate separately from the ranking so that Spark can apply the top-N limit in each task before the shuffle.
    store_revenue = product_totals.groupBy(*store_week_keys).agg(
        F.sum("revenue").alias("takings")
    )
    rank = row_number().over(
        Window.partitionBy(*store_week_keys).orderBy(desc("revenue"), "product_id")
    )
    top_products = product_totals.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top_n
    )
    revenue_share = (col("revenue") / col("takings")).alias("revenue_share")
    return top_products.join(store_revenue, list(store_week_keys)).select(
        *store_week_keys,
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "revenue",
        revenue_share,
    )


def department_subtotals(silver: DataFrame) -> DataFrame:
    """Roll up monthly sales by product, category, department and chain.

    ``total_level`` distinguishes subtotal rows from rows with a null ID.
    """
    hierarchy = ["department_id", "category_id", "product_id"]
    levels = ["product", "category", "department", "chain"]
    grouping_sets = [
        ["month_start", *hierarchy[:depth]] for depth in range(len(levels))
    ]
    level_index = sum((grouping(column) for column in hierarchy), lit(0))
    return (
        silver.withColumn("month_start", month_start("transaction_date"))
        .groupingSets(grouping_sets, "month_start", *hierarchy)
        .agg(
            lit(levels)[level_index].alias("total_level"),
            *_sum_units_and_revenue(),
            count_distinct(*BASKET_KEYS).alias("baskets"),
        )
        .select("month_start", "total_level", *hierarchy, "units", "revenue", "baskets")
    )


def price_points(silver: DataFrame) -> DataFrame:
    """Aggregate sales by product and price, comparing each price with the product's highest-volume price."""
    price_totals = silver.groupBy("product_id", "unit_price").agg(
        *_sum_units_and_revenue(),
        count_distinct("store_id", "transaction_date").alias("store_days"),
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
    )
    product_window = Window.partitionBy("product_id")
    return price_totals.withColumns(
        {
            "unit_share": col("units") / F.sum("units").over(product_window),
            "main_price": max_by("unit_price", struct("units", "unit_price")).over(
                product_window
            ),
        }
    ).withColumn("price_ratio", col("unit_price") / col("main_price"))


def category_as_of(lines: DataFrame, product_history: DataFrame) -> DataFrame:
    """Aggregate well-formed sales lines by the product's department and category as of the transaction date."""
    daily_totals = (
        lines.filter(sales.is_well_formed())
        .groupBy("product_id", "transaction_date")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            *sum_columns("total_amount"),
        )
    )
    versions = product_history.select(
        "product_id", "department_id", "category_id", "start_at", "end_at"
    )
    return (
        join_as_of(daily_totals, versions, ["product_id"], "transaction_date")
        .groupBy(
            "transaction_date",
            col("start_at").isNotNull().alias("has_version"),
            "department_id",
            "category_id",
        )
        .agg(*sum_columns("line_count", "total_quantity", "total_amount"))
    )


def daily_units(silver: DataFrame) -> DataFrame:
    """Return the units ``sold`` per store, product and ``transaction_date``."""
    return silver.groupBy("store_id", "product_id", "transaction_date").agg(
        F.sum("quantity").alias("sold")
    )


def _approx_quantiles(column: str, percentiles: list[int]) -> list[Column]:
    quantiles = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def basket_value_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per store and week using mergeable sketches."""
    return (
        silver.groupBy(*BASKET_KEYS)
        .agg(F.sum("total_amount").alias("value"))
        .groupBy("store_id", week_start("transaction_date").alias("week_start"))
        .agg(
            count("*").alias("baskets"),
            F.max("value").alias("max_value"),
            *_approx_quantiles("value", [50, 90, 99]),
        )
    )


def load_delay_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimate daily percentiles of sale-to-load latency in seconds from bronze sales, to help tune watermark delays."""
    delay_seconds = floor(
        seconds_between(sales.sale_timestamp(), "load_timestamp")
    ).cast("long")
    return (
        bronze.filter("transaction_date IS NOT NULL")
        .withColumn("delay", delay_seconds)
        .groupBy("transaction_date")
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > 2 * 3600).alias("over_two_hours"),
            *_approx_quantiles("delay", [50, 95, 99]),
        )
    )
