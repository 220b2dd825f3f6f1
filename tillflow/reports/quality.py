"""Data quality reports for the feeds and the master data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lead,
    lit,
    trim,
    when,
    zeroifnull,
)

from tillflow.feeds import SALES, Feed
from tillflow.functions.dates import strict_date
from tillflow.functions.text import ascii_upper
from tillflow.master.dimensions import Dimension
from tillflow.operators.joins import lookup, union_all
from tillflow.operators.rules import all_not_null, count_violations
from tillflow.operators.runs import calendar_day_window, consecutive_days_id

# A feed should accept more than this percentage of its rows every day.
TARGET_SUCCESS_RATE = 95
# A spike is at least MIN_SPIKE_COUNT rows and more than SPIKE_FACTOR times the daily mean of the lookback window.
MIN_SPIKE_COUNT = 5
SPIKE_FACTOR = 3
SPIKE_LOOKBACK_DAYS = 7


def _union_dated_rows(dfs_by_feed: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union all feeds, parsing ``date_category`` into ``day`` and dropping rows without a valid date."""
    day = strict_date("date_category").alias("day")
    dfs = (
        df.select(lit(name).alias("feed"), day, *columns)
        for name, df in dfs_by_feed.items()
    )
    return union_all(*dfs).filter("day IS NOT NULL")


def file_reconciliation(feed: Feed, checked: DataFrame) -> DataFrame:
    """Count raw rows, line items, accepted rows and quarantine rows per source file."""
    return checked.groupBy(lit(feed.name).alias("feed"), "source_file").agg(
        count_if("is_first").alias("raw_rows"),
        count_if("is_line").alias("line_rows"),
        count_if(feed.accepted()).alias("silver_rows"),
        F.sum(count_violations(feed.rules())).alias("quarantine_rows"),
        F.min("load_timestamp").alias("load_timestamp"),
    )


def duplicate_impact(checked_sales: DataFrame) -> DataFrame:
    """Measure how much duplicate and resent transactions contribute to the gold totals per store and day.

    Expects the checked lines of deduplicated sales, with each transaction's occurrence count in ``copies``.
    """
    copies = col("copies")
    amount = col("total_amount")
    return (
        checked_sales.filter(SALES.accepted())
        .groupBy("transaction_date", "store_id")
        .agg(
            F.sum(copies).alias("line_count"),
            F.sum(copies * amount).alias("revenue"),
            F.sum(copies - 1).alias("repeated_lines"),
            F.sum((copies - 1) * amount).alias("repeated_revenue"),
        )
        .withColumn("repeated_share", col("repeated_revenue") / col("revenue"))
    )


def target_breaches(health_metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Find runs of consecutive days on which a feed missed its target success rate."""
    return (
        _union_dated_rows(
            health_metrics, "success_rate", "invalid_records", "total_records"
        )
        .filter(col("success_rate") <= TARGET_SUCCESS_RATE)
        .withColumn("run", consecutive_days_id(["feed"], "day"))
        .groupBy("feed", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.min("success_rate").alias("worst_rate"),
            F.sum("invalid_records").alias("invalid_records"),
            F.sum("total_records").alias("total_records"),
        )
        .drop("run")
    )


def spike_alerts(quarantines: Mapping[str, DataFrame]) -> DataFrame:
    """Detect daily spikes per feed and rejection type. A feed never alerts until it has a full lookback window."""
    group_keys = ("feed", "invalidation_type")
    daily_counts = (
        _union_dated_rows(quarantines, "invalidation_type")
        .groupBy(*group_keys, "day")
        .agg(F.count("*").alias("invalid_count"))
    )
    prior_count = F.sum("invalid_count").over(
        calendar_day_window(group_keys, "day").rangeBetween(-SPIKE_LOOKBACK_DAYS, -1)
    )
    history_days = datediff("day", F.min("day").over(Window.partitionBy("feed")))
    count = col("invalid_count")
    is_spike = (count >= MIN_SPIKE_COUNT) & (
        SPIKE_LOOKBACK_DAYS * count > SPIKE_FACTOR * col("prior_count")
    )
    return (
        daily_counts.withColumns(
            {"age": history_days, "prior_count": zeroifnull(prior_count)}
        )
        .filter(is_spike & (col("age") >= SPIKE_LOOKBACK_DAYS))
        .select(
            *group_keys, col("day").alias("alert_date"), "invalid_count", "prior_count"
        )
    )


def unknown_products(
    sales_lines: DataFrame,
    delivery_rows: DataFrame,
    order_lines: DataFrame,
    product_history: DataFrame,
) -> DataFrame:
    """Classify feed product IDs missing from the current master as deleted, mistyped (case or padding) or never listed."""
    sources = {
        "sales_rows": sales_lines,
        "delivery_rows": delivery_rows,
        "order_rows": order_lines,
    }
    referenced_products = (
        union_all(
            *(
                df.select("product_id", "load_timestamp", lit(1).alias(name))
                for name, df in sources.items()
            )
        )
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            *(F.count(name).alias(name) for name in sources),
            F.min("load_timestamp").alias("first_seen"),
            F.max("load_timestamp").alias("last_seen"),
        )
    )
    master_products = product_history.groupBy("product_id").agg(
        bool_or(isnull("end_at")).alias("is_current")
    )
    normalized_id = ascii_upper(trim("product_id")).alias("tidy_id")
    canonical_ids = (
        master_products.filter("is_current")
        .groupBy(normalized_id)
        .agg(F.min("product_id").alias("lookalike"))
    )
    unmatched = (
        referenced_products.join(master_products, "product_id", "left")
        .filter("is_current IS NOT TRUE")
        .select("*", normalized_id)
    )
    status = (
        when(isnotnull("is_current"), "DELETED")
        .when(isnotnull("lookalike"), "MISTYPED")
        .otherwise("NEVER_LISTED")
    )
    intended_id = when(status == "MISTYPED", col("lookalike"))
    return lookup(unmatched, canonical_ids, ["tidy_id"]).select(
        "product_id",
        status.alias("status"),
        intended_id.alias("intended_product_id"),
        *sources,
        "first_seen",
        "last_seen",
    )


def sales_feed_gaps(sales_bronze: DataFrame) -> DataFrame:
    """Find date ranges for which a previously active store sent no sales, which may indicate missing files."""
    store_day_keys = ("store_id", "transaction_date")
    active_days = (
        sales_bronze.filter(all_not_null(*store_day_keys))
        .select(*store_day_keys)
        .distinct()
    )
    next_sale_date = col("resumed")
    gap_end = coalesce(
        date_sub(next_sale_date, 1), active_days.agg(F.max("transaction_date")).scalar()
    )
    return (
        active_days.withColumn(
            "resumed",
            lead("transaction_date").over(
                calendar_day_window(["store_id"], "transaction_date")
            ),
        )
        .withColumn("last_day", gap_end)
        .select(
            "store_id",
            date_add("transaction_date", 1).alias("first_day"),
            "last_day",
            datediff("last_day", "transaction_date").alias("day_count"),
            next_sale_date.isNull().alias("still_open"),
        )
        .filter("day_count > 0")
    )


def master_update_rejects(dimension: Dimension, updates: DataFrame) -> DataFrame:
    """Return staged updates that do not affect the history, with the reason, in a schema shared by all dimensions."""
    store_id = (
        col("store_id") if "store_id" in dimension.keys else lit(None).cast("string")
    )
    return dimension.rejects(updates).select(
        lit(dimension.updates_table).alias("dataset"),
        "product_id",
        store_id.alias("store_id"),
        "ingested_at",
        col(dimension.sequence).cast("timestamp_ntz").alias("effective_at"),
        "outcome",
        "source_file",
        "sheet_name",
    )
