"""Approximate distinct product counts for any set of stores and dates, without rescanning the sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from tillflow.functions.dates import month_start, week_start
from tillflow.operators.joins import union_all
from tillflow.streaming.store import Store
from tillflow.streaming.tables import PartitionSpec, Table

# HyperLogLog with 2**14 registers has a standard error under 1%.
SKETCH_BITS = 14

_STORE_DAY_KEYS = ("store_id", "transaction_date")

DAILY_SKETCHES = Table(
    "daily_product_sketches",
    "store_id string, transaction_date date, line_count bigint, sketch binary",
    PartitionSpec("month", derive=lambda: month_start("transaction_date")),
    _STORE_DAY_KEYS,
)


def build_daily_sketches(sales_silver: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch and a line count for each store and date."""
    # Hash the product ID because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("product_id"), SKETCH_BITS)
    return sales_silver.groupBy(*_STORE_DAY_KEYS).agg(
        count("*").alias("line_count"), sketch.alias("sketch")
    )


def write_daily_sketches(sales_silver: DataFrame, output: str) -> Store:
    """Upsert sketches by store and date. Matching sketches are replaced, so the input must be complete for each key."""

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return union_all(
            existing.join(updates, list(_STORE_DAY_KEYS), "left_anti"), updates
        )

    store = Store(sales_silver.sparkSession, output)
    store.commit(
        lambda commit: commit.upsert(
            DAILY_SKETCHES, build_daily_sketches(sales_silver), merge
        )
    )
    return store


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per store and week. A null store or week marks the total across that dimension."""
    product_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.withColumn("week_start", week_start("transaction_date"))
        .cube("store_id", "week_start")
        .agg(F.sum("line_count").alias("line_count"), product_count.alias("products"))
    )
