"""Proposes supplier orders that conform to the order feed's schema and validation rules.

Uses an order-up-to policy. When the inventory position (on hand plus on order) falls below the reorder
point (safety stock plus lead-time demand), the store is replenished to that point plus a week's demand.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    exp,
    floor,
    greatest,
    isnan,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.feeds.orders import PLACEHOLDER_ID, THRESHOLD_MULTIPLE
from tillflow.functions import alias_columns
from tillflow.functions.schema import conform_to_schema
from tillflow.jobs.order_matching import GRACE_DAYS
from tillflow.master.lookups import MasterData
from tillflow.models.demand import (
    HORIZON_DAYS,
    STORE_PRODUCT_KEYS,
    SalesHistory,
    forecast_levels,
)
from tillflow.operators.joins import lookup, union_all
from tillflow.session import run_in_parallel, materialize
from tillflow.sources import schemas

MODEL_VERSION = "1.0"
MODEL_TYPE = "order_up_to"
# Fallback lead time for suppliers with no delivered orders yet.
DEFAULT_LEAD_DAYS = 7
LINES_PER_ORDER = 500
# Minimum risk of a stockout before delivery for each priority.
PRIORITY_THRESHOLDS = {"Critical": 0.75, "High": 0.5, "Medium": 0.2, "Low": 0.0}
# Priority for lines whose quantity overflows the order feed's integer type. The quantity is capped at the maximum.
NEEDS_REVIEW = "Review"

_MAX_INT = 2**31 - 1


def propose_orders(
    sales_silver: DataFrame,
    deliveries_silver: DataFrame,
    statuses: DataFrame,
    master: MasterData,
    as_of: dt.date,
    lines_per_order: int = LINES_PER_ORDER,
) -> DataFrame:
    """Propose orders for the day after ``as_of``. ``statuses`` holds earlier orders matched with deliveries.

    Sales after ``as_of`` are ignored. The lines for each supplier and store are hash-partitioned into orders
    with a target size of ``lines_per_order``; the order ID ends with the part number.
    """
    sales_to_date = sales_silver.filter(col("transaction_date") <= as_of)
    history, statuses = run_in_parallel(
        statuses.sparkSession,
        partial(SalesHistory.of, sales_to_date),
        partial(materialize, statuses),
    )
    order_date = date_add(lit(as_of), 1)
    demand = forecast_levels(history, history.end, F.sum("sold").alias("sold"))
    store_products = master.with_threshold(
        demand.join(
            _aggregate_supply(deliveries_silver, statuses, order_date),
            list(STORE_PRODUCT_KEYS),
            "left",
        )
    )
    reorders = _compute_reorder_quantities(
        lookup(
            store_products,
            _get_orderable_products(master, statuses),
            ["product_id"],
            "inner",
        )
    )
    return _nest_order_lines(
        materialize(_build_order_lines(reorders, order_date)),
        order_date,
        lines_per_order,
    )


def _get_orderable_products(master: MasterData, statuses: DataFrame) -> DataFrame:
    """Return current products that have a supplier and a valid price, with the supplier's ``lead_days``."""
    price = col("supplier_price")
    valid_costs = master.costs.filter(
        (price > 0) & ~isnan(price) & (col("supplier_id") != PLACEHOLDER_ID)
    )
    valid_costs = lookup(
        valid_costs, _compute_avg_lead_times(statuses), ["supplier_id"]
    ).fillna(DEFAULT_LEAD_DAYS, "lead_days")
    return master.products.filter(col("product_id") != PLACEHOLDER_ID).join(
        valid_costs, "product_id"
    )


def _aggregate_supply(
    deliveries_silver: DataFrame, statuses: DataFrame, order_date: Column
) -> DataFrame:
    """Sum all units ``delivered`` and the units ``on_order`` that may still arrive, per store and product."""
    deadline = date_add("expected_delivery_date", GRACE_DAYS)
    open_orders = statuses.filter(
        (col("status") == "MISSING") & (deadline >= order_date)
    )
    return (
        union_all(
            deliveries_silver.select(*STORE_PRODUCT_KEYS, "quantity_shipped"),
            open_orders.select(*STORE_PRODUCT_KEYS, "ordered_quantity"),
        )
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(
            F.sum("quantity_shipped").alias("delivered"),
            F.sum("ordered_quantity").alias("on_order"),
        )
    )


def _compute_avg_lead_times(statuses: DataFrame) -> DataFrame:
    """Compute each supplier's average observed days from order to first shipment, rounded up."""
    avg_lead_days = avg(datediff("first_shipment_date", "order_date"))
    return statuses.groupBy("supplier_id").agg(
        ceil(avg_lead_days).cast("int").alias("lead_days")
    )


def _to_int_or_null(units: Column) -> Column:
    """Round up and cast to the order feed's integer type, returning null on overflow."""
    return ceil(units).try_cast("int")


def _compute_reorder_quantities(store_products: DataFrame) -> DataFrame:
    """Return the store-product pairs to reorder, with the ``quantity`` and its supporting metrics."""
    level = col("level")
    lead_time_demand = col("level") * col("lead_days")
    stock = greatest(zeroifnull("delivered") - col("sold"), lit(0.0))
    inventory_position = stock + zeroifnull("on_order")
    safety_stock = coalesce("threshold_quantity", lit(0))
    reorder_point = safety_stock + lead_time_demand
    max_quantity = THRESHOLD_MULTIPLE * col("threshold_quantity").cast("long")
    order_quantity = _to_int_or_null(
        greatest(
            least(
                reorder_point + level * HORIZON_DAYS - inventory_position, max_quantity
            ),
            lit(0),
        )
    )
    metrics = {
        "stock": stock,
        "safety": safety_stock,
        "reorder_point": reorder_point,
        "quantity": coalesce(order_quantity, lit(_MAX_INT)),
        "is_too_large": order_quantity.isNull(),
        # Logistic approximation of the normal CDF, assuming lead-time demand has Poisson variance.
        "risk": 1
        / (
            1
            + exp(
                1.7 * (stock + 0.5 - lead_time_demand) / sqrt(lead_time_demand + 0.25)
            )
        ),
        # Fraction of the forecast that is signal rather than Poisson noise.
        "confidence": col("sold") / (col("sold") + sqrt("sold")),
    }
    return (
        store_products.filter(inventory_position < reorder_point)
        .withColumns(metrics)
        .filter("quantity > 0")
    )


def _build_order_lines(reorders: DataFrame, order_date: Column) -> DataFrame:
    """Build an order ``line`` struct for each reorder, alongside its supplier and store IDs."""
    level, stock, safety_stock, reorder_point = map(
        col, ("level", "stock", "safety", "reorder_point")
    )
    priority = coalesce(
        *(
            when(col("risk") >= min_risk, name)
            for name, min_risk in PRIORITY_THRESHOLDS.items()
        )
    )
    passthrough_cols = (
        "product_id",
        "product_name",
        "category_id",
        "supplier_id",
        "store_id",
        "unit_of_measure",
    )
    fields = {
        **{name: col(name) for name in passthrough_cols},
        "store_inventory": _named_struct(
            current_stock=_to_int_or_null(floor(stock)),
            safety_stock=safety_stock,
            reorder_point=_to_int_or_null(reorder_point),
        ),
        "forecasted_demand": _to_int_or_null(F.round(level * HORIZON_DAYS)),
        "forecast_confidence": F.round("confidence", 2),
        "recommended_quantity": col("quantity"),
        "unit_cost": col("supplier_price"),
        "total_cost": F.round(col("quantity") * col("supplier_price"), 2),
        "expected_delivery_date": date_add(order_date, "lead_days"),
        "priority": when(col("is_too_large"), NEEDS_REVIEW).otherwise(priority),
        "historical_metrics": _named_struct(
            avg_daily_sales=F.round("long_rate", 3),
            stockout_risk=F.round("risk", 3),
            seasonality_factor=F.round(
                coalesce(try_divide(level, "long_rate"), lit(1.0)), 2
            ),
        ),
    }
    return reorders.select(
        "supplier_id", "store_id", _named_struct(**fields).alias("line")
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*alias_columns(**fields))


def _nest_order_lines(
    lines: DataFrame, order_date: Column, lines_per_order: int
) -> DataFrame:
    group_keys = ["supplier_id", "store_id"]
    part_counts = lines.groupBy(*group_keys).agg(
        ceil(count("*") / lines_per_order).alias("parts")
    )
    part_number = (pmod(xxhash64("line.product_id"), "parts") + 1).alias("part")
    inventory = col("line.store_inventory")
    orders = (
        lookup(lines, part_counts, group_keys, "inner")
        .groupBy(*group_keys, part_number)
        .agg(
            sort_array(collect_list("line")).alias("lines"),
            F.round(avg("line.forecast_confidence"), 2).alias("confidence"),
            _named_struct(
                total_line_items=count("*"),
                total_order_value=F.round(F.sum("line.total_cost"), 2),
                high_priority_items=count_if(
                    col("line.priority").isin("High", "Critical")
                ),
                items_needing_stockout_prevention=count_if(
                    inventory["current_stock"] < inventory["safety_stock"]
                ),
            ).alias("order_summary"),
        )
    )

    def add_line_number(line: Column, index: Column) -> Column:
        return struct(
            index + 1,
            *(line[name] for name in lines.schema["line"].dataType.fieldNames()),
        )

    nested = orders.withColumns(
        {
            "order_id": concat_ws(
                "-", date_format(order_date, "yyyyMMdd"), *group_keys, "part"
            ),
            "generated_date_time": order_date.cast("timestamp_ntz"),
            "order_date": order_date,
            "model_metadata": struct(
                lit(MODEL_VERSION), lit(MODEL_TYPE), order_date - 1, "confidence"
            ),
            "line_items": transform("lines", add_line_number),
        }
    )
    return conform_to_schema(nested, schemas.ORDER)
