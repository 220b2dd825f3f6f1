"""Supplier orders proposed by a forecasting model. A record's nested line items can span stores and suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillflow.feeds.base import VALIDATION_ERROR_COLUMNS, Feed, explode_lines
from tillflow.functions.schema import conform_to_schema
from tillflow.master.dimensions import PRODUCTS
from tillflow.master.lookups import MasterData, exceeds_price_tolerance
from tillflow.operators.rules import Rule, all_not_null, rule
from tillflow.sources import schemas
from tillflow.streaming.tables import PartitionSpec, Table

# Maximum quantity per line item, as a multiple of the store's safety threshold.
THRESHOLD_MULTIPLE = 3
# Sentinel value that the model writes for a missing product or supplier ID.
PLACEHOLDER_ID = "-"

_DAY_PARTITION = PartitionSpec("order_date")
_REQUIRED_FIELDS = (
    "order_id",
    "store_id",
    "product_id",
    "supplier_id",
    "recommended_quantity",
)
_FORECAST_COLUMNS = f"""
    store_inventory {schemas.STORE_INVENTORY}, forecasted_demand int, forecast_confidence double,
    recommended_quantity int, unit_cost double, total_cost double, priority string,
    historical_metrics {schemas.HISTORICAL_METRICS}"""

LINE_COLUMNS = f"""
    order_id string, generated_date_time timestamp_ntz, order_date date, store_id string, product_id string,
    product_name string, category_id string, unit_of_measure string, supplier_id string, {_FORECAST_COLUMNS},
    expected_delivery_date date, {schemas.LOAD}"""


def _has_required_fields() -> Column:
    all_present = all_not_null(*_REQUIRED_FIELDS)
    return (
        all_present
        & (col("product_id") != PLACEHOLDER_ID)
        & (col("supplier_id") != PLACEHOLDER_ID)
    )


def _is_orderable() -> Column:
    return _has_required_fields() & (col("recommended_quantity") > 0)


def _has_valid_delivery_date() -> Column:
    return col("expected_delivery_date") >= col("order_date")


def _exceeds_quantity_limit() -> Column:
    """Return whether the quantity exceeds the limit, or null if the store has no threshold for the product."""
    return col("recommended_quantity") > THRESHOLD_MULTIPLE * col(
        "threshold_quantity"
    ).cast("long")


class OrdersFeed(Feed):
    name = "orders"
    source_name = "supplier_orders"
    record_id = "order_id"
    gold_quantity = "recommended_quantity"
    checked_fields = (
        *_REQUIRED_FIELDS,
        "order_date",
        "line_items",
        "unit_cost",
        "expected_delivery_date",
    )
    checks_costs = True
    checks_thresholds = True
    undated_category = ""

    bronze_table = Table(
        "bronze",
        f"{schemas.ORDER}, {schemas.BRONZE_LOAD}",
        _DAY_PARTITION,
        ("order_id",),
    )
    silver_table = Table(
        "silver",
        f"""order_id string, generated_date_time timestamp_ntz, store_id string, order_date date,
            expected_delivery_date date, product_id string, {schemas.PRODUCT_DETAILS}, supplier_id string,
            {_FORECAST_COLUMNS}, supplier_price double, threshold_quantity int, {schemas.LOAD}""",
        _DAY_PARTITION,
        ("store_id", "supplier_id"),
    )
    quarantine_table = Table(
        "quarantine",
        f"""order_id string, order_date date, store_id string, product_id string, supplier_id string,
            recommended_quantity int, unit_cost double, expected_delivery_date date, {VALIDATION_ERROR_COLUMNS}, {schemas.LOAD}""",
        _DAY_PARTITION,
        ("invalidation_type", "reason"),
    )
    gold_table = Table(
        "gold",
        """order_id string, order_date date, expected_delivery_date date, supplier_id string, store_id string,
           product_id string, product_name string, unit_of_measure string, recommended_quantity int,
           unit_cost double, total_cost double, priority string, load_timestamp timestamp_ntz, processing_date date""",
        _DAY_PARTITION,
        ("supplier_id", "store_id"),
    )

    expectations = {
        "valid_order_id": "order_id IS NOT NULL",
        "valid_store": "store_id IS NOT NULL",
        "valid_product": "product_id IS NOT NULL",
        "valid_supplier": "supplier_id IS NOT NULL",
        "valid_expected_delivery": "expected_delivery_date IS NOT NULL",
        "valid_generated_datetime": "generated_date_time IS NOT NULL",
        "valid_quantity": "recommended_quantity > 0",
        "valid_unit_cost": "unit_cost > 0",
        "valid_forecast_confidence": "forecast_confidence BETWEEN 0 AND 1",
    }

    def unpack(self, bronze_df: DataFrame) -> DataFrame:
        return explode_lines(bronze_df, "line_items").select("*", "line.*").drop("line")

    def look_up(self, lines_df: DataFrame, master: MasterData) -> DataFrame:
        # Thresholds are the first lookup to exceed the broadcast limit, so join them before product details widen rows.
        return master.with_product_and_price(master.with_threshold(lines_df))

    def accepted(self) -> Column:
        has_valid_price = (col("unit_cost") > 0) & ~exceeds_price_tolerance(
            "unit_cost", "supplier_price"
        )
        within_limit = col("threshold_quantity").isNull() | ~_exceeds_quantity_limit()
        return (
            _is_orderable()
            & _has_valid_delivery_date()
            & col("product_known")
            & has_valid_price
            & within_limit
        )

    def rules(self) -> list[Rule]:
        """Return the validation rules. Basic checks short-circuit; a line that passes them can violate several rules."""
        is_orderable = _is_orderable()
        is_deliverable = is_orderable & _has_valid_delivery_date()
        passes_basic_checks = is_deliverable & col("product_known")
        unit_cost = col("unit_cost")
        price_mismatch = exceeds_price_tolerance("unit_cost", "supplier_price")
        price_missing = col("supplier_price").isNull()
        return [
            rule("MISSING_ITEMS", (~col("has_list"), "LineItems array null/empty")),
            rule(
                "MISSING_COLUMNS",
                (~_has_required_fields(), "Missing required fields"),
                given=col("is_line"),
            ),
            rule(
                "INVALID_QUANTITY",
                (~is_orderable, "RecommendedQuantity <= 0"),
                given=_has_required_fields(),
            ),
            rule(
                "PAST_DELIVERY_DATE",
                (~_has_valid_delivery_date(), "ExpectedDeliveryDate in past"),
                given=is_orderable,
            ),
            rule(
                "PRODUCT_NOT_FOUND",
                (~col("product_known"), "ProductID not in master"),
                given=is_deliverable,
            ),
            rule(
                "SUPPLIER_NOT_FOUND",
                (price_missing, "SupplierID/ProductID combination not found"),
                given=passes_basic_checks,
            ),
            rule(
                "PRICE_MISMATCH",
                (price_mismatch, "UnitCost deviates >0.01 from supplier price"),
                given=passes_basic_checks,
            ),
            rule(
                "NEGATIVE_UNIT_PRICE",
                (unit_cost < 0, "UnitCost negative"),
                given=passes_basic_checks,
            ),
            rule(
                "EXCEEDS_THRESHOLD",
                (
                    _exceeds_quantity_limit(),
                    f"RecommendedQuantity exceeds {THRESHOLD_MULTIPLE}x safety threshold",
                ),
                given=passes_basic_checks & ~price_mismatch & (unit_cost >= 0),
            ),
        ]

    def enrich(self, checked_df: DataFrame) -> DataFrame:
        product_columns = {name: col("product")[name] for name in PRODUCTS.values}
        product_columns["product_name"] = coalesce(
            product_columns["product_name"], "product_name"
        )
        return checked_df.withColumns(
            {
                **product_columns,
                **{name: F.round(name, 2) for name in ("unit_cost", "total_cost")},
            }
        )

    def own_date(self) -> Column:
        return col("order_date").cast("string")

    def loss_cause(self) -> Column:
        return (
            when(~col("is_line"), "EMPTY_LIST")
            .when(_has_valid_delivery_date().isNull(), "BAD_DATE")
            .otherwise("BAD_COST")
        )

    def gold(self, silver_df: DataFrame) -> DataFrame:
        """Project silver line items to the supplier-facing gold schema, without aggregation."""
        return conform_to_schema(silver_df, self.gold_table.columns)


ORDERS = OrdersFeed()
