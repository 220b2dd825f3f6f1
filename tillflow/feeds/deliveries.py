"""Deliveries feed: goods receipts with one record per product line.

Shipment dates are kept as strings in the source format. Partition paths cannot distinguish null from
'', so the tables are partitioned by the parsed date, with a single partition for unparseable values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tillflow.feeds.base import VALIDATION_ERROR_COLUMNS, AggregatedFeed
from tillflow.functions.dates import strict_date
from tillflow.master.dimensions import PRODUCTS
from tillflow.master.lookups import MasterData, exceeds_price_tolerance
from tillflow.operators.rules import Rule, all_not_null, rule
from tillflow.sources import schemas
from tillflow.streaming.tables import PartitionSpec, Table

_RECEIPT_COLUMNS = "receipt_id string, shipment_date string, store_id string, supplier_id string, product_id string"
_AMOUNT_COLUMNS = (
    "quantity_shipped double, unit_cost double, total_cost double, expiry_date string"
)
_REQUIRED_FIELDS = (
    "receipt_id",
    "shipment_date",
    "store_id",
    "product_id",
    "quantity_shipped",
    "unit_cost",
)

REJECTION_COLUMNS = f"{_RECEIPT_COLUMNS}, product_name string, {_AMOUNT_COLUMNS}, remarks string, {VALIDATION_ERROR_COLUMNS}, {schemas.LOAD}"


def shipment_day() -> Column:
    """Parse the shipment date strictly as ``yyyy-MM-dd``, returning null if it is invalid."""
    return strict_date("shipment_date")


def is_well_formed() -> Column:
    """Return whether a row passes the required-field and range checks, independent of master data."""
    return (
        all_not_null(*_REQUIRED_FIELDS)
        & (col("quantity_shipped") > 0)
        & (col("unit_cost") >= 0)
    )


def has_price_mismatch() -> Column:
    """Return whether a checked row is well formed but its unit cost is outside the supplier price tolerance."""
    return is_well_formed() & exceeds_price_tolerance("unit_cost", "supplier_price")


_DAY_PARTITION = PartitionSpec("shipment_day", derive=shipment_day)


class DeliveriesFeed(AggregatedFeed):
    name = "deliveries"
    source_name = "inbound_deliveries"
    record_id = "receipt_id"
    gold_quantity = "delivered_quantity"
    checked_fields = (*_REQUIRED_FIELDS, "supplier_id")
    checks_costs = True

    bronze_table = Table(
        "bronze",
        f"{schemas.DELIVERY}, {schemas.BRONZE_LOAD}",
        _DAY_PARTITION,
        ("store_id",),
    )
    silver_table = Table(
        "silver",
        f"{_RECEIPT_COLUMNS}, {schemas.PRODUCT_DETAILS}, {_AMOUNT_COLUMNS}, {schemas.LOAD}",
        _DAY_PARTITION,
        ("store_id", "product_id"),
    )
    # Also store the master data lookup results, to resolve disputes and let a replay count each row once.
    quarantine_table = Table(
        "quarantine",
        f"{REJECTION_COLUMNS}, product_known boolean, supplier_price double",
        _DAY_PARTITION,
        ("invalidation_type", "reason"),
    )
    gold_table = Table(
        "gold",
        """shipment_date string, store_id string, product_id string, product_name string, category_id string,
           unit_cost double, delivered_quantity double, total_delivery_cost double, load_timestamp timestamp_ntz,
           processing_date date""",
        _DAY_PARTITION,
        ("store_id", "product_id"),
    )
    gold_keys = (
        "shipment_date",
        "store_id",
        "product_id",
        "product_name",
        "category_id",
        "unit_cost",
    )
    gold_totals = {
        "delivered_quantity": "quantity_shipped",
        "total_delivery_cost": "total_cost",
    }

    expectations = {
        "valid_receipt_id": "receipt_id IS NOT NULL",
        "valid_product": "product_id IS NOT NULL",
        "valid_quantity": "quantity_shipped > 0",
        "valid_cost": "unit_cost >= 0",
        "valid_store": "store_id IS NOT NULL",
    }

    def unpack(self, bronze_df: DataFrame) -> DataFrame:
        return bronze_df.withColumns({"is_line": lit(True), "is_first": lit(True)})

    def look_up(self, lines_df: DataFrame, master: MasterData) -> DataFrame:
        return master.with_product_and_price(lines_df)

    def accepted(self) -> Column:
        return (
            is_well_formed()
            & col("product_known")
            & ~exceeds_price_tolerance("unit_cost", "supplier_price")
        )

    def rules(self) -> list[Rule]:
        null_checks = [
            (col(column).isNull(), f"{schemas.sender_name(column)} null")
            for column in _REQUIRED_FIELDS
        ]
        expected, actual = (
            col(column).cast("string") for column in ("supplier_price", "unit_cost")
        )
        mismatch_reason = concat(
            lit("Supplier price mismatch: Expected "), expected, lit(", Got "), actual
        )
        return [
            rule("MISSING_COLUMNS", *null_checks),
            rule(
                "QUALITY_VIOLATION",
                (col("quantity_shipped") <= 0, "QuantityShipped <=0"),
                (col("unit_cost") < 0, "UnitCost <0"),
                given=all_not_null("product_id"),
            ),
            rule(
                "PRODUCT_NOT_FOUND",
                (~col("product_known"), "Product not found"),
                given=is_well_formed(),
            ),
            rule("SUPPLIER_PRICE_MISMATCH", (has_price_mismatch(), mismatch_reason)),
        ]

    def enrich(self, checked_df: DataFrame) -> DataFrame:
        return checked_df.withColumns(
            {name: col("product")[name] for name in PRODUCTS.values}
        )

    def own_date(self) -> Column:
        return col("shipment_date")

    def loss_cause(self) -> Column:
        return lit("NO_SUPPLIER_PRICE")


DELIVERIES = DeliveriesFeed()
