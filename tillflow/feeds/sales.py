"""Point-of-sale transaction feed. Each record stores its basket as a JSON string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, octet_length, sha2, unhex, when

from tillflow.feeds.base import VALIDATION_ERROR_COLUMNS, AggregatedFeed, explode_lines
from tillflow.functions.dates import strict_timestamp
from tillflow.functions.schema import conform_to_schema
from tillflow.master.lookups import MasterData
from tillflow.operators.joins import broadcast_if_small, lookup, union_all
from tillflow.operators.rules import Rule, all_not_null, rule
from tillflow.session import Materializer, materialize
from tillflow.sources import schemas
from tillflow.streaming.tables import PartitionSpec, Table

_DAY_PARTITION = PartitionSpec("transaction_date")
_SALE_COLUMNS = "transaction_id string, transaction_date_time string, transaction_date date, store_id string"
_AMOUNT_COLUMNS = "quantity int, unit_price int, total_amount bigint"
_LINE_FIELDS = ("product_id", "quantity", "unit_price")
# Required transaction fields, mapped to the rejection reason used when they are null.
_REQUIRED_FIELD_REASONS = {
    "transaction_id": "TransactionID null",
    "transaction_date_time": "DateTime null",
    "store_id": "StoreID is null",
    "payment_method": "PaymentMethod is null",
}
# Maximum size of basket JSON to copy onto each exploded line. The total copied grows quadratically with basket size.
_SHORT_BASKET_BYTES = 512

PRICE_POINT_COLUMNS = (
    "transaction_date date, store_id string, product_id string, unit_price int"
)
LINE_COLUMNS = f"{_SALE_COLUMNS}, product_id string, {_AMOUNT_COLUMNS}, payment_method string, {schemas.LOAD}"


def is_well_formed() -> Column:
    """Check that a line has non-null keys and a positive quantity and price, without consulting master data."""
    has_required_fields = all_not_null(
        "transaction_id", "transaction_date", "store_id", "product_id"
    )
    return has_required_fields & (col("quantity") > 0) & (col("unit_price") > 0)


def with_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "total_amount", col("quantity").cast("long") * col("unit_price")
    )


def sale_timestamp() -> Column:
    """Return the sale timestamp in London local time, for lines with a non-null ``transaction_date``."""
    return col("transaction_date_time").try_cast("timestamp_ntz")


def _is_long_basket() -> Column:
    return octet_length("product_details_json") > _SHORT_BASKET_BYTES


def _basket_digest() -> Column:
    return unhex(sha2("product_details_json", 256))


class SalesFeed(AggregatedFeed):
    name = "sales"
    source_name = "daily_sales"
    record_id = "transaction_id"
    gold_quantity = "total_quantity"
    checked_fields = (*_REQUIRED_FIELD_REASONS, "product_details_json")

    bronze_table = Table(
        "bronze",
        f"{schemas.SALE}, transaction_date date, {schemas.BRONZE_LOAD}",
        _DAY_PARTITION,
        ("store_id",),
        # Use small row groups because exploded baskets are many times their stored size.
        row_group_bytes=8 * 2**20,
    )
    silver_table = Table(
        "silver",
        f"{_SALE_COLUMNS}, product_id string, {schemas.PRODUCT_DETAILS}, {_AMOUNT_COLUMNS}, payment_method string, {schemas.LOAD}",
        _DAY_PARTITION,
        ("store_id", "product_id"),
    )
    quarantine_table = Table(
        "quarantine",
        f"""{_SALE_COLUMNS}, payment_method string, product_details_json string, product_id string, quantity int,
            unit_price int, {VALIDATION_ERROR_COLUMNS}, {schemas.LOAD}""",
        _DAY_PARTITION,
        ("invalidation_type", "reason"),
    )
    gold_table = Table(
        "gold",
        """transaction_date date, store_id string, product_id string, product_name string, category_id string,
           unit_price int, total_quantity bigint, total_amount bigint, load_timestamp timestamp_ntz,
           processing_date date""",
        _DAY_PARTITION,
        ("store_id", "product_id"),
    )
    gold_keys = (
        "transaction_date",
        "store_id",
        "product_id",
        "product_name",
        "category_id",
        "unit_price",
    )
    gold_totals = {"total_quantity": "quantity", "total_amount": "total_amount"}

    expectations = {
        "valid_product": "product_id IS NOT NULL",
        "valid_quantity": "quantity > 0",
        "valid_price": "unit_price > 0",
    }

    def bronze(self, records: DataFrame) -> DataFrame:
        transaction_date = strict_timestamp("transaction_date_time").cast("date")
        return super().bronze(records).withColumn("transaction_date", transaction_date)

    def unpack(self, bronze: DataFrame) -> DataFrame:
        """Explode baskets into line items, replacing the JSON of long baskets with a digest."""
        baskets = bronze.withColumns(
            {
                "basket": from_json("product_details_json", schemas.BASKET),
                "basket_digest": when(_is_long_basket(), _basket_digest()),
                "product_details_json": when(
                    ~_is_long_basket(), col("product_details_json")
                ),
            }
        )
        fields = {name: col("line")[schemas.sender_name(name)] for name in _LINE_FIELDS}
        return with_amount(
            explode_lines(baskets, "basket").withColumns(fields).drop("line")
        )

    def look_up(self, lines: DataFrame, master: MasterData) -> DataFrame:
        return master.with_product(lines)

    def accepted(self) -> Column:
        return is_well_formed() & col("product_known")

    def rules(self) -> list[Rule]:
        return [*self._transaction_rules(), *self._line_rules()]

    def _transaction_rules(self) -> list[Rule]:
        """Return the transaction-level rules. Each violation is reported once, on the transaction's first row."""
        null_checks = [
            (col(column).isNull(), reason)
            for column, reason in _REQUIRED_FIELD_REASONS.items()
        ]
        return [
            rule("JSON_PARSE_ERROR", (~col("has_list"), "JSON parse failed")),
            rule("MISSING_COLUMNS", *null_checks, given=col("is_first")),
        ]

    def _line_rules(self) -> list[Rule]:
        product, quantity, price = map(col, _LINE_FIELDS)
        return [
            rule(
                "PRODUCT_NOT_FOUND",
                (~col("product_known"), "Product not found"),
                given=col("is_line"),
            ),
            rule(
                "QUALITY_VIOLATION",
                (product.isNull() | (product == ""), "ProductID null"),
                (quantity.isNull(), "Quantity null"),
                (quantity <= 0, "Quantity <=0"),
                (price.isNull(), "UnitPrice null"),
                (price <= 0, "UnitPrice <=0"),
                given=col("is_line"),
            ),
        ]

    def enrich(self, checked: DataFrame) -> DataFrame:
        return checked.select("*", "product.*")

    def own_date(self) -> Column:
        return col("transaction_date").cast("string")

    def loss_cause(self) -> Column:
        """Return why a row was dropped, or null if its whole transaction is quarantined for a missing field."""
        return when(
            all_not_null(*_REQUIRED_FIELD_REASONS),
            when(col("is_line"), "BAD_DATE").otherwise("EMPTY_LIST"),
        )

    def quarantine(
        self,
        checked: DataFrame,
        bronze: DataFrame,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Build quarantine rows with full basket JSON. Only rejected long baskets are joined back from ``bronze``."""
        is_line_error = col("invalidation_type").isin(
            [line_rule.invalidation_type for line_rule in self._line_rules()]
        )
        line_fields = {name: when(is_line_error, col(name)) for name in _LINE_FIELDS}
        violations = materializer(
            self.findings(checked).withColumns(line_fields).drop("product")
        )
        with_json = violations.filter("basket_digest IS NULL")
        with_digest = violations.filter("basket_digest IS NOT NULL")
        rejected_digests = with_digest.select("basket_digest").distinct()
        basket_lookup = bronze.filter(_is_long_basket()).select(
            _basket_digest(), "product_details_json"
        )
        basket_lookup = basket_lookup.toDF("basket_digest", "long_text")
        long_baskets = lookup(
            basket_lookup,
            broadcast_if_small(rejected_digests),
            ["basket_digest"],
            "left_semi",
        ).distinct()
        basket_json = col("long_text")
        restored = lookup(with_digest, long_baskets, ["basket_digest"]).withColumn(
            "product_details_json", basket_json
        )
        return conform_to_schema(
            union_all(with_json, restored), self.quarantine_table.columns
        )


SALES = SalesFeed()
