"""Test that feed rules route records to silver, quarantine them with the expected reasons, or drop them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    make_basket_json,
    make_cost,
    day,
    make_delivery,
    make_dataframe,
    make_order,
    make_order_line,
    product,
    make_sale,
)
from tests.compare import assert_same_rows, collect_rows
from tillflow.feeds import DELIVERIES, ORDERS, SALES, Feed, monitors
from tillflow.master.dimensions import COSTS, PRODUCTS
from tillflow.master.lookups import MasterData


@pytest.fixture(scope="module")
def master(spark) -> MasterData:
    """Build master data where P1 has product and cost rows, P2 has no cost, P3 has only a cost, and P4 has no name."""
    products = [
        product(),
        product(product_id="P2"),
        product(product_id="P4", product_name=None),
    ]
    costs = [
        make_cost(),
        make_cost(product_id="P3"),
        make_cost(product_id="P4", supplier_price=1.0),
    ]
    return MasterData(
        PRODUCTS.current(make_dataframe(spark, "product_updates", products)),
        COSTS.current(make_dataframe(spark, "supplier_cost_updates", costs)),
        make_dataframe(
            spark,
            "safety_thresholds",
            [("P1", "S1", 4), ("P1", "S1", 5), ("P1", "S1", None), ("P1", "S2", None)],
        ),
    )


def assert_record_outcomes(
    spark, master: MasterData, feed: Feed, cases: list[tuple[dict, list[str]]]
) -> None:
    """Assert each record's outcomes: 'silver' per accepted line, plus any quarantine reasons and drop causes."""
    records = [
        {**record, "source_file": str(index)} for index, (record, _) in enumerate(cases)
    ]
    bronze_df = feed.bronze(make_dataframe(spark, feed.source_name, records))
    checked_df = feed.check(bronze_df, master)
    outcomes = collect_rows(
        feed.silver(checked_df)
        .select("source_file", lit("silver"))
        .union(feed.quarantine(checked_df, bronze_df).select("source_file", "reason"))
        .union(feed.unaccounted(checked_df).select("source_file", "cause"))
    )
    for index, (record, expected) in enumerate(cases):
        assert sorted(
            outcome for file, outcome in outcomes if file == str(index)
        ) == sorted(expected), record


def test_sales_validation_rules(spark, master):
    def sale_with_basket(basket_json: str | None) -> dict:
        return make_sale(product_details_json=basket_json)

    cases = [
        (
            sale_with_basket(
                make_basket_json(("P1", 1, 5), ("P1", 1, 5), ("P9", 1, 5))
            ),
            ["silver", "silver", "Product not found"],
        ),
        (sale_with_basket('{"ProductID":"P1","Quantity":1,"UnitPrice":2}'), ["silver"]),
        *(
            (sale_with_basket(text), ["JSON parse failed"])
            for text in (None, "", "7", "[1]", '[{"ProductID":"P1"}')
        ),
        (sale_with_basket("[]"), ["EMPTY_LIST"]),
        (
            sale_with_basket("[null]"),
            ["Product not found", "ProductID null; Quantity null; UnitPrice null"],
        ),
        (
            sale_with_basket(make_basket_json(("P1", 0, 2.5))),
            ["Quantity <=0; UnitPrice null"],
        ),
        (
            sale_with_basket(make_basket_json(("P1", "2", -1))),
            ["Quantity null; UnitPrice <=0"],
        ),
        (sale_with_basket(make_basket_json(("p1", 1, 5))), ["Product not found"]),
        (make_sale(payment_method=None), ["silver", "PaymentMethod is null"]),
        (
            make_sale(transaction_id=None, store_id=None),
            ["TransactionID null; StoreID is null"],
        ),
        (make_sale(transaction_date_time=None), ["DateTime null"]),
        (make_sale(transaction_date_time="01/10/2024"), ["BAD_DATE"]),
    ]
    assert_record_outcomes(spark, master, SALES, cases)


def test_delivery_validation_rules(spark, master):
    mismatch_prefix = "Supplier price mismatch: Expected 3.0, Got "
    cases = [
        (make_delivery(unit_cost=3.005), ["silver"]),
        (make_delivery(shipment_date="-"), ["silver"]),
        (make_delivery(quantity_shipped=math.nan), ["silver"]),
        (make_delivery(unit_cost=3.255), [mismatch_prefix + "3.255"]),
        (make_delivery(unit_cost=math.nan), [mismatch_prefix + "NaN"]),
        (
            make_delivery(product_id="P3", unit_cost=12.0),
            ["Product not found", mismatch_prefix + "12.0"],
        ),
        (
            make_delivery(receipt_id=None, unit_cost=-1.0),
            ["ReceiptID null", "UnitCost <0"],
        ),
        (
            make_delivery(product_id=None, quantity_shipped=0.0, unit_cost=None),
            ["ProductID null; UnitCost null"],
        ),
        (
            make_delivery(quantity_shipped=0.0, unit_cost=-1.0),
            ["QuantityShipped <=0; UnitCost <0"],
        ),
        (make_delivery(product_id="P2"), ["NO_SUPPLIER_PRICE"]),
        (make_delivery(supplier_id=None), ["NO_SUPPLIER_PRICE"]),
    ]
    assert_record_outcomes(spark, master, DELIVERIES, cases)


def test_order_validation_rules(spark, master):
    def order_with_line(**fields) -> dict:
        return make_order(make_order_line(**fields))

    cost_mismatch = "UnitCost deviates >0.01 from supplier price"
    not_supplied = "SupplierID/ProductID combination not found"
    cases = [
        (order_with_line(recommended_quantity=15), ["silver"]),
        (order_with_line(recommended_quantity=1000, store_id="S2"), ["silver"]),
        (
            order_with_line(recommended_quantity=16),
            ["RecommendedQuantity exceeds 3x safety threshold"],
        ),
        (order_with_line(recommended_quantity=16, unit_cost=4.0), [cost_mismatch]),
        (order_with_line(unit_cost=-3.0), [cost_mismatch, "UnitCost negative"]),
        (
            order_with_line(supplier_id="V2", unit_cost=-3.0),
            [not_supplied, "UnitCost negative"],
        ),
        (order_with_line(product_id="P3"), ["ProductID not in master"]),
        (
            order_with_line(product_id="P3", expected_delivery_date=day("2024-09-30")),
            ["ExpectedDeliveryDate in past"],
        ),
        (
            order_with_line(product_id="P3", recommended_quantity=0),
            ["RecommendedQuantity <= 0"],
        ),
        (
            order_with_line(supplier_id="-", recommended_quantity=0),
            ["Missing required fields"],
        ),
        (make_order(None, make_order_line()), ["Missing required fields", "silver"]),
        (make_order(line_items=None), ["LineItems array null/empty"]),
        (make_order(), ["EMPTY_LIST"]),
        (order_with_line(expected_delivery_date=None), ["BAD_DATE"]),
        (order_with_line(unit_cost=None), ["BAD_COST"]),
    ]
    assert_record_outcomes(spark, master, ORDERS, cases)


def test_line_amounts_do_not_overflow(spark):
    max_int = 2**31 - 1
    sales_df = make_dataframe(
        spark,
        "daily_sales",
        [make_sale(product_details_json=make_basket_json(("P1", max_int, max_int)))],
    )
    assert SALES.lines(SALES.bronze(sales_df)).first().total_amount == max_int**2


def test_quarantined_lines_include_full_basket_json(spark, master):
    baskets = [
        make_basket_json(("P9", 1, 5), *[("P1", 1, 5)] * size)
        for size in (0, 500, 500, 501)
    ]
    bronze_df = SALES.bronze(
        make_dataframe(
            spark,
            "daily_sales",
            [make_sale(product_details_json=basket) for basket in baskets],
        )
    )
    quarantine_df = SALES.quarantine(SALES.check(bronze_df, master), bronze_df)
    assert_same_rows(
        quarantine_df.select("product_details_json"), [(basket,) for basket in baskets]
    )


def test_order_costs_round_half_up_and_null_product_name_falls_back_to_order(
    spark, master
):
    orders_df = make_dataframe(
        spark,
        "supplier_orders",
        [
            make_order(
                make_order_line(product_id="P4", unit_cost=1.005, total_cost=-2.675)
            )
        ],
    )
    line = ORDERS.silver(ORDERS.check(ORDERS.bronze(orders_df), master)).first()
    assert (line.unit_cost, line.total_cost, line.product_name) == (
        1.01,
        -2.68,
        "Tea as ordered",
    )


def test_success_rate_rounds_half_up(spark, master):
    deliveries_df = make_dataframe(
        spark,
        "inbound_deliveries",
        [make_delivery()] * 23 + [make_delivery(store_id=None)] * 137,
    )
    health_df = monitors.compute_health_from_checked(
        DELIVERIES, DELIVERIES.check(DELIVERIES.bronze(deliveries_df), master)
    )
    assert health_df.first().success_rate == 14.38
