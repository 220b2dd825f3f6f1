"""A full set of small synthetic input tables in which any field may be null, duplicated or malformed.

IDs and dates have low cardinality, so keys collide often. The dates span the end of British Summer Time.
"""

from __future__ import annotations

import datetime as dt
import random

from tests import builders
from tests.builders import parse_timestamp, make_basket_json, day
from tillflow.sources.csv_files import DELIVERIES_CSV, SALES_CSV

DAYS = [
    day("2024-10-14") + dt.timedelta(days=offset)
    for offset in (0, 1, 2, 7, 8, 12, 13, 14, 18, 20)
]
# The last two sort differently by code point than by UTF-16 code unit.
PRODUCTS = ["P1", "P2", "P3", "P4", "P5", "P6", "\uff21", "\U0001f600"]
EDGE_CASE_PRODUCTS = [None, "", "-", "p1", " P2 ", "P9", "7"]
MAX_INT32 = 2**31 - 1

EDGE_CASE_BASKETS = [
    None,
    "",
    "null",
    "[]",
    "[null]",
    "[{}]",
    "[1]",
    '"text"',
    "not json",
    '[{"ProductID":"P1","Quantity":1,"UnitPrice":2},[]]',
    '[{"ProductID":"P1","Quantity":1,"UnitPrice":2},{"ProductID":"P',
    '[{"ProductID":"P1","Quantity":"x","UnitPrice":2}',
    '{"ProductID":"P2","Quantity":3,"UnitPrice":4}',
    '{"ProductID":"P2","Quantity":2.5,"UnitPrice":4}',
    '[{"productid":"P1","Quantity":1,"UnitPrice":2,"Extra":{"a":[1]}},null]',
    '[{"UnitPrice":2,"Quantity":1,"ProductID":7}]',
    make_basket_json(*[(product_id, 1, 5) for product_id in (*PRODUCTS, "P9")] * 5),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "-",
    "2024-02-30 10:00:00",
    "2024-10-14 24:00:00",
    "2024-10-14T10:00:00",
    " 2024-10-14 10:00:00",
]
EDGE_CASE_DATES = [None, "", "-", "14/10/2024", "2024-13-01", "2024-10-14 ", "UNKNOWN"]
EDGE_CASE_FLAGS = [
    None,
    "",
    " true",
    "false ",
    "yes",
    "0",
    "TRUE",
    "False",
    "true",
    "false",
]
REMARKS = [
    "a@b.co",
    "ask A.b+c@x-y.example.org\tor x@y",
    "(a@b.co), é@b.co\r\n@ a@@b.co a@b.c",
    "none",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, share: float = 0.1):
        """Return a random edge case (null if none are given) with probability ``share``, otherwise ``default``."""
        return self.choice(edge_cases or [None]) if self.random() < share else default

    def product(self) -> str | None:
        return self.mostly(self.choice(PRODUCTS), *EDGE_CASE_PRODUCTS)

    def store(self) -> str | None:
        return self.mostly(self.choice(["S1", "S1", "S2"]), None, "", "s1", "S/3=")

    def supplier(self, product_id: str | None) -> str | None:
        return self.mostly(
            ["V1", "v1", "V/2"][len(product_id or "") % 2 + (product_id == "P1") * 2],
            None,
            "",
            "-",
            "V1",
        )

    def unit_cost(self) -> float | None:
        return self.mostly(
            3.0, None, 0.0, -3.0, 3.005, 3.01, 2.99, 3.011, 4.5, share=0.3
        )

    def moment(self, event_date: dt.date) -> dt.datetime:
        return parse_timestamp(
            f"{event_date} {self.choice(['00:00:00', '00:30:00', '01:30:00', '10:00:00', '23:30:00'])}"
        )

    def arrival(self, feed: str, event_date: dt.date) -> dict:
        arrived_at = self.moment(self.mostly(event_date, *DAYS, share=0.2))
        folder = self.mostly(arrived_at.date(), "manual")
        return {
            "source_file": f"/landing/{feed}/{folder}/{arrived_at:%H%M}.csv",
            "arrived_at": arrived_at,
        }

    def staging(self, run_id: int) -> dict:
        ingested_at = self.moment(
            self.choice([day("2024-01-01"), *DAYS])
        ) + dt.timedelta(seconds=run_id)
        return {"ingested_at": ingested_at, "load_date": ingested_at.date()}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        resent_rows = [
            {**row, "source_file": "/resent.csv"}
            for row in self.sample(rows, len(rows) // 20)
        ]
        rows = [*rows, *self.sample(rows, len(rows) // 10), *resent_rows]
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    # Give most products a final update with default attributes and cost, so many feed rows pass validation.
    final_updates = [
        (product_id, rng.staging(1000 + run_id))
        for run_id, product_id in enumerate(PRODUCTS)
        if product_id != "P6"
    ]
    final_update_date = DAYS[-1] + dt.timedelta(days=1)
    return {
        "daily_sales": rng.with_repeats([_random_sale(rng) for _ in range(400)]),
        "inbound_deliveries": rng.with_repeats(
            [_random_delivery(rng) for _ in range(300)]
        ),
        "supplier_orders": rng.with_repeats([_random_order(rng) for _ in range(120)]),
        "product_updates": [_random_product(rng, run_id) for run_id in range(90)]
        + [
            builders.product(
                product_id=product_id, start_date=final_update_date, **metadata
            )
            for product_id, metadata in final_updates
        ],
        "product_price_updates": [_random_price(rng, run_id) for run_id in range(200)],
        "supplier_cost_updates": [_random_cost(rng, run_id) for run_id in range(90)]
        + [
            builders.make_cost(
                product_id=product_id,
                supplier_id=rng.supplier(product_id),
                updated_on=rng.moment(final_update_date),
                **metadata,
            )
            for product_id, metadata in final_updates
        ],
        "safety_thresholds": [_random_threshold(rng) for _ in range(25)],
        "process_watermarks": [
            {"process_type": process, "last_updated_on": watermark}
            for process in ("Daily Sales", "Inbound Deliveries", None)
            for watermark in (
                None,
                parse_timestamp("2024-10-01"),
                parse_timestamp("2024-10-22 11:00"),
            )
        ],
        "feed_files": _make_feed_files(),
        "master_workbooks": [
            builders.make_landing_file(f"/master/product/product_excel/{name}", content)
            for name, content in {
                "a.xlsx": b"",
                "b.xlsx": b"",
                "c.xlsx": b"PK",
                "checkpoints/0": b"",
            }.items()
        ],
    }


def _random_sale(rng: _RandomDataGenerator) -> dict:
    def fuzz_number(default: int):
        return rng.mostly(
            default, None, 0, -1, 2.5, 2.0, "2", True, [1], 100_000, MAX_INT32 + 1
        )

    transaction_date = rng.choice(DAYS)
    line_items = [
        (rng.product(), fuzz_number(rng.randint(1, 3)), fuzz_number(rng.randint(4, 6)))
        for _ in range(4)
    ]
    return builders.make_sale(
        transaction_id=rng.mostly(f"T{rng.randrange(300)}", None, ""),
        transaction_date_time=rng.mostly(
            str(rng.moment(transaction_date)), *EDGE_CASE_TIMESTAMPS
        ),
        store_id=rng.store(),
        product_details_json=rng.mostly(
            make_basket_json(*line_items[: rng.randint(1, 4)]),
            *EDGE_CASE_BASKETS,
            share=0.25,
        ),
        payment_method=rng.mostly("Card", None, ""),
        **rng.arrival("daily_sales", transaction_date),
    )


def _random_delivery(rng: _RandomDataGenerator) -> dict:
    shipment_date = rng.choice(DAYS)
    product_id = rng.product()
    return builders.make_delivery(
        receipt_id=rng.mostly(f"R{rng.randrange(100)}", None, ""),
        shipment_date=rng.mostly(str(shipment_date), *EDGE_CASE_DATES, share=0.2),
        store_id=rng.store(),
        supplier_id=rng.supplier(product_id),
        product_id=product_id,
        product_name=rng.choice(
            [None, "", " TEA ", "Te", "Téa\U0001f600", "Coffee beans"]
        ),
        quantity_shipped=rng.mostly(
            rng.choice([1.0, 2.5, 0.125, 12.0]), None, 0.0, -1.0
        ),
        unit_cost=rng.unit_cost(),
        total_cost=rng.mostly(30.5, share=0.4),
        expiry_date=rng.mostly(str(rng.choice(DAYS)), *EDGE_CASE_DATES),
        remarks=rng.mostly(None, *REMARKS),
        **rng.arrival("inbound_deliveries", shipment_date),
    )


def _random_order(rng: _RandomDataGenerator) -> dict:
    def make_line_item() -> dict:
        product_id = rng.product()
        return builders.make_order_line(
            product_id=product_id,
            supplier_id=rng.supplier(product_id),
            store_id=rng.store(),
            store_inventory=rng.mostly({"current_stock": 1}),
            forecasted_demand=rng.mostly(7, None, -1, MAX_INT32),
            forecast_confidence=rng.mostly(0.9, None, -0.1, 0.0, 1.0, 1.1),
            recommended_quantity=rng.mostly(rng.randint(8, 13), None, 0, -1, MAX_INT32),
            unit_cost=rng.unit_cost(),
            total_cost=rng.mostly(rng.choice([30.0, 1.005, -2.675]), share=0.2),
            expected_delivery_date=rng.mostly(
                order_date + dt.timedelta(days=rng.choice([0, 1])), None, DAYS[0]
            ),
            priority=rng.choice([None, "Low", "CRITICAL", "critical", "critical "]),
        )

    order_date = rng.choice(DAYS)
    line_items = [rng.mostly(make_line_item()) for _ in range(rng.randint(1, 5))]
    summary = {
        "total_line_items": rng.mostly(len(line_items), None, 0),
        "total_order_value": rng.mostly(30.01),
    }
    return builders.make_order(
        order_id=rng.mostly(f"O{rng.randrange(40)}"),
        generated_date_time=rng.mostly(rng.moment(order_date)),
        order_date=rng.mostly(order_date),
        model_metadata=rng.mostly({"model_version": rng.choice([None, "1", "2"])}),
        line_items=rng.mostly(line_items, None, []),
        order_summary=rng.mostly(summary),
        **rng.arrival("supplier_orders", order_date),
    )


def _random_product(rng: _RandomDataGenerator, run_id: int) -> dict:
    return builders.product(
        product_id=rng.product(),
        product_name=rng.mostly("Tea", None, "Green tea", share=0.4),
        category_id=rng.mostly("C1", None, ""),
        department_id=rng.mostly("D1", None, "D2"),
        start_date=rng.mostly(rng.choice(DAYS)),
        delete_flag=rng.choice(EDGE_CASE_FLAGS),
        **rng.staging(run_id),
    )


def _random_price(rng: _RandomDataGenerator, run_id: int) -> dict:
    return builders.make_price(
        product_id=rng.product(),
        store_id=rng.store(),
        selling_price=rng.mostly(5.0, None, 0.0, 5.5, share=0.4),
        is_active=rng.mostly("true", *EDGE_CASE_FLAGS, share=0.5),
        updated_on=rng.mostly(rng.moment(rng.choice(DAYS[::3]))),
        **rng.staging(run_id),
    )


def _random_cost(rng: _RandomDataGenerator, run_id: int) -> dict:
    product_id = rng.product()
    return builders.make_cost(
        product_id=product_id,
        supplier_id=rng.supplier(product_id),
        supplier_price=rng.mostly(3.0, None, 0.0, 4.5, share=0.5),
        is_active=rng.choice(EDGE_CASE_FLAGS),
        updated_on=rng.mostly(rng.moment(rng.choice(DAYS[::3]))),
        **rng.staging(run_id),
    )


def _random_threshold(rng: _RandomDataGenerator) -> dict:
    quantity = rng.mostly(4, None, 0, MAX_INT32, share=0.4)
    return {
        "product_id": rng.product(),
        "store_id": rng.store(),
        "threshold_quantity": quantity,
    }


def _make_feed_files() -> list[dict]:
    sale = f"T1;2024-10-14 10:00:00;S1;{make_basket_json(('P1', 2, 5))};Card"
    sales = [
        sale,
        sale,
        "",
        ";;;;",
        'T2;"a;""b""";"";\\; Cash ;surplus',
        "#T3",
        SALES_CSV.header,
        'T\\"4;x"y"',
    ]
    receipt = "R1,2024-10-14,S1,V/2,P1,Tea,10,EA,3.0,30,-,"
    receipts = [
        receipt,
        'R2,,,,,"Tea, ""fine""",12 kg,,"1,250.00",-1.5e2,,"a,b",more',
        "R3,-,,,,,.5,,+2.,1d",
        "R4",
    ]
    contents = {
        "daily_sales/2024-10-14/plain.csv": "\n".join([SALES_CSV.header, *sales, ""]),
        "daily_sales/2024-10-15/copy.csv": "\n".join([SALES_CSV.header, *sales, ""]),
        "daily_sales/manual/windows.csv": "\ufeff"
        + "\r\n".join([SALES_CSV.header, *sales]),
        "daily_sales/2024-10-14/header_only.csv": SALES_CSV.header,
        "daily_sales/2024-10-14/lower_case.csv": f"{SALES_CSV.header.lower()}\n{sale}\n",
        "daily_sales/2024-10-14/extra_column.csv": f"{SALES_CSV.header};\n{sale}\n",
        "daily_sales/2024-10-14/no_header.csv": f"{sale}\n{SALES_CSV.header}\n",
        "daily_sales/2024-10-14/blank_first_line.csv": f"\r\n{SALES_CSV.header}\n{sale}\n",
        "daily_sales/2024-10-14/empty.csv": "",
        "inbound_deliveries/2024-10-14/plain.csv": "\n".join(
            [DELIVERIES_CSV.header, *receipts]
        ),
        "inbound_deliveries/2024-10-14/semicolons.csv": DELIVERIES_CSV.header.replace(
            ",", ";"
        ),
        "returns/2024-10-14": "",
    }
    return [
        builders.make_landing_file(f"/landing/{path}", text, "2024-10-14 23:30")
        for path, text in contents.items()
    ]
