"""Fuzz test basket JSON and CSV parsing, including malformed input, against a pure Python reference."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col, lit

from tests.builders import make_dataframe, make_sale
from tests.compare import assert_same_rows
from tillflow.feeds import SALES
from tillflow.sources.csv_files import SALES_CSV

NUMBERS = [
    1,
    0,
    -3,
    2**31 - 1,
    -(2**31),
    2**31,
    10**30,
    2.0,
    2.5,
    "2",
    "",
    None,
    True,
    [],
    [1, [2]],
    {"Quantity": 1},
]


def random_basket(rng: random.Random) -> str:
    def generate_element():
        fields = {
            "ProductID": rng.choice(
                ["P1", "", 'a"]}\\', "é\U0001f600", 17, -5, 10**30, None]
            ),
            **{
                name: rng.choice(NUMBERS)
                for name in ("Quantity", "UnitPrice", "quantity", "Note")
            },
        }
        line = dict(rng.sample(sorted(fields.items()), rng.randint(0, 5)))
        return (
            line
            if rng.random() < 0.9
            else rng.choice([None, None, 7, "", "text", False, [line]])
        )

    document = (
        [generate_element() for _ in range(rng.randrange(4))]
        if rng.random() < 0.8
        else generate_element()
    )
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return text if rng.random() < 0.6 else text[: rng.randrange(len(text))]


def lines_of(text: str) -> list[tuple] | None:
    try:
        document = json.loads(text)
    except ValueError:
        return None
    elements = [document] if isinstance(document, dict) else document
    if not isinstance(elements, list) or not all(
        isinstance(element, dict | None) for element in elements
    ):
        return None

    def int32_or_none(value: object) -> int | None:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    fields = (
        [(line or {}).get(name) for name in ("ProductID", "Quantity", "UnitPrice")]
        for line in elements
    )
    return [
        (
            None if id_ is None else str(id_),
            int32_or_none(quantity),
            int32_or_none(price),
        )
        for id_, quantity, price in fields
    ]


def test_basket_parsing_matches_python_reference(spark):
    rng = random.Random(11)
    baskets = sorted({random_basket(rng) for _ in range(20_000)})
    expected = [
        (basket, lines is not None, bool(lines), *line)
        for basket, lines in zip(baskets, map(lines_of, baskets))
        for line in lines or [(None, None, None)]
    ]
    sales_df = make_dataframe(
        spark,
        "daily_sales",
        [
            make_sale(transaction_id=basket, product_details_json=basket)
            for basket in baskets
        ],
    )
    unpacked_df = SALES.unpack(SALES.bronze(sales_df.repartition(8)))
    columns = (
        "transaction_id",
        "has_list",
        "is_line",
        "product_id",
        "quantity",
        "unit_price",
    )
    assert_same_rows(unpacked_df.select(*columns), expected)


def test_csv_fields_round_trip(spark):
    rng = random.Random(12)

    def serialize_field(field: str) -> str:
        should_quote = ";" in field or field.startswith('"') or rng.random() < 0.3
        return '"' + field.replace('"', '""') + '"' if should_quote else field

    def generate_record() -> list[str]:
        return [
            "".join(rng.choices('ab ;""\\,\'#\té', k=rng.randrange(6)))
            for _ in range(rng.randint(1, 7))
        ]

    records = {
        ";".join(map(serialize_field, fields)): fields
        for fields in (generate_record() for _ in range(20_000))
    }
    records = {line: fields for line, fields in records.items() if line.strip()}
    expected = [
        (*(field or None for field in [*fields, *[""] * 4][:5]), line)
        for line, fields in records.items()
    ]
    lines_df = make_dataframe(
        spark, "line string", [(line,) for line in records]
    ).repartition(8)
    parsed_df = SALES_CSV.parse(
        lines_df.withColumns({"source_file": col("line"), "arrived_at": lit(None)})
    )
    assert_same_rows(parsed_df.drop("arrived_at"), expected)
