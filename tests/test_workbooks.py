"""Tests for workbook ingestion, from cell parsing to version histories. All workbooks are synthetic."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile

import pytest
from pyspark.sql.functions import month

from tests.builders import (
    parse_timestamp,
    make_cost,
    day,
    make_landing_file,
    make_price,
    product,
    make_workbook,
    write_tables,
)
from tests.compare import assert_same_rows
from tillflow.plans import landing, master

PRODUCT_FOLDER = "/master/product/product_excel"
PRICE_FOLDER = "/master/product/product_price_history_excel"
COST_FOLDER = "/master/product/supplier_costprice_history_excel"
PRICE_HEADER = ["ProductID", "StoreID", "SellingPrice", "IsActive", "UpdatedOn"]


def make_product_upload(name: str, arrived_at: str, *rows: list) -> dict:
    header = ["ProductID", "ProductName", "StartDate", "DeleteFlag"]
    return make_landing_file(
        f"{PRODUCT_FOLDER}/{name}",
        make_workbook({"Sheet1": [header, *rows]}),
        arrived_at,
    )


def test_staged_rows_match_workbook_rows(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (
            f"P{i}",
            rng.choice([None, " S1 ", "S<&>", "Sé\U0001f600", "S\n2"]),
            rng.choice([None, 0.0, -1.5, 1e-7, rng.random()]),
            rng.choice([None, "TRUE", " false"]),
            rng.choice(
                [
                    None,
                    parse_timestamp("2024-03-10")
                    + dt.timedelta(seconds=rng.randrange(10**7)),
                ]
            ),
        )
        for i in range(600)
    ]
    sheets = [[PRICE_HEADER, *rows[start::6]] for start in range(6)]
    uploads = [
        make_landing_file(
            f"{PRICE_FOLDER}/{n}.xlsx",
            make_workbook({"A": sheets[n], "B": sheets[n + 3]}, shared_text=n > 0),
        )
        for n in range(3)
    ]
    staged_df = landing.stage_price_workbooks(
        spark, write_tables(tmp_path, master_workbooks=uploads)
    )
    assert_same_rows(staged_df.drop("load_date", "source_file", "sheet_name"), rows)


def test_cells_with_mismatched_types_become_null(spark, tmp_path):
    sheet = [
        ["UpdatedOn", " (ProductID)\n", "Supplier ID", "SupplierPrice", "IsActive"],
        ["2024-01-02 03:04:05", "P1", "V1", "3.5", False],
        [],
        ["2024-01-02", "P2", "V1", 4, True],
        [45000, "P3", None, "free", ""],
    ]
    uploads = [
        make_landing_file(f"{COST_FOLDER}/a.xlsx", make_workbook({"Costs": sheet}))
    ]
    staged_df = landing.stage_cost_workbooks(
        spark, write_tables(tmp_path, master_workbooks=uploads)
    )
    expected = [
        ("P1", None, None, "false", parse_timestamp("2024-01-02 03:04:05")),
        ("P2", None, 4.0, "true", None),
    ]
    assert_same_rows(
        staged_df.drop("load_date", "source_file", "sheet_name"),
        [*expected, ("P3", None, None, None, None)],
    )


def test_keeps_latest_row_per_key_and_london_load_date(spark, tmp_path):
    header = ["ProductID", "ProductName"]
    two_sheets = {
        "Z": [header, ["P3", "first sheet"]],
        "A": [header, ["P3", "upper row"], ["P3", "last row"]],
    }
    uploads = [
        make_product_upload(
            "z.xlsx", "2024-07-01 08:00", ["P1", "earlier"], [None, "earlier"]
        ),
        make_product_upload(
            "a.xlsx",
            "2024-07-01 09:00",
            ["P1", "later"],
            [None, "later"],
            ["P2", "lesser path"],
        ),
        make_product_upload("b.xlsx", "2024-07-01 09:00", ["P2", "greater path"]),
        make_product_upload("c.xlsx", "2024-07-01 23:30", ["P1", "next day"]),
        make_product_upload(
            "checkpoints/d.xlsx", "2024-07-01 10:00", ["P1", "skipped"]
        ),
        make_landing_file(
            f"{PRODUCT_FOLDER}/e.xlsx", make_workbook(two_sheets), "2024-07-01 09:00"
        ),
    ]
    staged_df = landing.stage_product_workbooks(
        spark, write_tables(tmp_path, master_workbooks=uploads)
    )
    latest_rows = [
        ("P1", "later"),
        (None, "later"),
        ("P2", "greater path"),
        ("P3", "last row"),
    ]
    expected = [(day("2024-07-01"), *row) for row in latest_rows] + [
        (day("2024-07-02"), "P1", "next day")
    ]
    assert_same_rows(
        staged_df.select("load_date", "product_id", "product_name"), expected
    )


def test_sheet_headers(spark, tmp_path):
    sheets = {
        "Empty": [],
        "Data": [
            ["A b", None, " A_b\n", "(x)"],
            [1, 2, None, ""],
            [],
            ["y", None, False],
        ],
    }
    data_dir = write_tables(
        tmp_path, master_workbooks=[make_landing_file("/a.xlsx", make_workbook(sheets))]
    )
    columns = [(1, "A b", "A_b", 2), (3, " A_b\n", "A_b", 1), (4, "(x)", "x", 0)]
    assert_same_rows(
        landing.workbook_sheet_headers(spark, data_dir),
        [("/a.xlsx", "Data", *row) for row in columns],
    )


def test_each_workbook_type_updates_its_history_table(spark, tmp_path):
    start_at = parse_timestamp("2024-01-01")
    changed_at = parse_timestamp("2024-06-01 12:00")
    cost_sheet = [["ProductID", "SupplierID", "UpdatedOn"], ["P1", "V2", changed_at]]
    uploads = [
        make_product_upload("a.xlsx", "2024-11-25", ["P1", "Chai", start_at]),
        make_landing_file(
            f"{PRICE_FOLDER}/a.xlsx",
            make_workbook({"S": [PRICE_HEADER, ["P1", "S1", 6, False, changed_at]]}),
        ),
        make_landing_file(f"{COST_FOLDER}/a.xlsx", make_workbook({"S": cost_sheet})),
    ]
    write_tables(
        tmp_path,
        product_updates=[product()],
        product_price_updates=[make_price()],
        supplier_cost_updates=[make_cost()],
    )
    data_dir = write_tables(tmp_path, master_workbooks=uploads)
    assert_same_rows(
        master.workbooks_to_product_master(spark, data_dir).select("product_name"),
        [("Chai",)],
    )
    assert_same_rows(
        master.workbooks_to_price_history(spark, data_dir),
        [("P1", "S1", 5.0, "true", start_at, changed_at)],
    )
    expected_costs = [
        ("P1", "V1", 3.0, start_at, changed_at),
        ("P1", "V2", None, changed_at, None),
    ]
    assert_same_rows(master.workbooks_to_cost_history(spark, data_dir), expected_costs)


def patch_workbook(content: bytes, part: str, old: str, new: str) -> bytes:
    """Return a copy of the workbook with ``old`` replaced by ``new`` in ZIP entries whose name contains ``part``."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            target.writestr(
                name,
                (
                    source.read(name).decode().replace(old, new)
                    if part in name
                    else source.read(name)
                ),
            )
    return buffer.getvalue()


def test_extra_column_changes_create_new_versions(spark, tmp_path):
    def make_cost_upload(date: str, **extra_columns) -> dict:
        sheet = [
            ["ProductID", "SupplierID", "SupplierPrice", "UpdatedOn", *extra_columns],
            ["P1", "V1", 3, parse_timestamp(date)],
        ]
        sheet[1] += extra_columns.values()
        return make_landing_file(
            f"{COST_FOLDER}/{date}", make_workbook({"Costs": sheet}), f"{date} 12:00"
        )

    uploads = [
        make_cost_upload("2024-02-01", Origin="Kenya", Organic=True),
        make_cost_upload("2024-03-01", Organic="true", Origin="Kenya", Note=None),
        make_cost_upload("2024-04-01", **{"Lead (days)": "two"}),
        make_cost_upload("2024-05-01"),
    ]
    other_tables = {"product_updates": [product()], "product_price_updates": []}
    data_dir = write_tables(
        tmp_path,
        master_workbooks=uploads,
        supplier_cost_updates=[make_cost()],
        **other_tables,
    )
    result_df = master.master_schema_evolution_job(spark, data_dir)
    assert result_df.columns == [
        "dataset",
        "product_id",
        "store_id",
        "start_at",
        "end_at",
        "column_name",
        "column_value",
    ]
    costs_df = result_df.filter("dataset = 'supplier_cost_updates'")
    assert_same_rows(
        costs_df.select(
            month("start_at"), month("end_at"), "column_name", "column_value"
        ),
        [
            (1, 2, None, None),
            (2, 4, "Organic", "true"),
            (2, 4, "Origin", "Kenya"),
            (4, 5, "Lead_days", "two"),
        ]
        + [(5, None, None, None)],
    )
    assert master.workbooks_to_cost_history(spark, data_dir).count() == 1
