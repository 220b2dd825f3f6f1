"""Synthetic test data builders. Each row builder returns a valid row whose fields a test can override."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.functions.schema import parse_columns
from tillflow.sources.schemas import TABLES

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def make_basket_json(*line_items: tuple) -> str:
    """Serialize (product, quantity, price) line items to JSON."""
    return json.dumps(
        [dict(zip(("ProductID", "Quantity", "UnitPrice"), item)) for item in line_items]
    )


def _arrival_metadata(feed: str) -> dict:
    return {
        "source_file": f"/landing/{feed}/2024-10-02/a.csv",
        "arrived_at": parse_timestamp("2024-10-02 06:00"),
    }


def _staging_metadata() -> dict:
    ingested_at = parse_timestamp("2024-01-01 04:00")
    return {
        "source_file": "/master/a.xlsx",
        "sheet_name": "Sheet1",
        "ingested_at": ingested_at,
        "load_date": ingested_at.date(),
    }


def make_sale(**overrides) -> dict:
    return {
        "transaction_id": "T1",
        "transaction_date_time": "2024-10-01 10:00:00",
        "store_id": "S1",
        "product_details_json": make_basket_json(("P1", 2, 5)),
        "payment_method": "Card",
        **_arrival_metadata("daily_sales"),
        **overrides,
    }


def make_delivery(**overrides) -> dict:
    return {
        "receipt_id": "R1",
        "shipment_date": "2024-10-01",
        "store_id": "S1",
        "supplier_id": "V1",
        "product_id": "P1",
        "product_name": "TEA",
        "quantity_shipped": 10.0,
        "unit_of_measure": "BOX",
        "unit_cost": 3.0,
        "total_cost": 30.0,
        **_arrival_metadata("inbound_deliveries"),
        **overrides,
    }


def make_order_line(**overrides) -> dict:
    return {
        "line_number": 1,
        "product_id": "P1",
        "product_name": "Tea as ordered",
        "supplier_id": "V1",
        "store_id": "S1",
        "forecasted_demand": 7,
        "forecast_confidence": 0.9,
        "recommended_quantity": 10,
        "unit_cost": 3.0,
        "total_cost": 30.0,
        "expected_delivery_date": day("2024-10-03"),
        "priority": "Low",
        **overrides,
    }


def make_order(*line_items: dict | None, **overrides) -> dict:
    return {
        "order_id": "O1",
        "generated_date_time": parse_timestamp("2024-10-01 05:00"),
        "order_date": day("2024-10-01"),
        "line_items": list(line_items),
        **_arrival_metadata("supplier_orders"),
        **overrides,
    }


def product(**overrides) -> dict:
    details = {
        "product_name": "Tea",
        "category_id": "C1",
        "department_id": "D1",
        "unit_of_measure": "EA",
    }
    return {
        "product_id": "P1",
        **details,
        "start_date": day("2024-01-01"),
        **_staging_metadata(),
        **overrides,
    }


def make_price(**overrides) -> dict:
    details = {"product_id": "P1", "store_id": "S1", "selling_price": 5.0}
    return {
        **details,
        "is_active": "true",
        "updated_on": parse_timestamp("2024-01-01"),
        **_staging_metadata(),
        **overrides,
    }


def make_cost(**overrides) -> dict:
    details = {"product_id": "P1", "supplier_id": "V1", "supplier_price": 3.0}
    return {
        **details,
        "is_active": "true",
        "updated_on": parse_timestamp("2024-01-01"),
        **_staging_metadata(),
        **overrides,
    }


def make_landing_file(
    path: str, content: str | bytes, arrived_at: str = "2024-10-02 06:00"
) -> dict:
    return {"path": path, "arrived_at": parse_timestamp(arrived_at), "content": content}


def make_arrow_table(schema: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(parse_columns(schema)))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = TABLES.get(schema, schema)
    column_names = parse_columns(schema).fieldNames()
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(
        make_arrow_table(schema, records), parse_columns(schema)
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each named input table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary name, then rename, so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(TABLES[name], rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"{len(list(table_dir.glob('*.parquet')))}.parquet"
        )
    return str(data_dir)


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_text: bool = True
) -> bytes:
    """Build an XLSX file from each sheet's rows. Cells may be strings, numbers, booleans, dates, datetimes or None."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value)}</t>'
            if not shared_text:
                return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
            shared_strings.append(f"<si>{text}</si>")
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, dt.date):
            serial_date = (
                parse_timestamp(value.isoformat()) - parse_timestamp("1899-12-30")
            ) / dt.timedelta(days=1)
            return f'<c r="{address}" s="{1 + isinstance(value, dt.datetime)}"><v>{serial_date}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    parts = {}
    for index, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        parts[f"sheet{index}", "worksheet"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    parts["sharedStrings", "sharedStrings"] = (
        f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
    )
    parts["styles", "styles"] = (
        f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    rels_xml = "".join(
        f'<Relationship Id="{name}" Type="{rels_namespace}/{rel_type}" Target="{name}.xml"/>'
        for name, rel_type in parts
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="sheet{index}"/>'
        for index, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for (name, _), text in parts.items():
            archive.writestr(f"xl/{name}.xml", text)
    return buffer.getvalue()
