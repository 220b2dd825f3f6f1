"""Test the workbook queries on sample uploads against a pure Python reference for parsing and staging."""

from __future__ import annotations

import datetime as dt
import html
import io
import re
import zipfile
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from tests.builders import parse_timestamp
from tests.compare import assert_same_rows
from tillflow.functions.schema import column_names
from tillflow.master.dimensions import COSTS, PRICES, PRODUCTS, Dimension
from tillflow.plans import landing, master
from tillflow.sources.schemas import sender_name

TIME_FORMATS = {"date": "%Y-%m-%d", "timestamp_ntz": "%Y-%m-%d %H:%M:%S"}


def parse_sheets(content: bytes) -> dict[str, dict[int, dict[int, object]]]:
    """Return cell values by sheet name, row and column. Supports only the simple XML used in the samples."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )

    def parse_cell(attributes: str, body: str) -> object:
        text = html.unescape(re.sub("<[^>]*>", "", body))
        if 't="s"' in attributes:
            return parse_cell("inlineStr", shared_strings[int(text)])
        if 't="b"' in attributes:
            return ["false", "true"][int(text)]
        if ' s="' in attributes:
            return parse_timestamp("1899-12-30") + dt.timedelta(
                seconds=round(float(text) * 86_400)
            )
        return text if "inlineStr" in attributes else float(text)

    sheets = {}
    for sheet_number, name in enumerate(
        re.findall('<sheet name="([^"]*)"', parts["xl/workbook.xml"]), 1
    ):
        rows = sheets[html.unescape(name)] = {}
        sheet_xml = parts[f"xl/worksheets/sheet{sheet_number}.xml"]
        for letter, row, attributes, body in re.findall(
            r'<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>', sheet_xml, re.DOTALL
        ):
            if (cell := parse_cell(attributes, body)) != "":
                rows.setdefault(int(row), {})[ord(letter) - ord("A") + 1] = cell
    return sheets


def normalize_header(header: str) -> str:
    return "".join(
        char for char in header.strip().replace(" ", "_") if char not in ";{}()\n\t="
    )


def typed(value: object, data_type: str) -> object:
    if data_type not in TIME_FORMATS:
        return (
            value
            if isinstance(value, float if data_type == "double" else str)
            else None
        )
    try:
        timestamp = (
            dt.datetime.strptime(value, TIME_FORMATS[data_type])
            if isinstance(value, str)
            else value
        )
    except ValueError:
        return None
    if not isinstance(timestamp, dt.datetime):
        return None
    return timestamp.date() if data_type == "date" else timestamp


@pytest.fixture(scope="module")
def sheets(medium_dir) -> list[tuple[dict, str, dict]]:
    """Return (upload, name, rows) for each sheet, in upload order."""
    uploads = pq.read_table(f"{medium_dir}/master_workbooks.parquet").to_pylist()
    uploads.sort(key=lambda upload: (upload["arrived_at"], upload["path"]))
    filtered_uploads = (
        upload for upload in uploads if "checkpoint" not in upload["path"]
    )
    return [
        (upload, *sheet)
        for upload in filtered_uploads
        for sheet in parse_sheets(upload["content"]).items()
    ]


def reference_staging_rows(
    sheets: list[tuple[dict, str, dict]],
    dimension: Dimension,
    include_extra_columns: bool = False,
) -> list[dict]:
    latest_rows = {}
    for upload, name, rows in sheets:
        if f"/{dimension.upload_folder}/" not in upload["path"]:
            continue
        load_date = (
            upload["arrived_at"]
            .replace(tzinfo=dt.UTC)
            .astimezone(ZoneInfo("Europe/London"))
            .date()
        )
        for row_number in sorted(rows.keys() - {1}):
            cells = {
                normalize_header(header): rows[row_number].get(column)
                for column, header in rows.get(1, {}).items()
            }
            fields = {
                column: typed(cells.get(sender_name(column)), dimension.type_of(column))
                for column in column_names(dimension.columns)
            }
            row = {
                "load_date": load_date,
                **fields,
                "source_file": upload["path"],
                "sheet_name": name,
            }
            if include_extra_columns:
                row["further"] = {
                    key: cells[key]
                    for key in cells.keys() - set(map(sender_name, fields))
                }
            latest_rows[load_date, *(fields[key] for key in dimension.keys)] = row
    return list(latest_rows.values())


def test_sheet_headers_match_python_reference(spark, medium_dir, sheets):
    expected = [
        (
            upload["path"],
            name,
            column,
            header,
            normalize_header(header),
            sum(column in cells for cells in rows.values()) - 1,
        )
        for upload, name, rows in sheets
        for column, header in rows.get(1, {}).items()
    ]
    assert_same_rows(landing.workbook_sheet_headers(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "dimension, query",
    [
        (PRODUCTS, landing.stage_product_workbooks),
        (PRICES, landing.stage_price_workbooks),
        (COSTS, landing.stage_cost_workbooks),
    ],
)
def test_staging_matches_python_reference(spark, medium_dir, sheets, dimension, query):
    expected = [
        tuple(row.values()) for row in reference_staging_rows(sheets, dimension)
    ]
    assert expected
    assert_same_rows(query(spark, medium_dir), expected)
