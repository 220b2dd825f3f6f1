"""Tests for ingesting feeds from files in a landing directory."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import regexp_extract

from tests.builders import make_basket_json
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tillflow.feeds import DELIVERIES, ORDERS, SALES
from tillflow.functions.schema import column_names
from tillflow.jobs.feed import bronze_job
from tillflow.plans import landing
from tillflow.plans.dataset import Dataset
from tillflow.session import overridden
from tillflow.sources import schemas
from tillflow.sources.csv_files import DELIVERIES_CSV, SALES_CSV
from tillflow.sources.drops import (
    REFUSED_FILES,
    CsvArchiveSource,
    CsvFolderSource,
    ParquetFolderSource,
)


def drop(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def extract_landing_path(column: str):
    return regexp_extract(column, "/landing/.*", 0)


@pytest.mark.parametrize(
    "feed, layout", [(SALES, SALES_CSV), (DELIVERIES, DELIVERIES_CSV)]
)
def test_folder_ingestion_matches_archive_table_ingestion(
    spark, odd_dir, tmp_path, feed, layout
):
    for file in generate_edge_case_tables()["feed_files"]:
        drop(tmp_path / file["path"].lstrip("/"), file["content"])
    source = CsvFolderSource(
        f"{tmp_path}/landing/{feed.source_name}", layout, files_per_batch=4
    )
    store = Dataset(spark, odd_dir).run(bronze_job, feed, source)

    columns = column_names(layout.columns)
    expected = run_sql(
        odd_dir, f"SELECT {', '.join(columns)}, source_file FROM {feed.name}_csv_ingest"
    )
    assert_same_rows(
        store.read(feed.bronze_table).select(
            *columns, extract_landing_path("source_file")
        ),
        expected,
    )
    rejected_files_sql = f"""SELECT path, status, column_count FROM landing_header_check
                  WHERE feed = '{feed.source_name}' AND status <> 'OK'"""
    rejected_files_df = store.read(REFUSED_FILES).select(
        extract_landing_path("path"), "status", "column_count"
    )
    assert_same_rows(rejected_files_df, run_sql(odd_dir, rejected_files_sql))


def test_late_arriving_file_with_old_mtime_is_loaded_once(spark, tmp_path):
    drop(tmp_path / "in/new.csv", f"{SALES_CSV.header}\nT1")
    job = bronze_job(
        Dataset(spark, "unused").stream(
            SALES, CsvFolderSource(f"{tmp_path}/in", SALES_CSV)
        ),
        f"{tmp_path}/out",
    )
    job.run()
    drop(tmp_path / "in/old.csv", f"{SALES_CSV.header}\nT2")
    os.utime(tmp_path / "in/old.csv", (1e9, 1e9))
    job.run()
    assert_same_rows(
        job.run().read(SALES.bronze_table).select("transaction_id"), [("T1",), ("T2",)]
    )


def test_archive_source_records_rejected_files(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    store = dataset.run(
        bronze_job, SALES, CsvArchiveSource(dataset.folder["feed_files"], SALES_CSV)
    )
    rejected_files_sql = "SELECT path, status FROM landing_header_check WHERE feed = 'daily_sales' AND status <> 'OK'"
    assert_same_rows(
        store.read(REFUSED_FILES).select("path", "status"),
        run_sql(odd_dir, rejected_files_sql),
    )


def test_header_validation_applies_to_all_file_splits(spark, tmp_path):
    lines = [
        f"T{i};2024-10-01 10:00:00;S1;{make_basket_json(('P1', 1, 5))};Card"
        for i in range(2000)
    ]
    drop(tmp_path / "good.csv", "\r\n".join([SALES_CSV.header, *lines]))
    drop(tmp_path / "bad.csv", "\r\n".join([SALES_CSV.header.upper(), *lines]))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        store = Dataset(spark, "unused").run(
            bronze_job, SALES, CsvFolderSource(str(tmp_path), SALES_CSV)
        )
    bronze_df = store.read(SALES.bronze_table).select(
        "transaction_id", "payment_method"
    )
    assert_same_rows(bronze_df, [(f"T{i}", "Card") for i in range(2000)])


def test_parquet_source_maps_upstream_field_names(spark, tmp_path):
    spark.sql(
        """SELECT 'O1' AS OrderID, TIMESTAMP '2024-10-01 05:00:00Z' AS GeneratedDateTime,
                  array(struct('P1' AS ProductID, struct(3 AS SafetyStock) AS StoreInventory)) AS LineItems"""
    ).write.parquet(f"{tmp_path}/2024-10-01")
    source = ParquetFolderSource(str(tmp_path), schemas.ORDER, sender_names=True)
    order = (
        Dataset(spark, "unused")
        .run(bronze_job, ORDERS, source)
        .read(ORDERS.bronze_table)
        .first()
    )
    (line_item,) = order.line_items
    assert (order.order_id, str(order.generated_date_time)) == (
        "O1",
        "2024-10-01 05:00:00",
    )
    assert (
        line_item.product_id,
        line_item.store_inventory.safety_stock,
        line_item.unit_cost,
    ) == ("P1", 3, None)
    assert (
        "/2024-10-01/part-" in order.source_file
        and order.processing_date == order.load_timestamp.date()
    )
