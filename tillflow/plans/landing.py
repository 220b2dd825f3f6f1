"""Queries on landing zone files: CSV files and uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import DELIVERIES, SALES
from tillflow.functions.schema import column_names
from tillflow.jobs import staging
from tillflow.jobs.feed import feed_job
from tillflow.jobs.manifest import manifest_job, manifest_table
from tillflow.master.dimensions import COSTS, PRICES, PRODUCTS, Dimension
from tillflow.plans.dataset import Dataset
from tillflow.sources.csv_files import (
    DELIVERIES_CSV,
    SALES_CSV,
    CsvLayout,
    check_headers,
)
from tillflow.sources.drops import CsvArchiveSource


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed CSV file's header matches its feed's columns, in order."""
    return check_headers(Dataset(spark, data_dir).table("feed_files")).select(
        "path", "feed", "status", "column_count"
    )


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landed files and workbooks with size and digest, linking duplicates to their original."""
    dataset = Dataset(spark, data_dir)
    sources = {
        name: dataset.folder[name] for name in ("feed_files", "master_workbooks")
    }
    return (
        manifest_job(spark, sources, dataset.output("manifest"))
        .run()
        .read(manifest_table())
    )


def sales_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bronze sales from semicolon-delimited CSV files with a valid header."""
    dataset = Dataset(spark, data_dir)
    return dataset.ingest(SALES, _files(dataset, SALES_CSV))


def sales_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sales pipeline on raw CSV files and return its gold totals."""
    dataset = Dataset(spark, data_dir)
    return dataset.run(feed_job, SALES, _files(dataset, SALES_CSV)).read(
        SALES.gold_table
    )


def deliveries_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bronze deliveries from comma-delimited CSV files with a valid header. Malformed numbers become null."""
    dataset = Dataset(spark, data_dir)
    return dataset.ingest(DELIVERIES, _files(dataset, DELIVERIES_CSV))


def deliveries_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full deliveries pipeline on raw CSV files and return its gold totals."""
    dataset = Dataset(spark, data_dir)
    return dataset.run(feed_job, DELIVERIES, _files(dataset, DELIVERIES_CSV)).read(
        DELIVERIES.gold_table
    )


def workbook_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and normalized column headers of each uploaded sheet."""
    dataset = Dataset(spark, data_dir)
    job = staging.header_report_job(
        spark, dataset.folder["master_workbooks"], dataset.output("headers")
    )
    return job.run().read(staging.SHEET_HEADERS)


def stage_product_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest uploaded change record per product and day."""
    return _stage(Dataset(spark, data_dir), PRODUCTS)


def stage_price_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest uploaded selling price per product, store and day."""
    return _stage(Dataset(spark, data_dir), PRICES)


def stage_cost_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest uploaded supplier terms per product and day."""
    return _stage(Dataset(spark, data_dir), COSTS)


def _files(dataset: Dataset, layout: CsvLayout) -> CsvArchiveSource:
    return CsvArchiveSource(dataset.folder["feed_files"], layout)


def _stage(dataset: Dataset, dimension: Dimension) -> DataFrame:
    uploads = dataset.folder["master_workbooks"]
    store = staging.staging_job(
        dataset.spark, dimension.name, uploads, dataset.output("staging")
    ).run()
    latest_df = staging.last_uploaded(
        dimension, store.read(staging.staging_table(dimension))
    )
    return latest_df.select(
        "load_date", *column_names(dimension.columns), "source_file", "sheet_name"
    )
