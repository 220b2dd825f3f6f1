"""Compact the small files produced by repeated appends."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillflow.feeds import SALES
from tillflow.session import clone_session, get_small_split_settings
from tillflow.streaming.store import Commit, Store
from tillflow.streaming.tables import Table

# Approximate size of a compacted file. A single task sorts each file's rows, which take many times this size in memory.
TARGET_FILE_BYTES = 16 * 2**20

_PARALLEL_COMPACTION_CONF = {
    # Prevent a union of single-partition daily DataFrames from collapsing into one task.
    "spark.sql.unionOutputPartitioning": "false",
    # Reuse generated code across date partitions.
    "spark.sql.codegen.useIdInClassName": "false",
}


def compact(
    store: Store,
    table: Table,
    since: dt.date | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact each date partition into files of roughly ``file_bytes``, using the table's clustering columns.

    If ``since`` is given, earlier partitions are skipped. Old files are retained until all new files are
    written, so an interruption cannot lose or duplicate rows. The data is already partitioned by date, so no shuffle
    is needed: each task merges a subset of one partition's files into a single file.
    """

    def coalesce_partition(commit: Commit, partition: str) -> DataFrame:
        num_files = math.ceil(
            store.files.size(f"{store.folder(table)}/{partition}") / file_bytes
        )
        return table.read(commit.spark, store.folder(table), [partition]).coalesce(
            max(num_files, 1)
        )

    def rewrite(commit: Commit) -> None:
        partitions = [
            folder
            for folder in store.partitions(table)
            if not since or folder >= table.partition.folder(since)
        ]
        if partitions:
            commit.replace(
                table,
                _balanced_union([coalesce_partition(commit, p) for p in partitions]),
                partitions,
                grouped=True,
            )

    store.commit(
        rewrite,
        spark=clone_session(
            store.spark,
            get_small_split_settings(store.spark) | _PARALLEL_COMPACTION_CONF,
        ),
    )


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since Spark reanalyzes the entire subplan at each union."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def summarize_silver_sales_by_day(store: Store) -> DataFrame:
    """Return daily revenue and line, store, product and file counts for the silver sales table."""
    file_path = (
        col("_metadata.file_path")
        if store.partitions(SALES.silver_table)
        else lit(None)
    )
    lines = store.read(SALES.silver_table).withColumn("file", file_path)
    return lines.groupBy("transaction_date").agg(
        count("*").alias("line_count"),
        count_distinct("store_id").alias("store_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum("total_amount").alias("total_amount"),
        count_distinct("file").alias("file_count"),
    )
