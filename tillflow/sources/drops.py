"""Streaming feed sources. Each converts a micro-batch into records with ``source_file, arrived_at`` lineage."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    split,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from tillflow.functions.dates import to_utc_ntz
from tillflow.functions.schema import prune_schema, parse_columns
from tillflow.operators.joins import lookup, union_all
from tillflow.session import repartition_small_scan
from tillflow.sources import schemas
from tillflow.sources.csv_files import LINE_END, CsvLayout, check_headers
from tillflow.sources.tables import ParquetTable, file_stream
from tillflow.streaming.store import Commit
from tillflow.streaming.tables import Table

REFUSED_FILES = Table(
    "refused_files",
    "path string, arrived_at timestamp_ntz, status string, column_count int",
)

_LARGE_FILE_BYTES = 8 * 2**20


class FeedSource(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the raw input as a streaming DataFrame."""

    def records(self, batch: DataFrame, commit: Commit) -> DataFrame:
        """Extract the feed records from a micro-batch. Rejected files are recorded in ``refused_files``."""

    def narrowed(self, fields: Collection[str]) -> FeedSource:
        """Return this source restricted to ``fields``, if its format supports column pruning."""
        return self


def _lineage_columns() -> list[Column]:
    """Return columns for the source file path and the batch timestamp, which Spark keeps stable across retries."""
    return [
        col("_metadata.file_path").alias("source_file"),
        to_utc_ntz(current_timestamp()).alias("arrived_at"),
    ]


@dataclass(frozen=True)
class RecordTableSource(FeedSource):
    """Streams records that already have lineage columns."""

    table: ParquetTable

    def narrowed(self, fields: Collection[str]) -> FeedSource:
        columns = prune_schema(self.table.columns, {*fields, *schemas.ARRIVAL_NAMES})
        return RecordTableSource(replace(self.table, columns=columns))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.table.stream(spark)

    def records(self, batch: DataFrame, commit: Commit) -> DataFrame:
        return repartition_small_scan(batch)


@dataclass(frozen=True)
class ParquetFolderSource(FeedSource):
    """Streams Parquet files with a nested schema from a directory and its subdirectories.

    Set ``sender_names`` if the files use source system field names, such as ``OrderID`` instead of ``order_id``.
    """

    path: str
    columns: str
    sender_names: bool = False
    files_per_batch: int | None = None

    def narrowed(self, fields: Collection[str]) -> FeedSource:
        return replace(self, columns=prune_schema(self.columns, fields))

    def stream(self, spark: SparkSession) -> DataFrame:
        target_schema = parse_columns(self.columns)
        file_schema = (
            _with_sender_names(target_schema) if self.sender_names else target_schema
        )
        reader = (
            file_stream(spark, None, self.files_per_batch)
            .schema(file_schema)
            .option("recursiveFileLookup", True)
        )
        renamed = (
            col(old.name).cast(new.dataType).alias(new.name)
            for old, new in zip(file_schema, target_schema)
        )
        return reader.parquet(self.path).select(*renamed, *_lineage_columns())

    def records(self, batch: DataFrame, commit: Commit) -> DataFrame:
        return repartition_small_scan(batch)


def _with_sender_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_sender_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(schemas.sender_name(f.name), _with_sender_names(f.dataType))
                for f in data_type
            ]
        )
    return data_type


@dataclass(frozen=True)
class CsvFolderSource(FeedSource):
    """Streams CSV files from a directory tree. Large files are split across tasks like any text input."""

    path: str
    layout: CsvLayout
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        lines = file_stream(spark, None, self.files_per_batch).text(
            self.path, lineSep="\n", recursiveFileLookup=True
        )
        return lines.select(
            regexp_replace("value", r"\r\z", "").alias("line"),
            (col("_metadata.file_block_start") == 0).alias("in_first_split"),
            *_lineage_columns(),
        )

    def records(self, batch: DataFrame, commit: Commit) -> DataFrame:
        # A split is always read in file order, so its minimum position identifies the same line in both passes.
        lines = batch.withColumn("position", monotonically_increasing_id())
        line_without_bom = regexp_replace("line", r"\A\x{FEFF}", "")
        file_statuses = commit.cache(
            lines.filter("in_first_split")
            .groupBy("source_file", "arrived_at")
            .agg(
                F.min("position").alias("header_position"),
                min_by(self.layout.field_count(line_without_bom), "position").alias(
                    "column_count"
                ),
                min_by(line_without_bom == self.layout.header, "position").alias(
                    "is_header"
                ),
            )
            .withColumn(
                "status", self.layout.status(col("column_count"), col("is_header"))
            )
        )
        rejected_files = file_statuses.filter("status != 'OK'").withColumnRenamed(
            "source_file", "path"
        )
        commit.append(
            REFUSED_FILES, union_all(rejected_files, self._new_empty_files(commit))
        )
        valid_files = file_statuses.filter("status = 'OK'").select(
            "source_file", "header_position"
        )
        data_lines = lookup(lines, valid_files, ["source_file"], "inner").filter(
            "position != header_position"
        )
        return self.layout.parse(data_lines)

    def _new_empty_files(self, commit: Commit) -> DataFrame:
        """Find zero-byte files not yet rejected. Spark lists but never scans them, so an anti join identifies them."""
        scan = commit.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        listed_files = commit.spark.createDataFrame(
            pa.table({"path": pa.array(scan.inputFiles(), pa.string())})
        )
        known_files = (
            scan.select("_metadata.file_path")
            .union(commit.stored(REFUSED_FILES).select("path"))
            .toDF("path")
        )
        normalized_path = F.replace(col("path"), lit(":///"), lit(":/")).alias("path")
        empty = listed_files.select(normalized_path).join(
            known_files.select(normalized_path), "path", "left_anti"
        )
        return empty.withColumns(
            {"arrived_at": to_utc_ntz(current_timestamp()), "status": lit("EMPTY")}
        )


@dataclass(frozen=True)
class CsvArchiveSource(FeedSource):
    """Streams whole CSV files from a ``path, arrived_at, content`` table, which may also contain other feeds."""

    table: ParquetTable
    layout: CsvLayout

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.table.stream(spark).filter(self.layout.holds("path"))

    def records(self, batch: DataFrame, commit: Commit) -> DataFrame:
        commit.append(REFUSED_FILES, check_headers(batch).filter("status != 'OK'"))
        valid_files = check_headers(repartition_small_scan(batch)).filter(
            "status = 'OK'"
        )
        # Each file is one row, so repartition the lines of large files to avoid parsing them in a single task.
        is_large = octet_length("content") > _LARGE_FILE_BYTES
        large_file_lines = _extract_data_lines(
            valid_files.filter(is_large)
        ).repartition("position")
        return self.layout.parse(
            _extract_data_lines(valid_files.filter(~is_large)).unionByName(
                large_file_lines
            )
        )


def _extract_data_lines(files: DataFrame) -> DataFrame:
    lines = posexplode(split("content", LINE_END)).alias("position", "line")
    return files.select(col("path").alias("source_file"), "arrived_at", lines).filter(
        "position > 0"
    )
