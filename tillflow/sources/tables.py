"""Input tables stored as Parquet."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillflow.sources import schemas
from tillflow.streaming.files import HadoopFileSystem


class Streamable(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame: ...


def file_stream(
    spark: SparkSession, schema: str | None, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, oldest first, including existing files."""
    # By default, Spark skips files last modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    reader = reader.schema(schema) if schema else reader
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class ParquetTable:
    """A single Parquet file or an append-only directory of Parquet files."""

    path: str
    columns: str
    files_per_batch: int | None = None

    def exists(self, spark: SparkSession) -> bool:
        return HadoopFileSystem(spark, self.path).exists(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.columns).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        # File streams require a directory or a glob, so convert a single file's path to a glob.
        is_file = HadoopFileSystem(spark, self.path).is_file(self.path)
        path = re.sub(r"([^/]+)$", r"{\1}", self.path) if is_file else self.path
        return file_stream(spark, self.columns, self.files_per_batch).parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each input table as ``<name>.parquet``."""

    path: str
    files_per_batch: int | None = None

    def __getitem__(self, name: str) -> ParquetTable:
        return ParquetTable(
            f"{self.path.rstrip('/')}/{name}.parquet",
            schemas.TABLES[name],
            self.files_per_batch,
        )
