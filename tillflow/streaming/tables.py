"""Definitions of tables stored as plain Parquet directories that any tool can read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, xxhash64

from tillflow.functions.schema import column_names, conform_to_schema, parse_columns
from tillflow.operators.joins import has_shuffle_join

# Sized for a single machine. On a cluster, use enough buckets to keep each within a few gigabytes.
NUM_KEY_BUCKETS = 8
# Catalogue strings quickly exceed Parquet's default 1 MB dictionary page and would fall back to plain encoding.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 * 2**20),
}


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column. If ``derive`` is set, it computes the value from the table's columns."""

    column: str
    data_type: str = "date"
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        return self.derive() if self.derive else col(self.column)

    def folder(self, day: dt.date) -> str:
        return f"{self.column}={day.isoformat()}"


def key_buckets(num_buckets: int, *keys: str) -> PartitionSpec:
    """Return a spec that hash-partitions by ``keys``, so a batch with few keys reads and rewrites few partitions.

    The bucket count is part of the directory names, so the store can detect when it changes.
    """
    return PartitionSpec(
        f"bucket_of_{num_buckets}",
        "int",
        lambda: pmod(xxhash64(*keys), lit(num_buckets)),
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema (as DDL) and storage layout.

    Rows are sorted by ``cluster_by`` within each file, which lets readers skip row groups.
    An ``ordered`` table is range-partitioned, so the sort order also holds across files.
    With a ``subpartition``, a partition's name is a relative path that includes both levels.
    Tasks read whole row groups, so ``row_group_bytes`` controls how finely a file can be split across tasks.
    """

    name: str
    columns: str
    partition: PartitionSpec | None = None
    cluster_by: tuple[str, ...] = ()
    ordered: bool = False
    subpartition: PartitionSpec | None = None
    row_group_bytes: int | None = None

    @property
    def levels(self) -> list[PartitionSpec]:
        return [level for level in (self.partition, self.subpartition) if level]

    def own_folder(self) -> Column:
        """Return an expression for each row's partition path. Partition values must be non-null dates or numbers."""
        return concat_ws(
            "/",
            *(concat(lit(f"{level.column}="), level.value()) for level in self.levels),
        )

    def folders_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths in ``df``. The result is bounded by the number of dates and buckets."""
        return [
            partition
            for (partition,) in df.select(self.own_folder()).distinct().collect()
        ]

    def write(self, df: DataFrame, path: str, grouped: bool = False) -> None:
        """Write ``df`` to a new directory, coalescing small partitions and splitting large ones across tasks.

        Set ``grouped`` if ``df`` is already distributed this way, e.g. read from a table with the same partitioning.
        This skips the rebalance unless a shuffle join has redistributed the rows.
        """
        partition_cols = {level.column: level.value() for level in self.levels}
        df = conform_to_schema(df, self.columns).withColumns(partition_cols)
        sort_cols = [*partition_cols, *self.cluster_by]
        if self.ordered:
            df = df.repartitionByRange(*sort_cols)
        elif not grouped or has_shuffle_join(df):
            df = df.hint("rebalance", *partition_cols)
        writer = (
            df.sortWithinPartitions(*sort_cols) if sort_cols else df
        ).write.options(**PARQUET_OPTIONS)
        if self.row_group_bytes:
            writer = writer.option("parquet.block.size", self.row_group_bytes)
        writer.partitionBy(*partition_cols).parquet(path)

    def read(
        self, spark: SparkSession, path: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table at ``path``, optionally restricted to the given partitions."""
        if partitions is not None and not partitions:
            return self.empty(spark)
        derived_fields = (
            f"{level.column} {level.data_type}" for level in self.levels if level.derive
        )
        schema = ", ".join([self.columns, *derived_fields])
        paths = (
            [path]
            if partitions is None
            else [f"{path}/{partition}" for partition in partitions]
        )
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*paths)
            .select(*column_names(self.columns))
        )

    def as_sql(self, path: str) -> str:
        """Build a SELECT over ``path``, or a zero-row query if no path is given: SQL cannot read an empty directory."""
        select_exprs = (
            f"CAST({field.name if path else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in parse_columns(self.columns)
        )
        return f"SELECT {', '.join(select_exprs)} " + (
            f"FROM parquet.`{path}`" if path else "LIMIT 0"
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([], self.columns).limit(0)
