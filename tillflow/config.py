"""An environment's settings, read from a TOML file such as ``config/example.toml``."""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tillflow.feeds import DELIVERIES, ORDERS, SALES
from tillflow.jobs.stock import STAGING_COLUMNS
from tillflow.master.dimensions import DIMENSIONS
from tillflow.sources import schemas
from tillflow.sources.csv_files import DELIVERIES_CSV, SALES_CSV
from tillflow.sources.drops import CsvFolderSource, FeedSource, ParquetFolderSource
from tillflow.sources.side_tables import DatabaseTable, FolderTable
from tillflow.sources.tables import DataFolder, Streamable
from tillflow.sources.workbooks import UploadFolder
from tillflow.streaming.tables import NUM_KEY_BUCKETS
from tillflow.warehouse import Inputs, Warehouse


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or invalid."""


@dataclass(frozen=True)
class DatabaseConfig:
    """Connection settings and table names for the inventory database."""

    url: str = field(repr=False)
    thresholds: str
    marks: str
    staging: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    sender_names: bool = False

    def table(self, name: str, columns: str) -> DatabaseTable:
        return DatabaseTable(self.url, name, columns, self.options, self.sender_names)


@dataclass(frozen=True)
class EnvironmentConfig:
    """Source and sink configuration for one environment.

    ``tables`` is a folder of Parquet input tables, used as the fallback when ``landing``, ``uploads`` or
    ``database`` is not set. ``inventory_staging`` is a Parquet output folder for stock movements.
    """

    warehouse: str
    tables: str | None = None
    landing: str | None = None
    uploads: str | None = None
    database: DatabaseConfig | None = None
    inventory_staging: str | None = None
    schema: str | None = None
    key_buckets: int = NUM_KEY_BUCKETS
    track_further_columns: bool = False
    sender_names: bool = False
    files_per_batch: int | None = None
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        missing = [
            name
            for name in ("landing", "uploads", "database")
            if getattr(self, name) is None
        ]
        if missing and self.tables is None:
            raise ConfigError(f"set tables, or else also {' and '.join(missing)}")

    @classmethod
    def load(cls, path: str | Path) -> EnvironmentConfig:
        """Load a TOML config file, expanding ``${NAME}`` placeholders in values from environment variables."""
        try:
            settings = _expand_env_vars(
                tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
            if "database" in settings:
                settings["database"] = DatabaseConfig(**settings["database"])
            return cls(**settings)
        except (OSError, TypeError, tomllib.TOMLDecodeError) as exc:
            raise ConfigError(f"{path}: {exc}") from exc

    def open(self, spark: SparkSession) -> Warehouse:
        uploads = (
            UploadFolder(self.uploads, self.files_per_batch) if self.uploads else None
        )
        if database := self.database:
            thresholds = database.table(database.thresholds, schemas.SAFETY_THRESHOLD)
            watermarks = database.table(database.marks, schemas.PROCESS_WATERMARK)
            staging = database.table(database.staging, STAGING_COLUMNS)
        else:
            thresholds = self._folder["safety_thresholds"]
            watermarks = self._folder["process_watermarks"]
            staging = None
        if self.inventory_staging:
            staging = FolderTable(
                self.inventory_staging, STAGING_COLUMNS, self.sender_names
            )
        inputs = Inputs(
            self._feeds(),
            self._updates(spark),
            thresholds,
            watermarks,
            uploads,
            staging,
            self._files(),
        )
        return Warehouse(
            spark,
            inputs,
            self.warehouse,
            self.schema,
            self.key_buckets,
            self.track_further_columns,
        )

    @property
    def _folder(self) -> DataFolder:
        return DataFolder(self.tables, self.files_per_batch)

    def _feeds(self) -> Mapping[str, FeedSource]:
        if self.landing is None:
            return Inputs.from_folder(self._folder).feeds
        sales_dir, deliveries_dir, orders_dir = (
            f"{self.landing}/{feed.source_name}" for feed in (SALES, DELIVERIES, ORDERS)
        )
        return {
            SALES.name: CsvFolderSource(sales_dir, SALES_CSV, self.files_per_batch),
            DELIVERIES.name: CsvFolderSource(
                deliveries_dir, DELIVERIES_CSV, self.files_per_batch
            ),
            ORDERS.name: ParquetFolderSource(
                orders_dir, schemas.ORDER, self.sender_names, self.files_per_batch
            ),
        }

    def _files(self) -> Mapping[str, Streamable]:
        folders = {"feed_files": self.landing, "master_workbooks": self.uploads}
        return {
            source_name: (
                UploadFolder(folder, self.files_per_batch)
                if folder
                else self._folder[source_name]
            )
            for source_name, folder in folders.items()
        }

    def _updates(self, spark: SparkSession) -> Mapping[str, Streamable]:
        """Return change tables by dimension. With ``uploads`` they are optional; any that exist seed the histories."""
        if self.tables is None:
            return {}
        tables = {
            name: self._folder[dimension.updates_table]
            for name, dimension in DIMENSIONS.items()
        }
        return {
            name: table
            for name, table in tables.items()
            if self.uploads is None or table.exists(spark)
        }


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(found: re.Match) -> str:
    if found[1] not in os.environ:
        raise ConfigError(f"environment variable {found[1]} is not set")
    return os.environ[found[1]]
