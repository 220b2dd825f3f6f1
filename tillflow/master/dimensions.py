"""The three master data dimensions and the views derived from their change records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillflow.functions.schema import parse_columns
from tillflow.functions.text import equals_ignore_case
from tillflow.operators import history
from tillflow.operators.joins import lookup, union_all
from tillflow.operators.rules import all_not_null
from tillflow.sources import schemas
from tillflow.streaming.tables import NUM_KEY_BUCKETS


@dataclass(frozen=True)
class Dimension:
    """Definition of a master data dimension.

    Each change record holds the full new state for its ``keys``, effective from ``sequence``. It is a delete
    if ``flag`` equals ``delete_word``, ignoring case; any other value, including null, is an upsert.
    Among records with the same key and effective time, the most recently staged takes precedence.

    ``buckets`` is the number of key buckets in the stored tables. If ``tracks_further`` is set, the stored history
    also tracks workbook columns outside the declared schema, in ``further_values``.
    """

    name: str
    updates_table: str
    upload_folder: str
    columns: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    sequence: str
    flag: str
    delete_word: str
    buckets: int = NUM_KEY_BUCKETS
    tracks_further: bool = False

    def declared(self, *names: str) -> str:
        """Return the DDL schema string for the given change columns."""
        return ", ".join(f"{name} {self.type_of(name)}" for name in names)

    def type_of(self, name: str) -> str:
        return parse_columns(self.columns)[name].dataType.simpleString()

    def changes(self, updates: DataFrame) -> DataFrame:
        """Add a boolean ``is_delete`` column to staged updates, parsed from the flag column."""
        return updates.withColumn(
            "is_delete", equals_ignore_case(self.flag, self.delete_word)
        )

    def history(self, updates: DataFrame) -> DataFrame:
        """Build the SCD Type 2 history, with each version valid over ``[start_at, end_at)``."""
        return history.versions(
            self.changes(updates),
            self.keys,
            self.values,
            self.sequence,
            ["ingested_at"],
        )

    def known_history(self, updates: DataFrame) -> DataFrame:
        """Build the history by ingestion time: the version considered current over ``[start_at, end_at)``."""
        return history.build_known_versions(
            self.changes(updates), self.keys, self.values, self.sequence, "ingested_at"
        )

    def newest(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        valid_changes = changes.filter(all_not_null(*self.keys, self.sequence))
        projected = valid_changes.select(
            *self.keys, *self.values, self.sequence, "ingested_at", "is_delete"
        )
        return history.get_latest_records(
            projected, self.keys, [self.sequence, "ingested_at"]
        )

    def current(self, updates: DataFrame) -> DataFrame:
        """Return one row per active key. Equivalent to the open versions, without building the full history."""
        return self.existing(self.newest(self.changes(updates)))

    def existing(self, latest_changes: DataFrame) -> DataFrame:
        return latest_changes.filter("NOT is_delete").select(*self.keys, *self.values)

    def rejects(self, updates: DataFrame) -> DataFrame:
        """Return staged rows that neither open nor close a version, with the reason in ``outcome``."""
        changes = self.changes(updates)
        version_keys = [*self.keys, self.sequence]
        projected = changes.select(
            *version_keys, *self.values, "ingested_at", "is_delete"
        )
        deduplicated = history.deduplicate_changes(
            projected, self.keys, self.sequence, ["ingested_at"]
        )
        timeline = history.build_timeline(
            deduplicated, self.keys, self.values, self.sequence
        )
        change_statuses = (
            union_all(
                deduplicated.select(*version_keys, "ingested_at"),
                timeline.select(
                    *self.keys,
                    col("start_at").alias(self.sequence),
                    lit(True).alias("left_trace"),
                ),
            )
            .groupBy(*version_keys)
            .agg(
                F.max("ingested_at").alias("deciding_at"),
                F.max("left_trace").alias("left_trace"),
            )
        )
        outcome = (
            when(~all_not_null(*self.keys), "NULL_KEY")
            .when(col(self.sequence).isNull(), "NULL_SEQUENCE")
            .when(col("ingested_at") < col("deciding_at"), "SUPERSEDED")
            .when(col("left_trace"), None)
            .when(col("is_delete"), "NOTHING_TO_DELETE")
            .otherwise("UNCHANGED")
        )
        return (
            lookup(changes, change_statuses, version_keys)
            .withColumn("outcome", outcome)
            .filter("outcome IS NOT NULL")
        )


PRODUCTS = Dimension(
    name="product_master",
    updates_table="product_updates",
    upload_folder="product_excel",
    columns=schemas.PRODUCT_UPDATE,
    keys=("product_id",),
    values=(
        "product_name",
        "category_id",
        "department_id",
        "description",
        "unit_of_measure",
    ),
    sequence="start_date",
    flag="delete_flag",
    delete_word="true",
)

PRICES = Dimension(
    name="product_price_history",
    updates_table="product_price_updates",
    upload_folder="product_price_history_excel",
    columns=schemas.PRICE_UPDATE,
    keys=("product_id", "store_id"),
    values=("selling_price", "is_active"),
    sequence="updated_on",
    flag="is_active",
    delete_word="false",
)

# A product has one supplier at a time, so an update with a different supplier closes the previous version.
COSTS = Dimension(
    name="supplier_costprice_history",
    updates_table="supplier_cost_updates",
    upload_folder="supplier_costprice_history_excel",
    columns=schemas.COST_UPDATE,
    keys=("product_id",),
    values=("supplier_id", "supplier_price"),
    sequence="updated_on",
    flag="is_active",
    delete_word="false",
)

DIMENSIONS = {dimension.name: dimension for dimension in (PRODUCTS, PRICES, COSTS)}


def get_dimension(name: str) -> Dimension:
    if name not in DIMENSIONS:
        raise ValueError(
            f"unknown master-data set {name!r}; expected one of {', '.join(DIMENSIONS)}"
        )
    return DIMENSIONS[name]
