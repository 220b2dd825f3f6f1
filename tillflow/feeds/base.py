"""Base classes and helpers shared by all feeds.

Bronze records are exploded into line items and left-joined to master data to produce *checked*
rows. Silver, quarantine and the dropped-records report are all filters over those rows, so no
rule needs its own scan or join. Every step is a DataFrame transformation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer, when

from tillflow.functions.dates import london_time
from tillflow.functions.schema import conform_to_schema
from tillflow.functions.text import extract_folder_date
from tillflow.master.lookups import MasterData
from tillflow.operators import rules
from tillflow.operators.joins import union_all
from tillflow.session import Materializer, materialize
from tillflow.streaming.tables import Table

VALIDATION_ERROR_COLUMNS = (
    "invalidation_type string, reason string, date_category string"
)


def explode_lines(df: DataFrame, array_column: str) -> DataFrame:
    """Explode ``array_column`` into one ``line`` per row; a null or empty array yields one row with a null ``line``."""
    elements = posexplode_outer(array_column).alias("position", "line")
    exploded_df = df.withColumn("has_list", col(array_column).isNotNull()).select(
        "*", elements
    )
    flags = {
        "is_line": col("position").isNotNull(),
        "is_first": coalesce("position", lit(0)) == 0,
    }
    return exploded_df.withColumns(flags).drop(array_column, "position")


class Feed(ABC):
    """Table definitions and validation rules for one feed.

    Every record has at least one checked row. ``is_first`` is true on exactly one of them, and
    ``is_line`` is false on the placeholder row for a record with no line items.
    """

    name: ClassVar[str]
    # Name of the feed's landing folder and of its table in a data folder.
    source_name: ClassVar[str]
    record_id: ClassVar[str]
    bronze_table: ClassVar[Table]
    silver_table: ClassVar[Table]
    quarantine_table: ClassVar[Table]
    gold_table: ClassVar[Table]
    # Name of the quantity column in the gold table.
    gold_quantity: ClassVar[str]
    # Record fields, including nested ones, read by ``unpack`` and the validation rules.
    checked_fields: ClassVar[tuple[str, ...]]
    # Master data that the rules require in addition to products.
    checks_costs: ClassVar[bool] = False
    checks_thresholds: ClassVar[bool] = False
    # Warn-only SQL conditions, keyed by name. Failures are counted but never drop a row.
    expectations: ClassVar[Mapping[str, str]]
    # Health metrics label for rows whose date cannot be determined.
    undated_category: ClassVar[str] = "UNKNOWN"

    def bronze(self, raw_df: DataFrame) -> DataFrame:
        """Add the load timestamp and processing date, in London time, to the raw records."""
        return raw_df.withColumn(
            "load_timestamp", london_time("arrived_at")
        ).withColumn("processing_date", col("load_timestamp").cast("date"))

    @abstractmethod
    def unpack(self, bronze_df: DataFrame) -> DataFrame:
        """Return one row per line item, plus a placeholder row for each record that has none."""

    @abstractmethod
    def look_up(self, lines_df: DataFrame, master: MasterData) -> DataFrame:
        """Join the master data required by the feed's validation rules."""

    @abstractmethod
    def accepted(self) -> Column:
        """Return the predicate that selects checked rows for silver."""

    @abstractmethod
    def rules(self) -> list[rules.Rule]:
        """Return the validation rules that can quarantine a checked row."""

    @abstractmethod
    def enrich(self, checked_df: DataFrame) -> DataFrame:
        """Derive the silver column values for checked rows."""

    @abstractmethod
    def own_date(self) -> Column:
        """Return the row's business date as a string."""

    @abstractmethod
    def loss_cause(self) -> Column:
        """Return why a checked row that is neither accepted nor rejected was dropped, or null if nothing was lost."""

    @abstractmethod
    def gold(self, silver_df: DataFrame) -> DataFrame:
        """Build gold rows from the given silver rows."""

    def lines(self, bronze_df: DataFrame) -> DataFrame:
        return self.unpack(bronze_df).filter("is_line")

    def check(self, bronze_df: DataFrame, master: MasterData) -> DataFrame:
        return self.look_up(self.unpack(bronze_df), master)

    def silver(self, checked_df: DataFrame) -> DataFrame:
        return conform_to_schema(
            self.enrich(checked_df.filter(self.accepted())), self.silver_table.columns
        )

    def findings(self, checked_df: DataFrame) -> DataFrame:
        """Return one row per checked row and violated rule."""
        return rules.findings(checked_df, self.rules()).withColumn(
            "date_category", self.date_category()
        )

    def quarantine(
        self,
        checked_df: DataFrame,
        bronze_df: DataFrame,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Return violations in the quarantine schema. ``bronze_df`` can supply fields too large to repeat per line."""
        return conform_to_schema(
            self.findings(checked_df), self.quarantine_table.columns
        )

    def date_category(self) -> Column:
        """Return a rejected row's reporting date: its business date, falling back to its folder date, then ''."""
        business_date = self.own_date()
        return when(~business_date.isin("", "-"), business_date).otherwise(
            extract_folder_date("source_file", self.source_name)
        )

    def unaccounted(self, checked_df: DataFrame) -> DataFrame:
        """Return the records and line items that reach neither silver nor quarantine, with the cause."""
        is_dropped = ~rules.holds(self.accepted()) & (
            rules.count_violations(self.rules()) == 0
        )
        return (
            checked_df.filter(is_dropped)
            .select(
                lit(self.name).alias("feed"),
                self.loss_cause().alias("cause"),
                col(self.record_id).alias("record_id"),
                "store_id",
                "product_id",
                "source_file",
            )
            .filter("cause IS NOT NULL")
        )


class AggregatedFeed(Feed):
    """A feed whose gold table aggregates silver. Late-arriving rows update their day's totals and are never dropped."""

    gold_keys: ClassVar[tuple[str, ...]]
    # Maps each gold measure to the silver column that it sums.
    gold_totals: ClassVar[Mapping[str, str]]

    def gold(self, silver_df: DataFrame) -> DataFrame:
        return self._total(silver_df, self.gold_totals)

    def gold_per_load(self, silver_df: DataFrame) -> DataFrame:
        """Aggregate silver rows by the gold keys and ``processing_date``."""
        return self._total(
            silver_df, self.gold_totals, col("processing_date").alias("load")
        ).drop("load")

    def merge_gold(self, *gold_dfs: DataFrame) -> DataFrame:
        """Merge partial aggregates into one gold row per key."""
        return self._total(
            union_all(*gold_dfs), {measure: measure for measure in self.gold_totals}
        )

    def _total(
        self, df: DataFrame, measures: Mapping[str, str], *extra_keys: Column
    ) -> DataFrame:
        return df.groupBy(*self.gold_keys, *extra_keys).agg(
            *(F.sum(column).alias(measure) for measure, column in measures.items()),
            F.max("load_timestamp").alias("load_timestamp"),
            F.max("processing_date").alias("processing_date"),
        )
