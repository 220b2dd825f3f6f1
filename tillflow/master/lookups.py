"""Enriches feed lines with master data for validation rules. The joins never drop or duplicate a line."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, when

from tillflow.master.dimensions import PRODUCTS
from tillflow.operators.intervals import join_as_of
from tillflow.operators.joins import broadcast_if_small, lookup, union_all
from tillflow.session import Materializer

# Maximum absolute difference allowed between a unit cost and the agreed supplier price.
PRICE_TOLERANCE = 0.01


def exceeds_price_tolerance(cost_col: str, price_col: str) -> Column:
    """Check whether the cost differs from the agreed price by more than the tolerance; null if either is null."""
    return F.abs(col(cost_col) - col(price_col)) > PRICE_TOLERANCE


def get_max_thresholds(thresholds: DataFrame) -> DataFrame:
    """Return the maximum safety stock threshold for each product and store."""
    return thresholds.groupBy("product_id", "store_id").agg(
        F.max("threshold_quantity").alias("threshold_quantity")
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class MasterData:
    """Current products and supplier costs (one row per product), plus safety stock thresholds.

    A feed only needs the tables it is validated against. Each lookup table is passed through ``keep``
    before the join, so a job that reuses the enriched lines can materialize it to avoid recomputation.
    """

    products: DataFrame
    costs: DataFrame | None = None
    thresholds: DataFrame | None = None
    keep: Materializer = _identity

    def without_descriptions(self) -> MasterData:
        """Return a copy with null product descriptions, for jobs that do not output them.

        Descriptions account for most of a catalogue's size, so a much larger one can be broadcast without them.
        """
        return replace(
            self,
            products=self.products.withColumn("description", lit(None).cast("string")),
        )

    def with_product(self, lines: DataFrame) -> DataFrame:
        """Add the ``product_known`` flag and the ``product`` struct."""
        return _join_products(lines, self.keep(self._listed()))

    def with_product_and_price(self, lines: DataFrame) -> DataFrame:
        """Add the product columns and the agreed ``supplier_price``, which is null unless the supplier matches."""
        # Both tables are keyed by product, so merging them first means the lines need one join instead of two.
        # Use a union rather than a join: the planner estimates a join's size as the product of its input
        # sizes, and so would never broadcast the result.
        combined = union_all(self._listed(), self._terms())
        agg_exprs = [
            first(name, ignorenulls=True).alias(name)
            for name in combined.columns
            if name != "product_id"
        ]
        return _resolve_supplier_price(
            _join_products(
                lines, self.keep(combined.groupBy("product_id").agg(*agg_exprs))
            )
        )

    def with_threshold(self, lines: DataFrame) -> DataFrame:
        """Add ``threshold_quantity``."""
        return lookup(
            lines,
            self.keep(get_max_thresholds(self.thresholds)),
            ["product_id", "store_id"],
        )

    def _listed(self) -> DataFrame:
        return self.products.withColumn("product_known", lit(True))

    def _terms(self) -> DataFrame:
        return self.costs.withColumnRenamed("supplier_id", "agreed_supplier_id")


class MasterDataAtLoad(MasterData):
    """Master data as of each line's load time; ``products`` and ``costs`` are ingestion-time histories."""

    def with_product(self, lines: DataFrame) -> DataFrame:
        return _flag_known_products(
            _join_as_of_load(lines, _nest_details(self._listed()))
        )

    def with_product_and_price(self, lines: DataFrame) -> DataFrame:
        return _resolve_supplier_price(
            _join_as_of_load(self.with_product(lines), self._terms())
        )


def _nest_details(products: DataFrame) -> DataFrame:
    """Nest the product attributes in a struct to avoid name collisions with feed columns."""
    return products.withColumn("product", struct(*PRODUCTS.values)).drop(
        *PRODUCTS.values
    )


def _join_products(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    return _flag_known_products(
        lookup(lines, broadcast_if_small(_nest_details(catalogue)), ["product_id"])
    )


def _join_as_of_load(lines: DataFrame, versions: DataFrame) -> DataFrame:
    return join_as_of(lines, versions, ["product_id"], "load_timestamp").drop(
        "start_at", "end_at"
    )


def _flag_known_products(lines: DataFrame) -> DataFrame:
    return lines.withColumn("product_known", col("product_known").isNotNull())


def _resolve_supplier_price(lines: DataFrame) -> DataFrame:
    agreed_price = when(
        col("supplier_id") == col("agreed_supplier_id"), col("supplier_price")
    )
    return lines.withColumn("supplier_price", agreed_price).drop("agreed_supplier_id")
