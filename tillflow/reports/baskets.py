"""Market basket analysis. A basket is the set of products in one transaction's silver lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    product,
    size,
    struct,
    zeroifnull,
)

from tillflow.operators.components import connected_components
from tillflow.operators.itemsets import (
    Baskets,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from tillflow.operators.joins import lookup
from tillflow.reports.sales import BASKET_KEYS
from tillflow.session import materialize

# A frequent itemset appears in at least MIN_ITEMSET_SUPPORT baskets and at least 1 / ITEMSET_SUPPORT_DIVISOR of all baskets.
MIN_ITEMSET_SUPPORT = 10
ITEMSET_SUPPORT_DIVISOR = 5000
MAX_ITEMSET_SIZE = 4

# Two products are linked if they co-occur in at least MIN_LINK_SUPPORT baskets and in at least
# 1 / LINK_SUPPORT_DIVISOR of each product's baskets, with a lift of at least MIN_LINK_LIFT.
MIN_LINK_SUPPORT = 3
LINK_SUPPORT_DIVISOR = 20
MIN_LINK_LIFT = 2


def _build_baskets(silver: DataFrame) -> Baskets:
    return Baskets.of(
        silver.select(
            struct(*BASKET_KEYS).alias("basket"), col("product_id").alias("item")
        )
    )


def frequent_product_sets(silver: DataFrame) -> DataFrame:
    """Return frequent itemsets of two to four products, with their support and lift."""
    baskets = _build_baskets(silver)
    min_support = max(
        MIN_ITEMSET_SUPPORT, math.ceil(baskets.count / ITEMSET_SUPPORT_DIVISOR)
    )
    itemset_items = find_frequent_itemsets(
        baskets, min_support, MAX_ITEMSET_SIZE
    ).withColumn("item", explode("items"))
    support = col("baskets") / baskets.count
    return (
        lookup(
            itemset_items,
            baskets.items.filter(col("support") >= min_support),
            ["item"],
            "inner",
        )
        .groupBy(col("items").alias("products"), "baskets")
        .agg(product(col("support") / baskets.count).alias("by_chance"))
        .select(
            "products",
            size("products").alias("set_size"),
            "baskets",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )


def affinity_groups(silver: DataFrame) -> DataFrame:
    """Group sold products by connected component of the affinity graph. Unlinked products form singleton groups."""
    baskets = _build_baskets(silver)
    edges = materialize(_find_affinity_links(baskets))
    degrees = (
        edges.select(explode(array("low", "high")).alias("node"))
        .groupBy("node")
        .count()
    )
    nodes = degrees.join(connected_components(edges), "node")
    component_sizes = nodes.groupBy("component").agg(count("*").alias("members"))
    item_groups = lookup(
        nodes, component_sizes, ["component"], "inner"
    ).withColumnRenamed("node", "item")
    return baskets.items.join(item_groups, "item", "left").select(
        col("item").alias("product_id"),
        coalesce("component", "item").alias("group_id"),
        coalesce("members", lit(1)).alias("group_size"),
        zeroifnull("count").alias("link_count"),
    )


def _find_affinity_links(baskets: Baskets) -> DataFrame:
    pairs = find_frequent_pairs(
        baskets,
        greatest(lit(MIN_LINK_SUPPORT), ceil(col("support") / LINK_SUPPORT_DIVISOR)),
    )
    # Cast to decimal because multiplying two counts can overflow a long.
    pair_support, low_support, high_support = (
        col(name).cast("decimal(18,0)")
        for name in ("baskets", "low_support", "high_support")
    )
    return pairs.filter(
        pair_support * baskets.count >= low_support * high_support * MIN_LINK_LIFT
    ).select("low", "high")
