"""Exact frequent itemset mining that avoids collecting a large basket into one array or enumerating all its pairs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillflow.functions import sum_columns
from tillflow.operators.joins import broadcast_if_small, lookup, union_all
from tillflow.session import run_in_parallel, materialize

# Baskets with up to this many lines are collected into a single array, which bounds the cost per item.
MAX_SMALL_BASKET_SIZE = 32

_PAIR_COLUMNS = ["low", "high"]


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size into the two representations used for support counting."""

    count: int
    # One row per ``item``, with its basket count as ``support`` and its large-basket count as ``in_large``.
    items: DataFrame
    # One row per small basket, with its sorted items as ``tail``.
    small: DataFrame
    # One row per large basket and item, as ``basket, size, item``.
    large: DataFrame

    @classmethod
    def of(
        cls, lines: DataFrame, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
    ) -> Baskets:
        """Build from ``basket, item`` rows. Duplicate rows do not affect support counts."""
        lines = materialize(lines)
        sizes = lines.groupBy("basket").agg(F.count("*").alias("size"))
        large_ids = materialize(sizes.filter(col("size") > max_small_basket_size))
        sorted_items = sort_array(collect_set("item")).alias("tail")
        small_df = (
            lookup(lines, large_ids, ["basket"], "left_anti")
            .groupBy("basket")
            .agg(sorted_items)
            .drop("basket")
        )
        large_df = lookup(lines, large_ids, ["basket"], "inner").distinct()
        small_df, large_df = run_in_parallel(
            lines.sparkSession,
            partial(materialize, small_df),
            partial(materialize, large_df),
        )
        items = (
            union_all(
                small_df.select(explode("tail").alias("item")),
                large_df.select("item", "size"),
            )
            .groupBy("item")
            .agg(F.count("*").alias("support"), F.count("size").alias("in_large"))
        )
        return cls(
            small_df.count() + large_ids.count(), materialize(items), small_df, large_df
        )


def find_frequent_pairs(baskets: Baskets, min_support: Column) -> DataFrame:
    """Return the ``low, high`` pairs whose co-occurrence count (``baskets``) meets both items' minimum support.

    ``min_support`` may depend on an item's ``support``; both items' supports are also returned. Candidates
    come from the small baskets and the few large ones that pass :func:`_apply_prefix_filter`. Only candidates
    that can still reach the minimum support are then counted in the large baskets.
    """
    items = broadcast_if_small(
        materialize(
            baskets.items.withColumn("need", min_support).filter("support >= need")
        )
    )
    candidates = union_all(
        _extend_itemsets(_build_singleton_itemsets(baskets.small)).select(
            *_PAIR_COLUMNS, lit(1).alias("baskets")
        ),
        _generate_basket_pairs(_apply_prefix_filter(baskets.large, items)).withColumn(
            "baskets", lit(0)
        ),
    )
    for side in _PAIR_COLUMNS:
        stats = items.withColumnsRenamed(
            {
                name: side if name == "item" else f"{side}_{name}"
                for name in items.columns
            }
        )
        candidates = lookup(candidates, stats, [side], "inner")
    pair_min_support = greatest("low_need", "high_need")
    viable_pairs = materialize(
        candidates.filter(least("low_support", "high_support") >= pair_min_support)
        .groupBy(*candidates.drop("baskets").columns)
        .agg(*sum_columns("baskets"))
        .filter(
            col("baskets") + least("low_in_large", "high_in_large") >= pair_min_support
        )
    )
    return (
        viable_pairs.join(
            _count_shared_large_baskets(viable_pairs, baskets.large),
            _PAIR_COLUMNS,
            "left",
        )
        .withColumn("baskets", col("baskets") + zeroifnull("shared"))
        .filter(col("baskets") >= pair_min_support)
        .select(*_PAIR_COLUMNS, "baskets", "low_support", "high_support")
    )


def _apply_prefix_filter(large_df: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the basket-item rows needed to generate candidate pairs that co-occur only in large baskets.

    Besides its smallest basket, such a frequent pair must occur in ``need - 1`` others at least as large.
    Each item can therefore skip its ``need - 1`` largest baskets, so a single huge basket yields no candidates.
    """
    largest_first = Window.partitionBy("item").orderBy(desc("size"))
    sizes = (
        large_df.groupBy("item", "size")
        .count()
        .withColumn("as_large", F.sum("count").over(largest_first))
    )
    limits = (
        sizes.join(items, "item")
        .filter("as_large >= need")
        .groupBy("item")
        .agg(F.max("size").alias("size_limit"))
    )
    return lookup(
        large_df, limits, ["item"], "left_semi", where=expr("size <= size_limit")
    )


def _generate_basket_pairs(basket_items: DataFrame) -> DataFrame:
    low_items, high_items = (
        basket_items.select("basket", col("item").alias(side)) for side in _PAIR_COLUMNS
    )
    return lookup(
        low_items, high_items, ["basket"], "inner", where=expr("low < high")
    ).drop("basket")


def _count_shared_large_baskets(pairs: DataFrame, large_df: DataFrame) -> DataFrame:
    """Count the large baskets containing each pair, joining on the less frequent item first."""
    low_is_rarer = col("low_in_large") <= col("high_in_large")
    return (
        _find_shared_large_baskets(pairs, large_df, low_is_rarer)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _find_shared_large_baskets(
    pairs: DataFrame, large_df: DataFrame, join_low_first: Column
) -> DataFrame:
    """Return one ``low, high, basket`` row per pair and large basket that contains it."""
    first, second = (
        when(join_low_first, col(a)).otherwise(col(b))
        for a, b in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    )
    matches = lookup(
        pairs.select(*_PAIR_COLUMNS, first.alias("item"), second.alias("sought")),
        large_df,
        ["item"],
        "inner",
    )
    probe_df = matches.select(*_PAIR_COLUMNS, "basket", col("sought").alias("item"))
    return lookup(probe_df, large_df, ["basket", "item"], "left_semi").drop("item")


def find_frequent_itemsets(
    baskets: Baskets, min_support: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` sorted ``items`` that occur in at least ``min_support`` ``baskets``.

    Between iterations, a basket has one row per frequent itemset it contains, with a ``tail`` of later items that
    could extend the itemset. For large baskets, tails hold only items that form a frequent pair with the first item.
    """
    pairs = materialize(find_frequent_pairs(baskets, lit(min_support)))
    itemsets_by_size = [pairs.select(array(*_PAIR_COLUMNS).alias("items"), "baskets")]
    large_singletons = (
        _find_shared_large_baskets(
            pairs, baskets.large, col("low_support") <= col("high_support")
        )
        .groupBy("basket", "low")
        .agg(sort_array(collect_list("high")).alias("tail"))
        .select(array("low").alias("items"), "tail")
    )
    prefixes = lookup(
        _extend_itemsets(
            _build_singleton_itemsets(baskets.small).unionByName(large_singletons)
        ),
        pairs,
        _PAIR_COLUMNS,
        "left_semi",
    )
    for _ in range(2, max_size):
        candidates = lookup(
            _extend_itemsets(prefixes), pairs, _PAIR_COLUMNS, "left_semi"
        )
        counts = candidates.groupBy("items").agg(F.count("*").alias("baskets"))
        itemsets_by_size.append(
            materialize(counts.filter(col("baskets") >= min_support))
        )
        prefixes = lookup(candidates, itemsets_by_size[-1], ["items"], "left_semi")
    return union_all(*itemsets_by_size)


def _build_singleton_itemsets(small_df: DataFrame) -> DataFrame:
    return _explode_tail(small_df).select(array("high").alias("items"), "tail")


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset by one item, with one row per tail item. ``low, high`` are the result's last two items."""
    extended_items = array_append("items", col("high")).alias("items")
    return _explode_tail(prefixes).select(
        extended_items, element_at("items", -1).alias("low"), "high", "tail"
    )


def _explode_tail(df: DataFrame) -> DataFrame:
    """Explode ``tail`` into one row per item (``high``), with the items after it as the new tail."""
    exploded_df = df.drop("high").select(
        "*", posexplode("tail").alias("position", "high")
    )
    return exploded_df.withColumn(
        "tail", F.slice("tail", col("position") + 2, size("tail"))
    )
