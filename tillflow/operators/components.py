"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Even long chains converge in
a few iterations, and a node's neighbours are only aggregated to their minimum, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tillflow.operators.joins import lookup
from tillflow.session import Materializer, materialize, scratch_tables


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return ``node, component`` for every node in ``edges``, given as ``low, high`` with ``low < high``.

    A component's ID is its minimum node. ``materializer`` stores the result; intermediate tables are dropped.
    """
    edges = edges.select("low", "high")
    with scratch_tables(edges.sparkSession) as materialize_scratch:
        while True:
            edges = materialize_scratch(_small_star(_large_star(edges)))
            if _is_star_forest(edges):
                roots = edges.selectExpr("low AS node", "low AS component").distinct()
                return materializer(
                    edges.selectExpr("high AS node", "low AS component").unionByName(
                        roots
                    )
                )


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup(edges, _get_min_neighbours(edges, "low"), ["low"])
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _get_min_neighbours(edges, "high"), ["high"], "inner")
    return joined.select(col("least").alias("low"), new_high.alias("high")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, low, false, high, true) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or("is_high").alias("has_lesser")
    )
    return nodes.filter("has_lesser AND edges > 1").isEmpty()
