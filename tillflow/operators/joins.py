"""Join helpers, including the skew-aware lookup join used for all enrichment in the library."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, zeroifnull

# Default maximum size of a broadcast dimension in executor memory, and the config key that overrides it.
BROADCAST_LIMIT_BYTES = 256 * 2**20
BROADCAST_LIMIT_SETTING = "spark.tillflow.broadcastLimitBytes"
# Per-row overhead in a broadcast hash table, excluding column values.
_ROW_OVERHEAD_BYTES = 128


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``dimension`` on ``keys``, keeping hot keys in ``df`` eligible for AQE skew handling.

    This matters when the dimension is too large to broadcast. AQE splits a skewed partition only if both
    sides come directly from the join's own shuffle and no downstream operator relies on its partitioning,
    so a dimension grouped by the join key, or a later aggregation on it, silently disables the optimization.
    Adding a hash of the keys to the join condition gives the join its own partitioning.

    ``where`` is an additional join condition on the non-key columns of both sides. Null keys never match.
    """
    key_hash = F.hash(*keys)
    left = df.withColumn("_route", key_hash)
    right_names = {name: f"_matched_{name}" for name in (*keys, "_route")}
    right = dimension.withColumn("_route", key_hash).withColumnsRenamed(right_names)
    conditions = [
        col(name) == col(right_name) for name, right_name in right_names.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right, conditions, how).drop("_route", *right_names.values())


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the dimension's measured size is within the limit; otherwise leave it to a shuffle join.

    The planner estimates size from the source files, so it stops broadcasting long before a skewed
    partition is large enough for AQE to split. Only dimensions in that intermediate range are
    measured. No hint is added if the session has disabled automatic broadcast joins.
    """
    spark = dimension.sparkSession
    limit_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES))
    )
    auto_broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        str(dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if auto_broadcast_threshold // 2 < estimated_bytes <= auto_broadcast_threshold:
        # The hash column added by ``lookup`` could push the estimate over the auto-broadcast threshold.
        return broadcast(dimension)
    if not 0 <= auto_broadcast_threshold < estimated_bytes <= 4 * limit_bytes:
        return dimension
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    (measured_bytes,) = dimension.agg(zeroifnull(F.sum(row_bytes))).first()
    return broadcast(dimension) if measured_bytes <= limit_bytes else dimension


def has_shuffle_join(df: DataFrame) -> bool:
    """Return whether the physical plan contains a sort-merge or shuffled hash join."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of the two DataFrames. Neither input may contain duplicates."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )
