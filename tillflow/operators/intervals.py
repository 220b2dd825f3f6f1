"""Temporal joins against SCD Type 2 histories, valid from ``start_at`` until ``end_at`` (exclusive, null if current).

A plain equi-join compares each row with every version of its key. That is the cheapest plan when keys have few
versions, but quadratic for a key with many. The timeline of such a skewed key is therefore split into time buckets, and
the bucket ID (``_cell``) is added to the join key. Bucket boundaries are sampled from the versions' start times, so
buckets are balanced for any distribution and each version falls in exactly one. As in a skip list, a row's bucket is
found through successively denser samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    transform,
    when,
    xxhash64,
)

from tillflow.functions import ColumnOrName, as_column
from tillflow.operators.joins import broadcast_if_small, lookup
from tillflow.session import materialize

SKEWED_KEY_VERSION_THRESHOLD = 64

# Average number of versions per leaf bucket, and of child buckets per parent bucket.
_FAN_OUT = 16


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], timestamp_col: ColumnOrName
) -> DataFrame:
    """Left join each row to the version of its key that is valid at ``timestamp_col``.

    Versions of a key must not overlap, so that each row matches at most one.
    """
    versions = materialize(versions)
    buckets = TimeBuckets.of(versions, keys)
    df = buckets.locate(df.withColumn("_at", as_column(timestamp_col)), "_at")
    is_effective = expr("start_at <= _at AND (end_at IS NULL OR _at < end_at)")
    bucketed_versions = broadcast_if_small(buckets.locate(versions, "start_at"))
    return lookup(df, bucketed_versions, [*keys, "_cell"], where=is_effective).drop(
        "_at", "_cell"
    )


def join_overlapping(
    periods: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each period to the overlapping versions of its key, with the intersection as ``start_at``/``end_at``.

    Periods of a key may overlap one another; its versions must not.
    """
    versions = materialize(versions)
    buckets = TimeBuckets.of(versions, keys)
    bucketed_versions = buckets.locate(versions, "start_at").withColumnsRenamed(
        {"start_at": "_start", "end_at": "_end"}
    )
    overlaps = expr(
        "(end_at IS NULL OR _start < end_at) AND (_end IS NULL OR start_at < _end)"
    )
    return (
        lookup(
            buckets.cover(periods),
            broadcast_if_small(bucketed_versions),
            [*keys, "_cell"],
            "inner",
            where=overlaps,
        )
        .withColumns(
            {
                "start_at": greatest("start_at", "_start"),
                "end_at": least("end_at", "_end"),
            }
        )
        .drop("_start", "_end", "_cell")
    )


@dataclass(frozen=True)
class TimeBuckets:
    """Hierarchical time buckets for skewed keys. Each level holds the boundaries (``_cuts``) per parent ``_cell``."""

    keys: Sequence[str]
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, versions: DataFrame, keys: Sequence[str]) -> TimeBuckets:
        skewed_keys = (
            versions.groupBy(*keys)
            .count()
            .filter(col("count") > SKEWED_KEY_VERSION_THRESHOLD)
        )
        max_versions = (
            skewed_keys.agg(F.max("count")).first()[0] or SKEWED_KEY_VERSION_THRESHOLD
        )
        start_times = lookup(
            versions.select(*keys, "start_at"), skewed_keys, keys, "left_semi"
        )
        buckets = cls(keys)
        for depth in range(
            math.ceil(math.log(max_versions / SKEWED_KEY_VERSION_THRESHOLD, _FAN_OUT)),
            0,
            -1,
        ):
            sample = buckets.locate(
                start_times.filter(xxhash64("start_at") % _FAN_OUT**depth == 0),
                "start_at",
            )
            boundaries = sample.groupBy(*keys, "_cell").agg(
                collect_set("start_at").alias("_cuts")
            )
            buckets = cls(
                keys, (*buckets.levels, broadcast_if_small(materialize(boundaries)))
            )
        return buckets

    def locate(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add the ID of the bucket containing ``timestamp_col`` as ``_cell``."""
        return self._descend(df, _get_bucket_id(timestamp_col))

    def cover(self, periods: DataFrame) -> DataFrame:
        """Explode each period into one row per bucket (``_cell``) that it overlaps."""
        inner_boundaries = expr(
            "filter(_cuts, cut -> cut > start_at AND (end_at IS NULL OR cut < end_at))"
        )
        later_buckets = coalesce(
            transform(inner_boundaries, lambda boundary: xxhash64(boundary)), array()
        )
        return self._descend(
            periods,
            explode(array_union(later_buckets, array(_get_bucket_id("start_at")))),
        )

    def _descend(self, df: DataFrame, child_bucket_id: Column) -> DataFrame:
        df = df.withColumn("_cell", lit(0).cast("long"))
        for boundaries in self.levels:
            df = (
                lookup(df, boundaries, [*self.keys, "_cell"])
                .withColumn("_cell", child_bucket_id)
                .drop("_cuts")
            )
        return df


def _get_bucket_id(timestamp_col: str) -> Column:
    """Return the hash of the bucket's lower boundary as its ID. The first child bucket inherits its parent's ID."""
    lower_boundary = array_max(
        F.filter("_cuts", lambda boundary: boundary <= col(timestamp_col))
    )
    return when(
        array_min("_cuts") <= col(timestamp_col), xxhash64(lower_boundary)
    ).otherwise(col("_cell"))
