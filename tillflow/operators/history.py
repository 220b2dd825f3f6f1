"""Builds slowly changing dimension (SCD Type 2) histories from unordered change records.

A change record holds a key, an effective time, and either a full new state or ``is_delete``.
To handle skew, no step collects all of a key's changes in one task: duplicates are reduced by partial
aggregation, and windows run first per key and day, then across days on a few rows per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DateType

from tillflow.operators.joins import union_all
from tillflow.operators.rules import all_not_null


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``order_cols``, which must be unique within a key. Null keys are kept.

    Each column is aggregated separately so that unused columns can be pruned from the scan.
    """
    sort_key = struct(*order_cols)
    latest_values = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def deduplicate_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Keep the last change by ``tiebreak_cols`` per key and effective time, dropping rows where either is null."""
    return get_latest_records(
        changes.filter(all_not_null(*keys, sequence_col)),
        [*keys, sequence_col],
        tiebreak_cols,
    )


def build_timeline(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    sequence_col: str,
) -> DataFrame:
    """Return each key's state transitions as ``keys, state, start_at, end_at``.

    ``changes`` must have at most one row per key and ``sequence_col``. ``state`` is a struct of ``value_cols``,
    or null for a delete. No-op updates and deletes of an absent key are dropped.
    """
    state = when(~col("is_delete"), struct(*value_cols))
    states = changes.select(
        *keys, state.alias("state"), col(sequence_col).alias("start_at")
    )
    if isinstance(states.schema["start_at"].dataType, DateType):
        key_window = Window.partitionBy(*keys).orderBy("start_at")
        return _drop_unchanged_states(states, key_window).withColumn(
            "end_at", lead("start_at").over(key_window)
        )

    day_window = Window.partitionBy(*keys, "_day").orderBy("start_at")
    daily_states = states.withColumn("_day", col("start_at").cast("date")).withColumn(
        "_rank", row_number().over(day_window)
    )
    daily_states = _drop_unchanged_states(daily_states, day_window, among="_rank > 1")
    daily_states = daily_states.withColumns(
        {
            "end_at": lead("start_at").over(day_window),
            "_rank": row_number().over(day_window),
        }
    )

    # Only a day's first row can still be a no-op, and only its last has no end_at. Move these to one cross-day
    # partition per key, with the second row in case the first is dropped; interior rows stay partitioned by day.
    interior_day = when((col("_rank") > 2) & col("end_at").isNotNull(), col("_day"))
    cross_day_window = Window.partitionBy(*keys, "_day").orderBy("start_at")
    transitions = _drop_unchanged_states(
        daily_states.withColumn("_day", interior_day),
        cross_day_window,
        among="_rank = 1",
    )
    end_at = coalesce("end_at", lead("start_at").over(cross_day_window))
    return transitions.select(*keys, "state", "start_at", end_at.alias("end_at"))


def _drop_unchanged_states(
    states: DataFrame, window: WindowSpec, among: str = "true"
) -> DataFrame:
    is_unchanged = col("state").eqNullSafe(lag("state").over(window)) & expr(among)
    return (
        states.withColumn("_repeats", is_unchanged)
        .filter("NOT _repeats")
        .drop("_repeats")
    )


def _states_to_versions(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    return states.filter("state IS NOT NULL").select(
        *keys, "state.*", "start_at", "end_at"
    )


def versions(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    sequence_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Build the history as ``keys, value_cols, start_at, end_at``; ``end_at`` is exclusive, or null if open."""
    projected = changes.select(
        *keys, *value_cols, sequence_col, *tiebreak_cols, "is_delete"
    )
    return _states_to_versions(
        build_timeline(
            deduplicate_changes(projected, keys, sequence_col, tiebreak_cols),
            keys,
            value_cols,
            sequence_col,
        ),
        keys,
    )


def build_known_versions(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    sequence_col: str,
    ingested_at_col: str,
) -> DataFrame:
    """Build the ingestion-time history of each key's latest known state, with the same columns as :func:`versions`.

    A change becomes known at ``ingested_at_col``, which must be unique within its key. It becomes the current
    state unless a change with a greater ``sequence_col`` was ingested earlier.
    """
    valid_changes = changes.filter(all_not_null(*keys, sequence_col)).withColumn(
        "_day", col(ingested_at_col).cast("date")
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_sequences = (
        valid_changes.groupBy(*keys, "_day")
        .agg(F.max(sequence_col).alias(sequence_col))
        .withColumn(sequence_col, F.max(sequence_col).over(prior_days_window))
    )
    running_window = Window.partitionBy(*keys, "_day").orderBy(
        col(ingested_at_col).asc_nulls_first()
    )
    in_order_changes = (
        union_all(
            valid_changes.select(
                *keys, *value_cols, sequence_col, ingested_at_col, "is_delete", "_day"
            ),
            prior_max_sequences,
        )
        .withColumn(
            "_leads", col(sequence_col) == F.max(sequence_col).over(running_window)
        )
        .filter(col("_leads") & col(ingested_at_col).isNotNull())
    )
    return _states_to_versions(
        build_timeline(in_order_changes, keys, value_cols, ingested_at_col), keys
    )
