"""Data quality monitoring tables for a feed. Metrics are computed per batch and merged into the stored totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tillflow.feeds.base import Feed
from tillflow.functions import alias_columns, sum_columns
from tillflow.functions.dates import london_now, month_start, strict_date
from tillflow.operators.rules import count_violations, holds
from tillflow.streaming.store import Commit
from tillflow.streaming.tables import PartitionSpec, Table

_SUMMARY_KEYS = ("date_category", "invalidation_type", "reason")


@dataclass(frozen=True)
class Monitor:
    """A monitoring table and the function that merges rows with the same key."""

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def add(self, commit: Commit, metrics_df: DataFrame) -> None:
        commit.upsert(
            self.table,
            metrics_df,
            lambda existing_df, new_df: self.combine(existing_df.unionByName(new_df)),
        )


def build_invalid_summary(quarantine_df: DataFrame) -> DataFrame:
    """Summarize quarantined rows by date, violation type and reason.

    Distinct source files are tracked in a HyperLogLog sketch, so a group's size does not grow with the file count.
    """
    per_file_df = quarantine_df.groupBy(
        *_SUMMARY_KEYS, xxhash64("source_file").alias("file")
    ).agg(
        count("*").alias("invalid_count"),
        F.min("load_timestamp").alias("first_seen"),
        F.max("load_timestamp").alias("last_seen"),
    )
    return _aggregate_invalid_summary(per_file_df, hll_sketch_agg("file"))


def _aggregate_invalid_summary(df: DataFrame, sketch: Column) -> DataFrame:
    return (
        df.groupBy(*_SUMMARY_KEYS)
        .agg(
            *sum_columns("invalid_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            sketch.alias("file_sketch"),
        )
        .withColumn("affected_files", hll_sketch_estimate("file_sketch"))
    )


def compute_health_metrics(
    feed: Feed, silver_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Compute daily valid and invalid counts and success rates. A record that violates two rules counts twice."""
    valid = silver_df.select(
        *_health_count_columns(feed, feed.own_date(), valid=lit(1), invalid=lit(0))
    )
    invalid = quarantine_df.select(
        *_health_count_columns(feed, col("date_category"), valid=lit(0), invalid=lit(1))
    )
    return _compute_success_rates(valid.unionByName(invalid))


def compute_health_from_checked(feed: Feed, checked_df: DataFrame) -> DataFrame:
    """Single-pass equivalent of :func:`compute_health_metrics`, for when silver and quarantine are not stored."""
    validated_df = checked_df.withColumns(
        {
            "accepted": holds(feed.accepted()),
            "rejections": count_violations(feed.rules()),
        }
    )
    is_accepted = col("accepted")
    report_date = when(is_accepted, feed.own_date()).otherwise(feed.date_category())
    count_columns = _health_count_columns(
        feed, report_date, valid=is_accepted.cast("int"), invalid=col("rejections")
    )
    return _compute_success_rates(validated_df.select(*count_columns))


def _health_count_columns(
    feed: Feed, report_date: Column, valid: Column, invalid: Column
) -> list[Column]:
    category = when(report_date == "", feed.undated_category).otherwise(report_date)
    return alias_columns(
        date_category=category, valid_records=valid, invalid_records=invalid
    )


def _compute_success_rates(tallies: DataFrame) -> DataFrame:
    # Compute in integer basis points so that ties always round half up.
    basis_points = expr(
        "(20000 * valid_records + total_records) DIV (2 * total_records)"
    )
    return (
        tallies.groupBy("date_category")
        .agg(*sum_columns("valid_records", "invalid_records"))
        .withColumn("total_records", col("valid_records") + col("invalid_records"))
        .filter("total_records > 0")
        .withColumns({"success_rate": basis_points / 100, "refreshed_at": london_now()})
    )


def compute_expectation_counts(feed: Feed, df: DataFrame) -> DataFrame:
    """Count the checked and failed rows for each expectation."""
    counts = {
        name: alias_columns(rows_checked=count("*"), rows_failed=count_if(failed))
        for name, failed in _expectation_failures(feed)
    }
    return _aggregate_by_rule(df, counts)


def build_expectation_report(feed: Feed, checked_df: DataFrame) -> DataFrame:
    """Compute expectation counts for all line items and for those in silver, in a single pass."""
    in_silver = col("in_silver")
    # Silver rounds and replaces some values, so evaluate expectations both before and after enrichment.
    raw_failure_flags = {
        f"failed_{name}": failed for name, failed in _expectation_failures(feed)
    }
    lines_df = feed.enrich(
        checked_df.filter("is_line").withColumns(
            {"in_silver": holds(feed.accepted()), **raw_failure_flags}
        )
    )
    counts = {
        name: alias_columns(
            rows_checked=count("*"),
            rows_failed=count_if(f"failed_{name}"),
            silver_checked=count_if(in_silver),
            silver_failed=count_if(in_silver & failed),
        )
        for name, failed in _expectation_failures(feed)
    }
    return _aggregate_by_rule(lines_df, counts)


def _expectation_failures(feed: Feed) -> list[tuple[str, Column]]:
    """Return each expectation's name and failure predicate. A condition that evaluates to null counts as a failure."""
    return [
        (name, ~holds(expr(condition))) for name, condition in feed.expectations.items()
    ]


def _aggregate_by_rule(df: DataFrame, counts: Mapping[str, list[Column]]) -> DataFrame:
    rule_structs = [
        struct(lit(name).alias("rule_name"), *columns)
        for name, columns in counts.items()
    ]
    return df.agg(array(*rule_structs).alias("report")).select(inline("report"))


INVALID_SUMMARY = Monitor(
    Table(
        "invalid_summary",
        """date_category string, invalidation_type string, reason string, invalid_count bigint,
           first_seen timestamp_ntz, last_seen timestamp_ntz, affected_files bigint, file_sketch binary""",
        # Reasons can include prices, so this table grows with the feed. Partition it to avoid full rewrites.
        PartitionSpec(
            "month", derive=lambda: month_start(strict_date("date_category"))
        ),
        _SUMMARY_KEYS,
    ),
    lambda df: _aggregate_invalid_summary(df, hll_union_agg("file_sketch")),
)

HEALTH_METRICS = Monitor(
    Table(
        "health_metrics",
        """date_category string, valid_records bigint, invalid_records bigint, total_records bigint,
           success_rate double, refreshed_at timestamp_ntz""",
    ),
    _compute_success_rates,
)

EXPECTATIONS = Monitor(
    Table("expectations", "rule_name string, rows_checked bigint, rows_failed bigint"),
    lambda df: df.groupBy("rule_name").agg(*sum_columns("rows_checked", "rows_failed")),
)
