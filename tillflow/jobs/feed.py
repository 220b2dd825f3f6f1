"""Ingest a feed's incoming files into its bronze, silver, quarantine, gold and monitoring tables.

:func:`feed_job` maintains all of these tables. The other jobs each maintain a single table, for teams that need only one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds import monitors
from tillflow.feeds.base import Feed, AggregatedFeed
from tillflow.functions.schema import column_names
from tillflow.master.lookups import MasterData
from tillflow.operators.joins import broadcast_if_small, has_shuffle_join, lookup
from tillflow.session import (
    run_in_parallel,
    repartition_by_range,
    overridden,
    get_small_split_settings,
)
from tillflow.sources.drops import FeedSource
from tillflow.streaming.flows import BatchStep, Flow, StreamJob
from tillflow.streaming.store import Commit, Store
from tillflow.streaming.tables import Table

# Rolled-back source files, each paired with the file it duplicates. These are excluded from future loads.
WITHDRAWN_FILES = Table("withdrawn_files", "source_file string, repeats string")


@dataclass(frozen=True)
class FeedStream:
    """A feed, its source, and the master data used to validate it.

    ``master`` is called for every micro-batch so that a running job picks up master data changes.
    """

    spark: SparkSession
    feed: Feed
    source: FeedSource
    master: Callable[[Feed], MasterData]

    def narrowed(self, *extra_fields: str) -> FeedStream:
        """Return a stream that reads only the fields needed for validation, plus ``extra_fields``.

        Spark cannot prune columns across ``foreachBatch``. Product descriptions are also dropped, as no rule uses them.
        """
        source = self.source.narrowed({*self.feed.checked_fields, *extra_fields})
        return replace(
            self,
            source=source,
            master=lambda feed: self.master(feed).without_descriptions(),
        )

    def check(self, bronze: DataFrame) -> DataFrame:
        return self.feed.check(bronze, self.master(self.feed))

    def flow(self, step: BatchStep) -> Flow:
        """Build a flow that passes each batch's bronze rows to ``step``."""

        def ingest(batch: DataFrame, commit: Commit) -> None:
            step(self.feed.bronze(self.source.records(batch, commit)), commit)

        return Flow(self.feed.name, self.source.stream(self.spark), ingest)

    def accepted_flow(self, step: BatchStep) -> Flow:
        """Build a flow that passes each batch's valid lines to ``step``, reading only the fields needed for validation."""
        return self.narrowed().flow(
            lambda bronze, commit: step(
                self.check(bronze).filter(self.feed.accepted()), commit
            )
        )

    def job(self, output: str, step: BatchStep) -> StreamJob:
        return StreamJob(Store(self.spark, output), [self.flow(step)])


def feed_job(stream: FeedStream, output: str) -> StreamJob:
    """Build a job that writes all of a feed's tables under ``output``. One commit per batch keeps them consistent.

    Each layer is built from the files just written for the previous layer. Nothing is cached, so batch
    size is not limited by executor capacity, and losing an executor only requires retrying its running tasks.
    Records are shuffled by date once, for bronze. The much larger silver output is written by the tasks that explode it.
    """
    feed = stream.feed

    def process_batch(incoming: DataFrame, commit: Commit) -> None:
        with overridden(commit.spark, get_small_split_settings(commit.spark)):
            write_layers(incoming, commit)

    def write_layers(incoming: DataFrame, commit: Commit) -> None:
        if commit.store.keeps(WITHDRAWN_FILES):
            incoming = lookup(
                incoming,
                broadcast_if_small(commit.stored(WITHDRAWN_FILES)),
                ["source_file"],
                "left_anti",
            )
        bronze = commit.append(feed.bronze_table, incoming).read()
        # Materialize master data once so silver and quarantine use the same snapshot, even if it changes mid-batch.
        checked = feed.check(
            bronze,
            replace(
                stream.master(feed),
                keep=partial(_materialize_master_for_batch, commit, feed, bronze),
            ),
        )
        is_grouped_by_date = not has_shuffle_join(checked)
        if feed.checks_thresholds:
            # There are about as many thresholds as lines, so materialize the result to run this join only once.
            checked = commit.keep(checked)
        silver, quarantine = run_in_parallel(
            commit.spark,
            lambda: commit.append(
                feed.silver_table, feed.silver(checked), grouped=is_grouped_by_date
            ).read(),
            lambda: commit.append(
                feed.quarantine_table, feed.quarantine(checked, bronze, commit.keep)
            ).read(),
        )
        run_in_parallel(
            commit.spark,
            lambda: add_to_gold(commit, feed, silver),
            lambda: monitors.INVALID_SUMMARY.add(
                commit, monitors.build_invalid_summary(quarantine)
            ),
            lambda: monitors.HEALTH_METRICS.add(
                commit, monitors.compute_health_metrics(feed, silver, quarantine)
            ),
            lambda: monitors.EXPECTATIONS.add(
                commit, monitors.compute_expectation_counts(feed, silver)
            ),
        )

    return stream.job(output, process_batch)


def _materialize_master_for_batch(
    commit: Commit, feed: Feed, bronze: DataFrame, master_rows: DataFrame
) -> DataFrame:
    """Materialize master data for a batch. If the batch has fewer rows, filter to its join keys to shrink the broadcast."""
    snapshot = commit.keep(master_rows)
    if bronze.count() >= snapshot.count():
        return snapshot
    join_keys = [
        name for name in ("product_id", "store_id") if name in snapshot.columns
    ]
    batch_keys = feed.lines(bronze).select(*join_keys).distinct()
    return commit.keep(
        lookup(snapshot, batch_keys.hint("merge"), join_keys, "left_semi")
    )


def add_to_gold(commit: Commit, feed: Feed, silver: DataFrame) -> None:
    """Incrementally update the gold table from newly written silver rows.

    Aggregates are upserted, rewriting only the affected date partitions. Each row is aggregated and written in the same task.
    """
    if not isinstance(feed, AggregatedFeed):
        commit.append(feed.gold_table, feed.gold(silver), grouped=True)
        return

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return feed.merge_gold(
            repartition_by_range(existing.unionByName(updates), *feed.gold_keys)
        )

    commit.upsert(
        feed.gold_table,
        feed.gold(repartition_by_range(silver, *feed.gold_keys)),
        merge,
        grouped=True,
    )


def bronze_job(stream: FeedStream, output: str) -> StreamJob:
    """Build a job that writes raw records with their load time and source file. No master data is read."""
    return stream.job(
        output, lambda bronze, commit: commit.append(stream.feed.bronze_table, bronze)
    )


def silver_job(stream: FeedStream, output: str) -> StreamJob:
    """Build a job that writes valid lines enriched with master data."""

    def process_batch(bronze: DataFrame, commit: Commit) -> None:
        commit.append(
            stream.feed.silver_table, stream.feed.silver(stream.check(bronze))
        )

    return stream.job(output, process_batch)


def quarantine_job(stream: FeedStream, output: str) -> StreamJob:
    """Build a job that writes rejected records and lines with their failure type and reason."""

    def process_batch(bronze: DataFrame, commit: Commit) -> None:
        commit.append(
            stream.feed.quarantine_table,
            stream.feed.quarantine(stream.check(bronze), bronze, commit.keep),
        )

    return stream.narrowed(*column_names(stream.feed.quarantine_table.columns)).job(
        output, process_batch
    )


def invalid_summary_job(stream: FeedStream, output: str) -> StreamJob:
    """Build a job that maintains rejected row counts by date, failure type and reason."""

    def process_batch(bronze: DataFrame, commit: Commit) -> None:
        monitors.INVALID_SUMMARY.add(
            commit,
            monitors.build_invalid_summary(stream.feed.findings(stream.check(bronze))),
        )

    return stream.narrowed().job(output, process_batch)


def health_metrics_job(stream: FeedStream, output: str) -> StreamJob:
    """Build a job that maintains the daily validation success rate."""

    def process_batch(bronze: DataFrame, commit: Commit) -> None:
        monitors.HEALTH_METRICS.add(
            commit,
            monitors.compute_health_from_checked(stream.feed, stream.check(bronze)),
        )

    return stream.narrowed().job(output, process_batch)
