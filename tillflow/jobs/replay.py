"""Reprocess rows that were quarantined only because the master data was stale at load time.

A replay runs against a feed job's output directory. In a single commit, it moves rows that now pass validation
from quarantine to silver, adds them to gold if that table exists, and records them in ``recovered``.
Replays are therefore idempotent. Monitoring tables are not updated and still reflect the original loads.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillflow.feeds import DELIVERIES, SALES, Feed, sales
from tillflow.jobs.feed import add_to_gold
from tillflow.master.lookups import MasterData
from tillflow.operators.rules import holds
from tillflow.session import run_in_parallel
from tillflow.streaming.store import Commit, Store
from tillflow.streaming.tables import Table


@dataclass(frozen=True)
class ReplaySpec:
    """Defines which of a feed's validation failures can be resolved by updated master data."""

    feed: Feed
    curable_types: tuple[str, ...]
    # Converts quarantine rows to the schema expected by the feed's lookups.
    as_lines: Callable[[DataFrame], DataFrame]
    # SQL predicate for deduplication: matches exactly one recoverable quarantine row per record.
    stands_for_record: str = "true"
    # Columns included in ``recovered`` in addition to the silver columns.
    audit_columns: str = "rejected_as string"

    @property
    def recovered_table(self) -> Table:
        silver = self.feed.silver_table
        return replace(
            silver, name="recovered", columns=f"{silver.columns}, {self.audit_columns}"
        )

    def run(self, store: Store, master: MasterData) -> Store:
        store.commit(partial(self._recover, master))
        return store

    def _recover(self, master: MasterData, commit: Commit) -> None:
        feed = self.feed
        quarantine = self.feed.quarantine_table
        recoverable = self._recheck(commit.stored(quarantine), master).filter(
            f"cured AND ({self.stands_for_record})"
        )
        lines = feed.enrich(recoverable).withColumn(
            "rejected_as", col("invalidation_type")
        )
        staged = commit.append(self.recovered_table, lines)
        partitions = staged.partitions()
        if not partitions:
            return
        recovered = staged.read()
        remaining = (
            self._recheck(commit.stored(quarantine, partitions), master)
            .filter("NOT cured")
            .select("as_stored.*")
        )
        writes = [
            partial(commit.append, feed.silver_table, recovered),
            partial(commit.replace, quarantine, remaining, partitions),
        ]
        if commit.store.keeps(feed.gold_table):
            writes.append(partial(add_to_gold, commit, feed, recovered))
        run_in_parallel(commit.spark, *writes)

    def _recheck(self, rejected: DataFrame, master: MasterData) -> DataFrame:
        """Revalidate quarantine rows. ``cured`` flags recoverable rows and ``as_stored`` holds the original row."""
        lines = self.as_lines(
            rejected.withColumn("as_stored", struct(*rejected.columns))
        )
        is_recoverable = col("invalidation_type").isin(*self.curable_types) & holds(
            self.feed.accepted()
        )
        return self.feed.look_up(lines, master).withColumn("cured", is_recoverable)


def _preserve_load_time_lookups(rejected: DataFrame) -> DataFrame:
    return rejected.withColumnsRenamed(
        {"product_known": "known_at_load", "supplier_price": "price_at_load"}
    )


REPLAY_SPECS = {
    SALES.name: ReplaySpec(SALES, ("PRODUCT_NOT_FOUND",), sales.with_amount),
    # A delivery can be quarantined for a missing product, a stale supplier price, or both.
    DELIVERIES.name: ReplaySpec(
        DELIVERIES,
        ("PRODUCT_NOT_FOUND", "SUPPLIER_PRICE_MISMATCH"),
        _preserve_load_time_lookups,
        stands_for_record="invalidation_type = 'PRODUCT_NOT_FOUND' OR known_at_load",
        audit_columns="rejected_as string, price_at_load double",
    ),
}
