"""Access to a directory of input tables and the bronze, silver and gold layers derived from it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.feeds import SALES, Feed
from tillflow.jobs.feed import FeedStream, bronze_job, quarantine_job
from tillflow.jobs.replay import REPLAY_SPECS
from tillflow.master.dimensions import COSTS, PRODUCTS, Dimension
from tillflow.master.lookups import MasterData, MasterDataAtLoad
from tillflow.session import repartition_small_scan, new_work_path
from tillflow.sources.drops import FeedSource, RecordTableSource
from tillflow.sources.tables import DataFolder
from tillflow.streaming.flows import StreamJob
from tillflow.streaming.store import Store


class Dataset:
    """Runs jobs on the raw tables, or builds the equivalent output as lazy batch DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = DataFolder(data_dir)

    def table(self, name: str) -> DataFrame:
        return self.folder[name].read(self.spark)

    def updates(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.updates_table)

    def history(self, dimension: Dimension) -> DataFrame:
        return dimension.history(self.updates(dimension))

    def master(self, feed: Feed) -> MasterData:
        """Return the master data used to validate a feed, with all updates applied."""
        return MasterData(
            self._products,
            self._costs if feed.checks_costs else None,
            self.table("safety_thresholds") if feed.checks_thresholds else None,
        )

    def master_at_load(self, feed: Feed) -> MasterData:
        products = PRODUCTS.known_history(self.updates(PRODUCTS))
        return MasterDataAtLoad(
            products,
            COSTS.known_history(self.updates(COSTS)) if feed.checks_costs else None,
        )

    def bronze(self, feed: Feed) -> DataFrame:
        return feed.bronze(self.table(feed.source_name))

    def lines(self, feed: Feed) -> DataFrame:
        return feed.lines(self._bronze_to_unpack(feed))

    def checked(self, feed: Feed, described: bool = False) -> DataFrame:
        """Enrich a feed's lines with master data. Product descriptions are large, so are joined only on request."""
        master = self.master(feed)
        return feed.check(
            self._bronze_to_unpack(feed),
            master if described else master.without_descriptions(),
        )

    def silver(self, feed: Feed, described: bool = False) -> DataFrame:
        silver = feed.silver(self.checked(feed, described))
        return silver if described else silver.drop("description")

    def gold(self, feed: Feed) -> DataFrame:
        return feed.gold(self.silver(feed))

    def last_load_date(self) -> dt.date:
        """Return the latest sales processing date, or today if there are no sales. Unaffected by misdated sales."""
        return (
            self.bronze(SALES).agg(F.max("processing_date")).first()[0]
            or dt.date.today()
        )

    def stream(self, feed: Feed, source: FeedSource | None = None) -> FeedStream:
        """Create a feed stream from ``source``, defaulting to the feed's input table."""
        source = source or RecordTableSource(self.folder[feed.source_name])
        return FeedStream(self.spark, feed, source, self.master)

    def output(self, label: str) -> str:
        """Return a new output path for a job's tables."""
        return new_work_path(self.spark, label)

    def run(
        self,
        job: Callable[[FeedStream, str], StreamJob],
        feed: Feed,
        source: FeedSource | None = None,
    ) -> Store:
        """Run a feed job, writing to a new output directory."""
        return job(self.stream(feed, source), self.output(feed.name)).run()

    def ingest(self, feed: Feed, source: FeedSource | None = None) -> DataFrame:
        """Ingest a feed into a new bronze table and return its rows, with load timestamps in London time only."""
        return (
            self.run(bronze_job, feed, source)
            .read(feed.bronze_table)
            .drop("arrived_at")
        )

    def replay(self, feed: Feed) -> DataFrame:
        """Quarantine rows using master data as of each load, then return those recovered by the latest master data."""
        historical_stream = replace(self.stream(feed), master=self.master_at_load)
        store = quarantine_job(historical_stream, self.output(feed.name)).run()
        replay_spec = REPLAY_SPECS[feed.name]
        return replay_spec.run(store, self.master(feed)).read(
            replay_spec.recovered_table
        )

    @cached_property
    def _products(self) -> DataFrame:
        return PRODUCTS.current(self.updates(PRODUCTS))

    @cached_property
    def _costs(self) -> DataFrame:
        return COSTS.current(self.updates(COSTS))

    def _bronze_to_unpack(self, feed: Feed) -> DataFrame:
        """Return bronze rows, repartitioning small scans only for sales, whose JSON is expensive to parse."""
        records = self.table(feed.source_name)
        return feed.bronze(
            repartition_small_scan(records) if feed is SALES else records
        )
