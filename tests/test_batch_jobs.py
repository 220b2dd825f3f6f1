"""Tests for the output and idempotency of batch jobs that run on stored tables."""

from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import parse_timestamp, day
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.odd_tables import DAYS
from tests.stops import SimulatedCrash, CrashBeforeMove
from tillflow.feeds import DELIVERIES, SALES
from tillflow.jobs import compaction, range_sketches
from tillflow.jobs.feed import feed_job
from tillflow.jobs.replay import REPLAY_SPECS
from tillflow.plans.dataset import Dataset
from tillflow.session import materialize
from tillflow.streaming.store import Store

ONE_DAY = DAYS[6]


@pytest.fixture(scope="module")
def data(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def sales_silver(data):
    return materialize(data.silver(SALES))


def test_rewriting_daily_sketches_overwrites_that_day(sales_silver, tmp_path):
    range_sketches.write_daily_sketches(sales_silver, str(tmp_path))
    store = range_sketches.write_daily_sketches(
        sales_silver.filter(col("transaction_date") == ONE_DAY), str(tmp_path)
    )
    assert (
        store.read(range_sketches.DAILY_SKETCHES).agg(F.sum("line_count")).first()[0]
        == sales_silver.count()
    )


def test_compaction_recovers_from_crash_and_clusters_each_file(
    spark, sales_silver, odd_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    table = SALES.silver_table
    sales_silver.repartition(3).write.partitionBy("transaction_date").parquet(
        store.folder(table)
    )

    def list_partition_files(partition_date) -> list[Path]:
        return list(
            tmp_path.glob(f"silver/transaction_date={partition_date}/*.parquet")
        )

    compaction.compact(store, table, since=ONE_DAY)
    assert [
        len(list_partition_files(partition_date))
        for partition_date in (DAYS[0], ONE_DAY, DAYS[-1])
    ] == [3, 1, 1]
    with pytest.raises(SimulatedCrash):
        compaction.compact(CrashBeforeMove(spark, store.path, 4), table)
    compaction.compact(store, table)
    assert_matches_sql(store.read(table), odd_dir, "sales_silver")
    daily_summary_sql = """SELECT transaction_date, count(*), count(DISTINCT store_id), count(DISTINCT product_id),
                        sum(total_amount)::BIGINT, 1 FROM sales_silver GROUP BY 1"""
    assert_same_rows(
        compaction.summarize_silver_sales_by_day(store),
        run_sql(odd_dir, daily_summary_sql),
    )
    for (file,) in map(list_partition_files, DAYS):
        clustering_keys = collect_rows(
            pq.ParquetFile(file).read(["store_id", "product_id"])
        )
        assert clustering_keys == sorted(clustering_keys)


@pytest.mark.parametrize("feed", [SALES, DELIVERIES], ids=["sales", "deliveries"])
def test_replay_moves_quarantined_rows_to_silver_and_gold_idempotently(
    data, odd_dir, tmp_path, feed
):
    store = feed_job(
        replace(data.stream(feed), master=data.master_at_load), str(tmp_path)
    ).run()
    replay_spec = REPLAY_SPECS[feed.name]
    silver_count, quarantine_count = (
        store.read(table).count()
        for table in (feed.silver_table, feed.quarantine_table)
    )
    recovered_rows = run_sql(
        odd_dir, f"SELECT * FROM {feed.name}_quarantine_replay"
    ).to_pylist()
    twice_rejected_rows = [
        row
        for row in recovered_rows
        if row.get("price_at_load") is not None
        and row["rejected_as"] == "PRODUCT_NOT_FOUND"
        and abs(row["unit_cost"] - row["price_at_load"]) > 0.01
    ]
    assert recovered_rows

    for _ in range(2):
        replay_spec.run(store, data.master(feed))
        assert store.read(replay_spec.recovered_table).count() == len(recovered_rows)
        assert store.read(feed.silver_table).count() == silver_count + len(
            recovered_rows
        )
        assert store.read(feed.quarantine_table).count() == quarantine_count - len(
            recovered_rows
        ) - len(twice_rejected_rows)
    assert_same_rows(
        store.read(feed.gold_table), feed.gold(store.read(feed.silver_table))
    )
