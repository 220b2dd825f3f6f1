"""Test physical plan properties that matter at scale but are not visible in results on small inputs."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from tests.builders import (
    make_basket_json,
    make_landing_file,
    product,
    make_sale,
    write_tables,
)
from tillflow.feeds import FEEDS, ORDERS, SALES
from tillflow.jobs.feed import health_metrics_job
from tillflow.operators.components import connected_components
from tillflow.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_if_small, lookup
from tillflow.plans import orders, sales
from tillflow.plans.dataset import Dataset
from tillflow.session import (
    materialize,
    overridden,
    scratch_tables,
    repartition_small_scan,
    new_work_path,
)
from tillflow.sources.csv_files import SALES_CSV
from tillflow.sources.drops import CsvArchiveSource
from tillflow.sources.tables import DataFolder
from tillflow.streaming.store import Commit, Store
from tillflow.streaming.tables import PartitionSpec, Table

# These settings make Spark treat a few megabytes as a large input.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_skewed_dataframe(spark) -> DataFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(300_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    dimension_df = (
        spark.range(2000)
        .groupBy((col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("newest"))
    )
    with overridden(spark, LARGE_DATA_CONF):
        totals_df = (
            lookup(make_skewed_dataframe(spark), dimension_df, ["key"])
            .groupBy("key")
            .agg(count("newest"), F.max("payload"))
        )
        assert sum(row[1] for row in totals_df.collect()) == 300_000
        assert "skew=true" in plan_of(totals_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = Table(
        "rows",
        "key bigint, payload bigint",
        PartitionSpec("is_hot", "boolean", lambda: col("key") == 0),
    )
    with overridden(spark, LARGE_DATA_CONF):
        table.write(make_skewed_dataframe(spark), f"{tmp_path}/rows")
    assert len(list(tmp_path.glob("rows/is_hot=true/*.parquet"))) > 1


@pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)
def test_feed_rules_use_single_scan_without_forcing_broadcast(
    spark, small_dir, plan_of, feed
):
    with overridden(spark, LARGE_DATA_CONF):
        plan = plan_of(
            feed.findings(Dataset(spark, small_dir).checked(feed)), "formatted"
        )
    assert plan.count(f"{feed.source_name}.parquet") == 1
    assert "Broadcast" not in plan and "Python" not in plan


@pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)
def test_small_master_data_is_broadcast_to_avoid_shuffle(
    spark, small_dir, plan_of, feed
):
    plan = plan_of(Dataset(spark, small_dir).checked(feed))
    assert "LeftOuter, BuildRight" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "limit, join", [(3_000_000, "BroadcastHashJoin"), (2_000_000, "SortMergeJoin")]
)
def test_master_join_strategy_uses_measured_size_above_auto_broadcast_threshold(
    spark, tmp_path, plan_of, limit, join
):
    # Over 2 MB of text, which compresses to a fraction of that on disk.
    products = [
        product(product_id=f"P{index}", description="x" * 2000) for index in range(1000)
    ]
    dataset = Dataset(
        spark,
        write_tables(tmp_path, product_updates=products, daily_sales=[make_sale()]),
    )
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "100",
            BROADCAST_LIMIT_SETTING: str(limit),
        },
    ):
        assert join in plan_of(dataset.checked(SALES, described=True))
        for pruned_df in (
            dataset.silver(SALES),
            dataset.stream(SALES).narrowed().check(dataset.bronze(SALES)),
        ):
            assert "BroadcastHashJoin" in plan_of(pruned_df)


def test_dimension_at_auto_broadcast_threshold_is_broadcast(spark, plan_of):
    dimension_df = materialize(spark.range(1000))
    size_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in dimension_df.inputFiles()
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": str(size_bytes)}):
        assert "BroadcastHashJoin" in plan_of(
            lookup(spark.range(10**6), broadcast_if_small(dimension_df), ["id"])
        )


def test_large_baskets_are_shuffled_only_when_rejected(spark, tmp_path, plan_of):
    valid_basket, invalid_basket = (
        make_basket_json(*[("P1", 1, 5)] * 40, ("P1", quantity, 5))
        for quantity in (1, 0)
    )
    sales_records = [
        make_sale(product_details_json=basket)
        for basket in (valid_basket, invalid_basket)
    ]
    dataset = Dataset(
        spark,
        write_tables(tmp_path, product_updates=[product()], daily_sales=sales_records),
    )
    quarantine_df = SALES.quarantine(dataset.checked(SALES), dataset.bronze(SALES))
    join_to_scan_plan = (
        plan_of(quarantine_df).partition("LeftSemi")[2].partition("FileScan")[0]
    )
    assert "long_text" in join_to_scan_plan and "Exchange" not in join_to_scan_plan
    assert [row.product_details_json for row in quarantine_df.collect()] == [
        invalid_basket
    ]


def test_gold_plan_parses_basket_json_once(spark, small_dir, plan_of):
    assert plan_of(Dataset(spark, small_dir).gold(SALES)).count("from_json") == 1


def test_scans_prune_unused_columns(spark, small_dir, plan_of):
    gaps_plan = plan_of(sales.sales_feed_gaps(spark, small_dir), "formatted")
    assert (
        "ReadSchema: struct<transaction_date_time:string,store_id:string>" in gaps_plan
        and "IsNotNull(store_id)" in gaps_plan
    )
    headers_plan = plan_of(orders.orders_header_check(spark, small_dir), "formatted")
    assert "line_items:array<struct<total_cost:double>>" in headers_plan
    assert "description" not in plan_of(
        Dataset(spark, small_dir).gold(SALES), "formatted"
    )


def test_top_products_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        sales.top_products_by_store(spark, small_dir)
    )


def test_large_file_in_archive_table_is_parsed_by_multiple_tasks(spark, tmp_path):
    def make_sales_file(name: str, num_lines: int) -> dict:
        text = (
            SALES_CSV.header
            + f"\nT1;2024-10-01 10:00:00;S1;{'x' * 100};Card" * num_lines
        )
        return make_landing_file(f"/landing/daily_sales/{name}", text)

    data_folder = DataFolder(
        write_tables(
            tmp_path,
            feed_files=[make_sales_file("large", 100_000), make_sales_file("small", 5)],
        )
    )
    source = CsvArchiveSource(data_folder["feed_files"], SALES_CSV)
    rows_per_task = []

    def count_rows_per_task(commit: Commit) -> None:
        records_df = source.records(source.table.read(spark), commit)
        rows_per_task.extend(
            row["count"]
            for row in records_df.groupBy(spark_partition_id()).count().collect()
        )

    with overridden(spark, LARGE_DATA_CONF):
        Store(spark, f"{tmp_path}/store").commit(count_rows_per_task)
    assert sum(rows_per_task) == 100_005 and max(rows_per_task) < 50_000


def test_streaming_query_prunes_unused_columns(spark, small_dir, tmp_path, capsys):
    job = health_metrics_job(Dataset(spark, small_dir).stream(ORDERS), str(tmp_path))
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (query,) = job.start(every="0 seconds")
        try:
            query.processAllAvailable()
            query.explain()
        finally:
            query.stop()
    read_schema = capsys.readouterr().out.partition("ReadSchema")[2]
    assert "unit_cost" in read_schema and "arrived_at" in read_schema
    assert not any(
        name in read_schema
        for name in ("model_metadata", "store_inventory", "product_name", "total_cost")
    )


@pytest.mark.parametrize("splits", [1, 5])
def test_repartitions_only_scans_with_few_splits_and_preserves_rows(
    spark, monkeypatch, splits
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    result_df = repartition_small_scan(spark.range(100, numPartitions=splits))
    assert result_df.rdd.getNumPartitions() == {1: 8, 5: 5}[splits]
    assert sorted(row.id for row in result_df.collect()) == list(range(100))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        files = [
            Path(urlparse(file).path)
            for file in write_scratch(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_connected_components_leaves_only_result_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    components_df = connected_components(
        spark.range(12).selectExpr("id AS low", "id + 1 AS high")
    )
    assert len(set(checkpoint_dir.glob("*")) - paths_before) == 1
    assert sorted(components_df.collect()) == [(node, 0) for node in range(13)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_work_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(sparkContext=context, conf={}), "step")
