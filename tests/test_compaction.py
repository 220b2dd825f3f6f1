from __future__ import annotations

from tests.builders import day, make_dataframe
from tests.compare import assert_same_rows
from tillflow.jobs.compaction import compact
from tillflow.streaming.store import Store
from tillflow.streaming.tables import PartitionSpec, Table

LOG_TABLE = Table("log", "day date, amount bigint", PartitionSpec("day"), ("amount",))
MONDAY = day("2024-10-14")
TUESDAY = day("2024-10-15")


def test_compacts_partitions_by_size_in_separate_tasks_without_shuffle(
    spark, tmp_path, write_plans
):
    rows = [(MONDAY, amount) for amount in range(5000)] + [
        (TUESDAY, 1),
        (None, None),
    ] * 4
    store = Store(spark, str(tmp_path))
    make_dataframe(spark, LOG_TABLE.columns, rows).repartition(6).write.partitionBy(
        "day"
    ).parquet(store.folder(LOG_TABLE))
    monday_bytes = sum(
        file.stat().st_size for file in tmp_path.glob(f"log/day={MONDAY}/*.parquet")
    )
    compact(store, LOG_TABLE, file_bytes=monday_bytes * 2 // 3)
    assert_same_rows(store.read(LOG_TABLE), rows)
    assert [
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in sorted(tmp_path.glob("log/day=*"))
    ] == [2, 1, 1]
    assert (
        len({file.name.split("-")[1] for file in tmp_path.glob("log/*/*.parquet")}) == 4
    )
    assert ["Exchange" in plan for plan in write_plans[LOG_TABLE.name]] == [False]
