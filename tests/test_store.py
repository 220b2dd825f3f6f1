from __future__ import annotations

import shutil
import threading
import shutil
from itertools import count

import pytest

from tests.builders import day, make_dataframe, make_sale, write_tables
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash, CrashBeforeMove
from tillflow.functions import sum_columns
from tillflow.feeds import SALES
from tillflow.jobs.feed import bronze_job
from tillflow.plans.dataset import Dataset
from tillflow.session import overridden
from tillflow.streaming.flows import LostCheckpointError
from tillflow.streaming.store import (
    COMMIT_WAIT_SETTING,
    Commit,
    Store,
    UnfinishedCommitError,
)
from tillflow.streaming.tables import PartitionSpec, Table

COLUMNS = "day date, amount bigint"
LOG, TOTALS = (Table(name, COLUMNS, PartitionSpec("day")) for name in ("log", "totals"))
MONDAY = day("2024-10-14")
TUESDAY = day("2024-10-15")
FIRST = [(MONDAY, 1), (None, 2)]
SECOND = [(None, 10), (TUESDAY, 20)]


def make_batch_writer(rows: list[tuple]):
    def write_batch(commit: Commit) -> None:
        batch_df = make_dataframe(commit.spark, COLUMNS, rows)
        commit.append(LOG, batch_df)
        commit.upsert(
            TOTALS,
            batch_df,
            lambda existing_df, new_df: existing_df.union(new_df)
            .groupBy("day")
            .agg(*sum_columns("amount")),
        )

    return write_batch


@pytest.fixture
def store(spark, tmp_path) -> Store:
    seeded_store = Store(spark, str(tmp_path / "store"))
    seeded_store.commit(make_batch_writer(FIRST), "first")
    return seeded_store


def assert_has_both_batches(store: Store) -> None:
    assert_same_rows(store.read(LOG), FIRST + SECOND)
    assert_same_rows(store.read(TOTALS), [(MONDAY, 1), (None, 12), (TUESDAY, 20)])


def test_next_run_recovers_from_crash_before_any_move(spark, store, tmp_path):
    for move_number in count():
        path = str(shutil.copytree(store.path, tmp_path / str(move_number)))
        try:
            CrashBeforeMove(spark, path, move_number).commit(
                make_batch_writer(SECOND), "second"
            )
        except SimulatedCrash:
            resumed_store = Store(spark, path)
            resumed_store.commit(make_batch_writer(SECOND), "second")
            assert_has_both_batches(resumed_store)
        else:
            break
    assert move_number > 5


def test_read_waits_for_unfinished_commit_until_timeout(spark, store):
    with pytest.raises(SimulatedCrash):
        CrashBeforeMove(spark, store.path).commit(make_batch_writer(SECOND))
    with overridden(spark, {COMMIT_WAIT_SETTING: "0.2"}), pytest.raises(
        UnfinishedCommitError
    ):
        store.read(TOTALS)
    threading.Timer(0.5, Store(spark, store.path).recover).start()
    assert_has_both_batches(store)


def test_existing_tables_reject_batches_when_checkpoint_is_missing(spark, tmp_path):
    stream = Dataset(spark, write_tables(tmp_path, daily_sales=[make_sale()])).stream(
        SALES
    )
    bronze_job(stream, f"{tmp_path}/original").run()
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(LostCheckpointError):
        bronze_job(stream, f"{tmp_path}/copy").run()


def test_failed_batch_rolls_back_without_orphan_files(store, tmp_path):
    def write_then_crash(commit: Commit) -> None:
        make_batch_writer(SECOND)(commit)
        raise SimulatedCrash

    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(SimulatedCrash):
        store.commit(write_then_crash)
    assert set(tmp_path.rglob("*")) == paths_before


def test_upsert_rewrites_only_affected_partitions_and_retains_replaced_files(
    store, tmp_path
):
    original_files = {file.name for file in tmp_path.glob("store/totals/*/*.parquet")}
    unaffected_files = set(tmp_path.glob(f"store/totals/day={MONDAY}/*"))
    store.commit(make_batch_writer(SECOND), "second")
    replaced_files = [
        file.name for file in tmp_path.glob("store/_replaced/second/totals/*/*.parquet")
    ]
    assert set(tmp_path.glob(f"store/totals/day={MONDAY}/*")) == unaffected_files
    assert len(replaced_files) == 1 and replaced_files[0] in original_files


def test_tables_are_plain_parquet(spark, store):
    assert_same_rows(
        spark.read.parquet(store.folder(LOG)).select("day", "amount"), FIRST
    )
