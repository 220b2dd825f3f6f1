"""A job's output directory, with a commit protocol that makes writes idempotent.

Spark can replay a micro-batch, and plain Parquet has no transactions, so each batch is first
written to a staging directory. A small manifest then records the directory moves needed to
publish it, and the moves are applied. A failure before the manifest exists leaves the tables
unchanged; after that, the next run completes the moves. Superseded partitions go to ``_replaced``.

    <store>/<table>/<partition>/*.parquet
    <store>/_checkpoints/<flow>     streaming checkpoint of each flow
    <store>/_flows/<flow>/<id>      ID of the checkpoint the flow has used
    <store>/_commits/{open,done}    commit manifests
    <store>/_replaced/<commit>      previous contents of overwritten partitions

A store supports only one writer process at a time.
"""

from __future__ import annotations

import json
import logging
import threading
import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillflow.streaming.files import HadoopFileSystem
from tillflow.streaming.tables import PARQUET_OPTIONS, Table

log = logging.getLogger(__name__)

# Default timeout for a reader waiting on another process's commit, and the config key that overrides it.
COMMIT_WAIT_SECONDS = 60
COMMIT_WAIT_SETTING = "spark.tillflow.commitWaitSeconds"

_POLL_SECONDS = 0.1
_RETIRE, _PUBLISH = "retire", "publish"
# Sentinel partition name that refers to the table's root directory.
_UNPARTITIONED = ""


class UnfinishedCommitError(RuntimeError):
    """The store has an incomplete commit; rerun its job to complete it."""


class PartitionLayoutError(ValueError):
    """A table's stored partition layout differs from its definition, e.g. after its bucket count changes."""


class Store:
    """The output tables of one job, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = HadoopFileSystem(spark, path)
        self._lock = threading.RLock()

    def folder(self, table: Table) -> str:
        return f"{self.path}/{table.name}"

    def keeps(self, table: Table) -> bool:
        """Return whether the table exists in this store, even if it is empty."""
        return self.files.exists(self.folder(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """A table's rows, or those of the given partitions; none if it has not been written yet.

        A commit that another process is making is waited for. One that does not end was left behind by a crash.
        """
        deadline = time.monotonic() + float(
            self.spark.conf.get(COMMIT_WAIT_SETTING, str(COMMIT_WAIT_SECONDS))
        )
        with self._lock:
            while open_commits := self.files.children(f"{self.path}/_commits/open"):
                if time.monotonic() >= deadline:
                    raise UnfinishedCommitError(
                        f"{self.path} is in the middle of commit {open_commits[0]}"
                    )
                time.sleep(_POLL_SECONDS)
            return _read_stored_table(self, self.spark, table, partitions)

    def stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a streaming DataFrame."""
        self.files.make_folder(self.folder(table))
        return self.spark.readStream.schema(table.columns).parquet(self.folder(table))

    def partitions(
        self, table: Table, candidates: Collection[str] | None = None
    ) -> list[str]:
        """List a table's existing partitions, optionally restricted to ``candidates``."""
        existing = _list_partitions(self.files, table, self.folder(table))
        return (
            existing
            if candidates is None
            else sorted(set(candidates).intersection(existing))
        )

    def flows(self) -> list[str]:
        """List the names of the flows that have written to this store."""
        return self.files.children(f"{self.path}/_flows")

    def commit(
        self,
        write_fn: Callable[[Commit], object],
        name: str | None = None,
        spark: SparkSession | None = None,
    ) -> None:
        """Atomically apply the changes staged by ``write_fn``. A commit with a ``name`` is applied only once."""
        name = name or f"run-{uuid.uuid4().hex}"
        with self._lock:
            self.recover()
            if self.files.exists(f"{self.path}/_commits/done/{name}"):
                log.info("%s: %s was committed before", self.path, name)
                return
            commit = Commit(self, spark or self.spark, name)
            try:
                write_fn(commit)
            except Exception:
                commit.remove_staging()
                raise
            finally:
                commit.release()
            manifest_path = f"{commit.staging}/moves.json"
            self.files.write_text(manifest_path, json.dumps(commit.moves))
            self.files.move(
                manifest_path, f"{self.path}/_commits/open/{name}.{_RETIRE}"
            )
            self.recover()
            commit.remove_staging()
            log.info("%s: committed %s", self.path, name)

    def recover(self) -> None:
        """Roll forward any open commit by applying the remaining moves in its manifest."""
        commits_dir = f"{self.path}/_commits"
        with self._lock:
            for entry in self.files.children(f"{commits_dir}/open"):
                name = entry.rpartition(".")[0]
                retire_path, publish_path = (
                    f"{commits_dir}/open/{name}.{phase}"
                    for phase in (_RETIRE, _PUBLISH)
                )
                self._make_moves(retire_path, _RETIRE, then=publish_path)
                self._make_moves(
                    publish_path, _PUBLISH, then=f"{commits_dir}/done/{name}"
                )

    def _make_moves(self, manifest_path: str, phase: str, then: str) -> None:
        if self.files.exists(manifest_path):
            moves = json.loads(self.files.read_text(manifest_path))[phase]
            self.files.move_all(
                [
                    (f"{self.path}/{source}", f"{self.path}/{target}")
                    for source, target in moves
                ]
            )
            self.files.move(manifest_path, then)


@dataclass(frozen=True)
class StagedWrite:
    """Data that a commit has staged but not yet published."""

    commit: Commit
    table: Table
    path: str

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.table.read(self.commit.spark, self.path, partitions)

    def partitions(self) -> list[str]:
        return _list_partitions(self.commit.store.files, self.table, self.path)


class Commit:
    """The staged changes of one batch. Each table may be modified once; different tables may be modified concurrently.

    Pass ``grouped=True`` to write already partitioned data without a shuffle; see :meth:`Table.write`.
    """

    def __init__(self, store: Store, spark: SparkSession, name: str):
        self.store = store
        self.spark = spark
        self.name = name
        self.staging = f"{store.path}/_staging/{uuid.uuid4().hex}"
        self.moves: dict[str, list[tuple[str, str]]] = {_RETIRE: [], _PUBLISH: []}
        self._cached: list[DataFrame] = []

    @property
    def batch_id(self) -> int:
        """The micro-batch ID. Only valid for streaming commits."""
        return int(self.name.rpartition("-")[2])

    def stored(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the pre-commit contents of a table or the given partitions."""
        return _read_stored_table(self.store, self.spark, table, partitions)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the commit ends, for reuse across several tables."""
        self._cached.append(df.persist())
        return df

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to files. Unlike :meth:`cache`, the result is stable even if the source changes."""
        path = f"{self.staging}/kept-{uuid.uuid4().hex}"
        df.write.options(**PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()

    def remove_staging(self) -> None:
        """Delete this commit's staging directory. Nothing else in a store is ever deleted."""
        self.store.files.remove(self.staging)

    def append(self, table: Table, df: DataFrame, grouped: bool = False) -> StagedWrite:
        staged = self._stage(table, df, grouped)
        self._publish(
            staged, staged.partitions() if self.store.keeps(table) else [_UNPARTITIONED]
        )
        return staged

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        grouped: bool = False,
    ) -> StagedWrite:
        """Overwrite the given partitions, or the whole table, with ``df``."""
        self._retire(table, self.store.partitions(table, partitions))
        return self.append(table, df, grouped)

    def upsert(
        self,
        table: Table,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        grouped: bool = False,
    ) -> None:
        """Upsert ``changes_df`` into a table, rewriting only the affected partitions.

        ``merge_fn(existing_df, changes_df)`` returns the new contents of existing partitions. Changes to
        new partitions are written without merging, so they must already be in the table's final form.
        """
        if not self.store.keeps(table):
            self.append(table, changes_df, grouped)
            return
        staged = self._stage(table, changes_df, grouped)
        affected = staged.partitions()
        if existing := self.store.partitions(table, affected):
            self.replace(
                table,
                merge_fn(self.stored(table, existing), staged.read(existing)),
                existing,
                grouped,
            )
        self._publish(staged, set(affected).difference(existing))

    def _stage(self, table: Table, df: DataFrame, grouped: bool) -> StagedWrite:
        staged = StagedWrite(
            self, table, f"{self.staging}/{table.name}-{uuid.uuid4().hex}"
        )
        table.write(df, staged.path, grouped)
        return staged

    def _publish(self, staged: StagedWrite, partitions: Collection[str]) -> None:
        source = staged.path.removeprefix(f"{self.store.path}/")
        self.moves[_PUBLISH] += [
            (_join_path(source, part), _join_path(staged.table.name, part))
            for part in partitions
        ]

    def _retire(self, table: Table, partitions: Collection[str]) -> None:
        folders = [_join_path(table.name, part) for part in partitions]
        self.moves[_RETIRE] += [
            (folder, f"_replaced/{self.name}/{folder}") for folder in folders
        ]


def _read_stored_table(
    store: Store, spark: SparkSession, table: Table, partitions: Collection[str] | None
) -> DataFrame:
    read_all = partitions is None and store.keeps(table)
    return table.read(
        spark,
        store.folder(table),
        None if read_all else store.partitions(table, partitions),
    )


def _list_partitions(fs: HadoopFileSystem, table: Table, path: str) -> list[str]:
    """List partition directories relative to ``path``. An unpartitioned table counts as one partition."""
    folders = [_UNPARTITIONED] if fs.exists(path) else []
    for level in table.levels:
        entries = [
            (folder, name)
            for folder in folders
            for name in fs.children(_join_path(path, folder))
        ]
        if unexpected := [
            name for _, name in entries if not name.startswith(f"{level.column}=")
        ]:
            raise PartitionLayoutError(
                f"{path} has the folder {unexpected[0]}, but is declared to be laid out by {level.column}"
            )
        folders = [_join_path(folder, name) for folder, name in entries]
    return folders


def _join_path(folder: str, partition: str) -> str:
    return "/".join(filter(None, (folder, partition)))
