"""Streaming queries that commit each micro-batch to a store."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.session import overridden
from tillflow.streaming.store import Commit, Store

# Stages the writes for one micro-batch.
BatchStep = Callable[[DataFrame, Commit], object]

# These apply to the session that Spark clones for a stream, never to the caller's.
_BATCH_SETTINGS = {
    # Spark disables AQE for stateful streams, but batch writes rely on it to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # Per-file overhead dominates date-partitioned writes, so even small ones benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# State store defaults for stateful streams. Values set on the session take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates megabytes of local disk, regardless of its state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class LostCheckpointError(RuntimeError):
    """Raised when a flow's checkpoint is missing or was replaced, so already processed input cannot be identified."""


@dataclass(frozen=True)
class Flow:
    """A stream and its micro-batch handler. A ``stateful`` flow aggregates in Spark's state store.

    ``then`` is a post-commit hook. If interrupted, it runs again after a restart.
    """

    name: str
    stream: DataFrame
    step: BatchStep
    stateful: bool = False
    then: Callable[[Store], None] | None = None


@dataclass(frozen=True)
class StreamJob:
    """A group of flows that write to the same store. Each resumes from its own checkpoint in that store."""

    store: Store
    flows: Sequence[Flow]

    def run(self) -> Store:
        """Run the flows sequentially over all available input, then stop."""
        self.store.recover()
        for flow in self.flows:
            self._start(flow, availableNow=True).awaitTermination()
        return self.store

    def start(self, every: str) -> list[StreamingQuery]:
        """Start all flows with a processing-time trigger interval, such as ``"5 minutes"``."""
        self.store.recover()
        return [self._start(flow, processingTime=every) for flow in self.flows]

    def _start(self, flow: Flow, **trigger: object) -> StreamingQuery:
        fs = self.store.files
        checkpoint, query_ids_dir = (
            f"{self.store.path}/{subdir}/{flow.name}"
            for subdir in ("_checkpoints", "_flows")
        )

        def read_query_id() -> str | None:
            metadata_path = f"{checkpoint}/metadata"
            return (
                json.loads(fs.read_text(metadata_path))["id"]
                if fs.exists(metadata_path)
                else None
            )

        if fs.children(query_ids_dir) not in ([], [read_query_id()]):
            raise LostCheckpointError(
                f"{checkpoint} is missing or was replaced; restore it or start in a new folder"
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            fs.make_folder(f"{query_ids_dir}/{read_query_id()}")
            try:
                if flow.stateful:
                    # State advances only if every partition is computed, even when the batch is already committed.
                    batch.persist().count()
                with overridden(session, _BATCH_SETTINGS):
                    self.store.commit(
                        lambda commit: flow.step(batch, commit),
                        f"{flow.name}-{batch_id}",
                        session,
                    )
            finally:
                batch.unpersist()
            if flow.then:
                flow.then(self.store)

        writer = (
            flow.stream.writeStream.foreachBatch(commit_batch)
            .outputMode("update" if flow.stateful else "append")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        spark = flow.stream.sparkSession
        defaults = _STATE_DEFAULTS if flow.stateful else {}
        with overridden(
            spark, {key: spark.conf.get(key, value) for key, value in defaults.items()}
        ):
            return writer.start()
