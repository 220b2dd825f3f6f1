"""SparkSession defaults and helpers that depend on the cluster configuration."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillflow.streaming.files import HadoopFileSystem

# Writes a DataFrame to storage and reads it back, so it is computed only once.
Materializer = Callable[[DataFrame], DataFrame]

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE uses runtime sizes rather than planner estimates, so a higher threshold is safe.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The jobs in one refresh share far more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rules are rebuilt for every batch, and capturing call sites adds JVM calls for each expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target rows per task for in-memory sorts and aggregations, and the config key that overrides it.
ROWS_PER_TASK = 1_000_000
ROWS_PER_TASK_SETTING = "spark.tillflow.rowsPerTask"

# Minimum row count that justifies a separate task.
_SMALL_ROW_COUNT = 10_000
# Approximate ratio of a row's in-memory size during a sort to its compressed size on disk.
_MEMORY_EXPANSION_FACTOR = 16
_SMALL_SPLIT_COUNT = 4
_MAX_THREADS = 16


def build_session(
    app_name: str = "tillflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Master and sizing come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """A new path under the shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without that setting; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return write_and_read_back(rows, new_work_path(rows.sparkSession, "step"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it recursively on exit."""
    scratch_dir = new_work_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        HadoopFileSystem(spark, scratch_dir).remove(scratch_dir)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for the intermediate results of a long job. Its tables are deleted on exit.

    Each step's shuffle files are cleaned up as soon as its table is written, since they are not read again.
    """
    with scratch_folder(spark) as scratch_dir:

        def materialize_step(rows: DataFrame) -> DataFrame:
            with overridden(
                rows.sparkSession,
                {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
            ):
                return write_and_read_back(rows, f"{scratch_dir}/{uuid.uuid4().hex}")

        yield materialize_step


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few megabytes across all cores before expensive parsing. Larger scans are unchanged.

    Rows are hash-partitioned on the first column, which should be an ID. Unlike round-robin partitioning,
    this needs no sort, and key skew is not a concern at this size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= _SMALL_SPLIT_COUNT < parallelism
    return df.repartition(parallelism, df.columns[0]) if is_small else df


def task_count(df: DataFrame, weight: int = 1) -> int:
    """Return the number of tasks needed to bound the rows per task, counting each row ``weight`` times.

    AQE coalesces aggregate and window partitions but never splits them, so they would otherwise grow with the input.
    """
    spark = df.sparkSession
    n_rows = df.count() * weight
    max_rows = int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    return max(
        1,
        math.ceil(n_rows / max_rows),
        min(n_rows // _SMALL_ROW_COUNT, spark.sparkContext.defaultParallelism),
    )


def repartition_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``df`` by ``keys``. The input is counted and sampled first, so it should be file-backed.

    With a date as the first key, one shuffle serves both an aggregation on the keys and a date-partitioned write.
    """
    return df.repartitionByRange(task_count(df), *keys)


def get_small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that make input splits small enough for a task to sort in memory."""
    conf = spark._jsparkSession.sessionState().conf()
    sizes = {
        "maxPartitionBytes": conf.filesMaxPartitionBytes(),
        "openCostInBytes": conf.filesOpenCostInBytes(),
    }
    return {
        f"spark.sql.files.{name}": str(math.ceil(size / _MEMORY_EXPANSION_FACTOR))
        for name, size in sizes.items()
    }


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings``, without affecting concurrent jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent actions concurrently. Wait for all of them to finish before raising the first failure."""
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
