"""Exact deduplication of a growing document table with stateful streaming.

The first flow hashes each incoming text. The second keeps one entry per digest in Spark's RocksDB state store: the id,
file and row index of its first occurrence. There is no watermark, so entries never expire. A row that matches an entry
is compared with the original text byte for byte, so hash collisions never drop a document. Texts are not stored in
state and are re-read only for matches. Duplicates are pre-aggregated within each task before reaching the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

from tillflow.llm.corpus import select_texts, with_unique_ids, exclude_by_ids
from tillflow.operators.joins import broadcast_if_small, lookup, union_all
from tillflow.session import materialize, overridden, scratch_folder, scratch_tables
from tillflow.sources.tables import ParquetTable
from tillflow.streaming.flows import Flow, StreamJob
from tillflow.streaming.store import Commit, Store
from tillflow.streaming.tables import Table

DOCUMENT_COLUMNS = "doc_id long, text string"

_LOCATOR_TYPE = "struct<file: string, row: long>"
ARRIVALS = Table(
    "arrivals", f"batch long, doc_id long, locator {_LOCATOR_TYPE}, text_sha256 string"
)
# ``other_text`` is null except on a hash collision, where the text differs from the first one with the same digest.
VERDICTS = Table(
    "verdicts",
    f"doc_id long, locator {_LOCATOR_TYPE}, text_sha256 string, first_id long, first {_LOCATOR_TYPE}, other_text string",
)

# Matches every run of ASCII whitespace except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def dedup_job(
    spark: SparkSession,
    documents: ParquetTable,
    output_path: str,
    digest_bytes: int = 32,
) -> StreamJob:
    """Build the job that deduplicates new rows of ``documents``; :func:`read_duplicate_groups` reads its result.

    Source files must not be moved or deleted, since the state references them. Truncating the SHA-256 to fewer
    ``digest_bytes`` shrinks the state and makes collisions more likely, but does not change the result.
    """
    store = Store(spark, output_path)

    def record_arrivals(batch: DataFrame, commit: Commit) -> None:
        commit.append(ARRIVALS, batch.withColumn("batch", lit(commit.batch_id)))

    def verify_digest_matches(batch: DataFrame, commit: Commit) -> None:
        state_entries = batch.filter("entry IS NOT NULL").select(
            "digest", "entry.first_id", "entry.first"
        )
        with scratch_tables(batch.sparkSession) as materializer:
            joined = materializer(
                lookup(
                    batch.filter("entry IS NULL").drop("entry"),
                    state_entries,
                    ["digest"],
                ).drop("digest")
            )
            collisions = materializer(
                _find_hash_collisions(joined.filter("locator != first"), documents)
            )
            commit.append(
                VERDICTS, joined.join(broadcast_if_small(collisions), "locator", "left")
            )

    hashed = _normalize_with_locator(documents.stream(spark)).select(
        "doc_id", "locator", sha2("text", 256).alias("text_sha256")
    )
    arrivals = store.stream(ARRIVALS).withColumn(
        "digest", substring(unhex("text_sha256"), 1, digest_bytes)
    )
    arrival_order = struct(
        "batch",
        isnull("doc_id"),
        col("doc_id").alias("first_id"),
        col("locator").alias("first"),
    )
    state_entries = arrivals.groupBy("digest").agg(F.min(arrival_order).alias("entry"))
    verdicts_flow = Flow(
        "verdicts",
        union_all(arrivals, state_entries),
        verify_digest_matches,
        stateful=True,
    )
    return StreamJob(store, [Flow("arrivals", hashed, record_arrivals), verdicts_flow])


def read_duplicate_groups(store: Store) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256, first_id`` for each row the job has processed.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty.
    Exactly one row per group is ``kept``: the one with the lowest id, with nulls last and ties broken by file
    position. ``first_id`` is a stable group identifier, even if a lower id arrives later.
    """
    verdicts = store.read(VERDICTS).withColumn("group", struct("first", "other_text"))
    canonical_row = F.min(struct(isnull("doc_id"), "doc_id", "locator"))
    groups = verdicts.groupBy("group").agg(
        canonical_row.alias("keeper"), count("*").alias("group_size")
    )
    return lookup(verdicts, groups, ["group"]).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("locator") == col("keeper.locator")).alias("kept"),
        "text_sha256",
        "first_id",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the lowest id and preserving all columns.

    Runs the streaming job once over a temporary copy of the texts. Ids are made unique by ``with_unique_ids``.
    """
    docs = with_unique_ids(docs)
    with scratch_folder(docs.sparkSession) as temp_dir:
        staging_table = ParquetTable(f"{temp_dir}/texts", DOCUMENT_COLUMNS)
        select_texts(docs).write.parquet(staging_table.path)
        # Unload the state: it is never reused and would otherwise stay in executor memory during later jobs.
        with overridden(
            docs.sparkSession, {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
        ):
            groups = read_duplicate_groups(
                dedup_job(docs.sparkSession, staging_table, f"{temp_dir}/job").run()
            )
        return exclude_by_ids(
            docs, materialize(groups.filter("NOT kept").select("doc_id"))
        )


def _normalize_with_locator(scan: DataFrame) -> DataFrame:
    """Select ``doc_id, locator`` and the whitespace-normalised ``text`` from a file scan."""
    locator = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    text = regexp_replace(coalesce("text", lit("")), _WHITESPACE_PATTERN, " ")
    return scan.select("doc_id", locator.alias("locator"), text.alias("text"))


def _find_hash_collisions(matches: DataFrame, documents: ParquetTable) -> DataFrame:
    """Return ``locator, other_text`` for digest matches whose text differs from the digest's first occurrence."""
    spark = matches.sparkSession
    # All duplicates of a text reference one row. Apply distinct, as a hot key on this side of a semi join can't be split.
    locators = matches.select("locator.*").unionByName(
        matches.select("first.*").distinct()
    )
    # Safe to collect: Spark already lists at least this many files to plan the scan.
    files = [file for (file,) in locators.select("file").distinct().collect()]
    scan = (
        documents.read(spark)
        .select("*", "_metadata")
        .filter(col("_metadata.file_path").isin(files))
    )
    join_condition = (col("_metadata.file_path") == col("file")) & (
        col("_metadata.row_index") == col("row")
    )
    texts = _normalize_with_locator(
        scan.join(broadcast_if_small(locators), join_condition, "left_semi")
    ).select("locator", "text")
    pairs = lookup(
        matches.join(texts, "locator"), texts.toDF("first", "first_text"), ["first"]
    )
    first_text = coalesce(
        "first_text", raise_error(concat(lit("a text is gone from "), "first.file"))
    )
    return pairs.filter(col("text") != first_text).select(
        "locator", col("text").alias("other_text")
    )
