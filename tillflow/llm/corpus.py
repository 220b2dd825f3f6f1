"""Shared helpers for document tables, including the id and text normalisation that all operators rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.arrays import release_memory
from tillflow.operators.joins import broadcast_if_small, lookup
from tillflow.session import materialize

FIRST_SURROGATE_ID = 2**62

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4000000"


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id, text`` followed by ``extra_columns``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` to large rows, setting a low byte limit per Arrow batch if the session has none.

    By default, Spark lets a batch of texts grow to tens of megabytes, and several copies of each are held off-heap.
    Python workers are reused across tasks, so each task releases its memory when it finishes.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_BYTES))
    return df.mapInArrow(map_partition, schema)


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Return one row per document, each with a unique, non-null id.

    Rows are deduplicated on id and text. A document whose id is null or conflicts with that of a different text is
    retained under a content-derived surrogate id of at least ``FIRST_SURROGATE_ID``. Among texts that share an id,
    the one with the lowest SHA-256 keeps it. If all ids are already valid, the only cost is one scan of the id column.
    """
    invalid_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .select("doc_id")
    )
    if invalid_ids.isEmpty():
        return docs
    invalid_docs = filter_by_ids(docs, invalid_ids).unionByName(
        docs.filter("doc_id IS NULL")
    )
    hashed = invalid_docs.select(
        "doc_id",
        sha2(coalesce("text", lit("")), 256).alias("digest"),
        struct("*").alias("row"),
    )
    representative_row = min_by("row", xxhash64(col("row").cast("string")))
    deduplicated = hashed.groupBy("doc_id", "digest").agg(
        representative_row.alias("row")
    )
    min_digests = deduplicated.groupBy("doc_id").agg(F.min("digest").alias("holder"))
    surrogate_id = (
        shiftrightunsigned(xxhash64("doc_id", "digest"), 2) + FIRST_SURROGATE_ID
    )
    doc_id = when(col("digest") == col("holder"), col("doc_id")).otherwise(surrogate_id)
    rekeyed = lookup(deduplicated, min_digests, ["doc_id"]).select(
        col("row").withField("doc_id", doc_id).alias("row")
    )
    return exclude_by_ids(docs.filter("doc_id IS NOT NULL"), invalid_ids).unionByName(
        materialize(rekeyed.select("row.*"))
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is in ``ids``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``ids``."""
    return docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti")


def find_duplicates_by_digest(digests: DataFrame) -> DataFrame:
    """Return ``doc_id, original_id`` for each ``doc_id, digest`` row that shares its digest with a lower id."""
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("copies")
    )
    matched = lookup(
        digests.select("doc_id", "digest"),
        originals.filter("copies > 1"),
        ["digest"],
        "inner",
    )
    return matched.filter("doc_id > original_id").select("doc_id", "original_id")


def join_labels(
    docs: DataFrame, labels: DataFrame, most: int | None = None
) -> DataFrame:
    """Return ``doc_id, text, label`` for the documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    Null labels are ignored, and conflicting labels resolve to 1. If ``most`` is set, at most that many documents
    are sampled by a hash of their id.
    """
    docs = select_texts(with_unique_ids(docs.select("doc_id", "text")))
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    if most is not None:
        doc_labels = (
            doc_labels.join(docs, "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(most)
        )
    return docs.join(broadcast_if_small(materialize(doc_labels)), "doc_id")


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` into one of ``n_buckets`` buckets. The result is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(n_buckets))


def count_rows_and_bytes(df: DataFrame, column: str = "text") -> tuple[int, int]:
    """Return the row count and the total size of ``column`` in bytes."""
    return tuple(df.agg(count("*"), zeroifnull(F.sum(octet_length(column)))).first())
