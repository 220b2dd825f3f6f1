"""Exact substring deduplication with suffix arrays: remove passages that already occur in an earlier document.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022, except that the first document
containing a passage keeps it. There is no all-pairs shard comparison, and no task holds more than a few megabytes:

1. Deduplicate identical documents, keeping the first.
2. Compute an anchor (fingerprint) for every byte window; identical windows share an anchor. Text whose anchors
   occur in no other document cannot be a repeat and skips the remaining steps. This filters out most text.
3. Split the remaining text into shards, and find the repeats within each using its suffix array and LCP array.
4. Shuffle the other windows into buckets by anchor, which co-locates identical windows. To avoid skew, windows
   with a hot anchor are bucketed by their own hash instead. Process each bucket shard by shard in document
   order, merging each shard's sorted windows into an index of the previous shards by binary search.

Hashes only determine which windows are compared. Window equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from tillflow.llm.arrays import (
    split_batches,
    from_binary,
    run_start_mask,
    mix64,
    to_binary,
)
from tillflow.llm.corpus import (
    find_duplicates_by_digest,
    hash_bucket,
    map_text_batches,
    count_rows_and_bytes,
    select_texts,
    with_unique_ids,
    exclude_by_ids,
)
from tillflow.llm.shards import Shard, anchor_keys
from tillflow.llm.suffix_arrays import MAX_SHARD_BYTES, FirstOccurrenceIndex
from tillflow.operators.joins import broadcast_if_small, lookup
from tillflow.session import materialize, scratch_tables

_SPAN_COLUMNS = "doc_id long, start int, end int"
# Fields of an anchor occurrence. For the shuffle, each field is packed into a binary column, many occurrences per row.
_OCCURRENCE_DTYPES = {
    "checksum": np.uint32,
    "weight": np.int32,
    "doc_id": np.int64,
    "start": np.int32,
    "length": np.int32,
}
_SHARDS_PER_SHUFFLE_BATCH = 32
_MAX_BUFFERED_BATCHES = 10


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length (``window``), plus size limits that bound task memory without affecting the result."""

    window: int = 50
    shard_bytes: int = 2**18
    bucket_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not 0 < self.window <= self.shard_bytes <= MAX_SHARD_BYTES:
            raise ValueError(
                f"a shard must hold a window, and at most {MAX_SHARD_BYTES} bytes"
            )

    def crowd(self) -> int:
        """Return the hot-anchor threshold: the document count at which one anchor fills a sizable share of a bucket."""
        return max(3, self.bucket_bytes // (8 * self.window))


def find_repeated_spans(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id, spans`` for each document that shares a byte window with a document with a lower ID.

    ``spans`` lists the maximal repeated byte ranges in order, as ``start`` and exclusive ``end`` in the UTF-8 text.
    Windows never cross documents and are all evaluated against the original input. Repeats within one document are
    ignored, as are null texts and texts shorter than a window. IDs are made unique by ``with_unique_ids``.
    """
    docs = with_unique_ids(select_texts(docs)).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    docs = docs.withColumn("size", F.length("bytes")).filter(
        col("size") >= config.window
    )
    full_span = array(struct(lit(0).alias("start"), col("size").alias("end"))).alias(
        "spans"
    )
    with scratch_tables(docs.sparkSession) as persist:
        digests = persist(
            docs.select("doc_id", "size", unhex(sha2("bytes", 256)).alias("digest"))
        )
        duplicates = persist(find_duplicates_by_digest(digests))
        unique_docs = exclude_by_ids(docs, duplicates)
        num_anchor_buckets = _bucket_count(
            docs, digests.agg(zeroifnull(F.sum("size"))).first()[0], config
        )
        shared_anchors = persist(
            _find_shared_anchors(
                _split_spans_into_chunks(unique_docs.select("*", full_span), config),
                config,
                num_anchor_buckets,
            )
        )
        candidates = unique_docs.join(
            broadcast_if_small(persist(_merge_spans(shared_anchors))), "doc_id"
        )
        shard_results = persist(
            _find_repeats_within_shards(
                _split_spans_into_chunks(candidates, config), config, num_anchor_buckets
            )
        )
        hot_anchors = persist(
            shared_anchors.select(col("crowded_anchor").alias("anchor"))
            .dropna()
            .distinct()
        )
        cross_shard_spans = _find_repeats_across_shards(
            shard_results.filter("bytes IS NOT NULL"), hot_anchors, config
        )
        spans = _merge_spans(
            shard_results.filter("bytes IS NULL")
            .select(*cross_shard_spans.columns)
            .unionByName(cross_shard_spans)
        )
        return materialize(
            spans.unionByName(
                digests.join(duplicates, "doc_id").select("doc_id", full_span)
            )
        )


def remove_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept_bytes`` per document, removing spans from :func:`find_repeated_spans`."""
    docs = with_unique_ids(select_texts(docs))
    with_spans = _attach_spans(docs, find_repeated_spans(docs, config))
    return with_spans.select(
        "doc_id",
        F.length("bytes").alias("n_bytes"),
        "spans",
        _bytes_outside_spans("spans").alias("kept_bytes"),
    )


def drop_repeats(
    docs: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all columns and dropping fully repeated documents.

    Spans are expanded to character boundaries so that the remaining text is valid UTF-8.
    """
    docs = with_unique_ids(docs)
    with_spans = _attach_spans(docs, find_repeated_spans(docs, config))
    aligned_spans = transform(
        "spans",
        lambda span: struct(
            _align_to_utf8_boundary(span.start, -1).alias("start"),
            _align_to_utf8_boundary(span.end, 1).alias("end"),
        ),
    )
    has_repeats = size("spans") > 0
    with_spans = with_spans.withColumn("spans", aligned_spans)
    removed_bytes = aggregate(
        "spans", lit(0), lambda total, span: total + span.end - span.start
    )
    text = when(has_repeats, _bytes_outside_spans("spans").cast("string")).otherwise(
        col("row.text")
    )
    remaining = with_spans.filter(~has_repeats | (removed_bytes < F.length("bytes")))
    return remaining.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _attach_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join spans onto the documents, returning ``doc_id, bytes, spans`` and the original ``row`` as a struct."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    rows = docs.select("doc_id", text_bytes.alias("bytes"), struct("*").alias("row"))
    return rows.join(broadcast_if_small(spans), "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _bytes_outside_spans(spans_col: str) -> Column:
    """Return ``bytes`` with the given spans removed. The spans must be sorted."""
    starts = array_prepend(f"{spans_col}.end", 0)
    ends = array_append(f"{spans_col}.start", F.length("bytes"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring("bytes", start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _align_to_utf8_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    offsets = [position + direction * distance for distance in range(4)]
    boundaries = [
        when(~substring("bytes", offset + 1, 1).between(b"\x80", b"\xbf"), offset)
        for offset in offsets
    ]
    return coalesce(*boundaries, position)


def _bucket_count(df: DataFrame, total_bytes: int, config: RepeatSearchConfig) -> int:
    return max(
        total_bytes // config.bucket_bytes + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _split_spans_into_chunks(docs: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Explode ``spans`` into ``doc_id, start, bytes`` chunks. Long spans split with overlap so no window is lost."""
    stride = config.shard_bytes - config.window + 1
    spans = docs.select("doc_id", "bytes", explode("spans").alias("span"))
    starts = sequence("span.start", col("span.end") - config.window, lit(stride))
    length = least(col("span.end") - col("start"), lit(config.shard_bytes))
    chunk = substring("bytes", col("start") + 1, length)
    return spans.withColumn("start", explode(starts)).select(
        "doc_id", "start", chunk.alias("bytes")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans, returning ``doc_id, spans`` with the spans sorted."""
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn("reached", F.max("end").over(preceding_rows))
    is_run_start = isnull("reached") | (col("start") > col("reached"))
    starts, ends = (
        sort_array(collect_list(when(is_run_start, col(column))))
        for column in ("start", "reached")
    )
    bounds = with_max_end.groupBy("doc_id").agg(
        starts.alias("start"), array_append(ends, F.max("end")).alias("end")
    )
    return bounds.select("doc_id", arrays_zip("start", "end").alias("spans"))


def _find_shared_anchors(
    chunks: DataFrame, config: RepeatSearchConfig, num_buckets: int
) -> DataFrame:
    """Return ``doc_id, start, end, crowded_anchor`` for each run of windows whose anchor is in multiple documents."""

    def extract_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        shard = Shard(batch, config.window)
        anchors = shard.anchors()
        positions, lengths = shard.runs(shard.whole, anchors)
        return pa.record_batch(
            {
                **shard.spans(positions, lengths),
                "key": anchor_keys(anchors[positions], num_buckets),
            }
        )

    def pack_for_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shuffle_batch in batched(
            map(
                extract_occurrences, split_batches(batches, config.shard_bytes, "bytes")
            ),
            _SHARDS_PER_SHUFFLE_BATCH,
        ):
            doc_ids, starts, ends, keys = (
                column.to_numpy()
                for column in pa.Table.from_batches(shuffle_batch).columns
            )
            keys, weights = _preaggregate_anchors(keys, doc_ids, num_buckets)
            order = np.argsort(keys >> 32, kind="stable")
            bounds = np.append(
                np.flatnonzero(run_start_mask(keys[order] >> 32)), len(keys)
            )
            fields = zip(
                _OCCURRENCE_DTYPES.items(),
                (keys, weights, doc_ids, starts, ends - starts),
            )
            packed = {
                name: to_binary(values.astype(dtype)[order], bounds)
                for (name, dtype), values in fields
            }
            yield pa.record_batch({"bucket": keys[order[bounds[:-1]]] >> 32, **packed})

    def filter_shared(bucket: tuple[pa.Scalar], packed: pa.Table) -> pa.Table:
        fields = (
            from_binary(packed[name], dtype)[0]
            for name, dtype in _OCCURRENCE_DTYPES.items()
        )
        checksums, weights, doc_ids, starts, lengths = fields
        _, anchor_ids = np.unique(checksums, return_inverse=True)
        totals = np.bincount(anchor_ids, weights)[anchor_ids]
        hot_anchors = pa.array(
            bucket[0].as_py() << 32 | checksums.astype(np.int64),
            mask=totals < config.crowd(),
        )
        spans = {
            "doc_id": doc_ids,
            "start": starts,
            "end": starts + lengths,
            "crowded_anchor": hot_anchors,
        }
        return pa.table(spans).filter(totals > 1)

    # Bucket assignment depends on row order within a task, so sort to keep task retries deterministic.
    sorted_chunks = chunks.sortWithinPartitions("doc_id", "start")
    packed_occurrences = map_text_batches(
        sorted_chunks,
        pack_for_shuffle,
        "bucket long, " + ", ".join(f"{name} binary" for name in _OCCURRENCE_DTYPES),
    )
    return packed_occurrences.groupBy("bucket").applyInArrow(
        filter_shared, f"{_SPAN_COLUMNS}, crowded_anchor long"
    )


def _preaggregate_anchors(
    keys: np.ndarray, doc_ids: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pre-aggregate document counts per anchor within a shuffle batch, returning shuffle keys and weights.

    If an anchor occurs in multiple documents, only one occurrence carries the count to its bucket. The others are
    already known to be shared, so their keys are salted and they get a weight of 2 to mark them as shared.
    """
    order = np.argsort(keys, kind="stable")
    is_first = run_start_mask(keys[order])
    anchor_ids = np.cumsum(is_first) - 1
    doc_counts = np.bincount(anchor_ids, is_first | run_start_mask(doc_ids[order]))[
        anchor_ids
    ]
    weights = np.zeros(len(keys))
    keys = keys.copy()
    rows_to_salt = order[~is_first & (doc_counts > 1)]
    weights[order[is_first]], weights[rows_to_salt] = doc_counts[is_first], 2
    keys[rows_to_salt] = anchor_keys(
        mix64(keys[rows_to_salt].view(np.uint64)) + rows_to_salt.view(np.uint64),
        num_buckets,
    )
    return keys, weights


def _find_repeats_within_shards(
    chunks: DataFrame, config: RepeatSearchConfig, num_anchor_buckets: int
) -> DataFrame:
    """Return the repeated spans in each shard, plus runs of its other windows with their ``anchor`` and ``bytes``."""

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, config.shard_bytes, "bytes"):
            shard = Shard(batch, config.window)
            is_repeat = shard.repeats()
            anchors = shard.anchors()
            positions, lengths = shard.runs(is_repeat)
            null_columns = {
                "anchor": pa.nulls(len(positions), pa.int64()),
                "bytes": pa.nulls(len(positions), pa.binary()),
            }
            yield pa.record_batch(shard.spans(positions, lengths) | null_columns)
            positions, lengths = shard.runs(shard.whole & ~is_repeat, anchors)
            keys = anchor_keys(anchors[positions], num_anchor_buckets)
            contents = shard.contents(positions, lengths)
            yield pa.record_batch(
                shard.spans(positions, lengths) | {"anchor": keys, "bytes": contents}
            )

    return map_text_batches(
        chunks, process_shards, f"{_SPAN_COLUMNS}, anchor long, bytes binary"
    )


def _find_repeats_across_shards(
    runs: DataFrame, hot_anchors: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return the repeated spans among the runs of all shards."""
    num_buckets = _bucket_count(runs, count_rows_and_bytes(runs, "bytes")[1], config)
    runs = lookup(
        runs,
        broadcast_if_small(hot_anchors.withColumn("crowded", lit(True))),
        ["anchor"],
    )
    is_hot = isnotnull("crowded")
    offsets = sequence(
        lit(0), when(is_hot, F.length("bytes") - config.window).otherwise(0)
    )
    window_bytes = substring("bytes", col("offset") + 1, config.window)
    bucketed = runs.withColumn("offset", explode(offsets)).select(
        when(is_hot, hash_bucket(num_buckets, window_bytes))
        .otherwise(hash_bucket(num_buckets, "anchor"))
        .alias("bucket"),
        "doc_id",
        (col("start") + col("offset")).alias("start"),
        when(is_hot, window_bytes).otherwise(col("bytes")).alias("bytes"),
    )

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in groupby(
            _split_batches_by_bucket(batches), lambda batch: batch["bucket"][0]
        ):
            seen_index = FirstOccurrenceIndex(config.window)
            for rows in map(
                pa.concat_batches, batched(bucket_batches, _MAX_BUFFERED_BATCHES)
            ):
                is_duplicate = _duplicate_run_mask(rows)
                duplicates = rows.filter(is_duplicate)
                ends = pc.add(
                    duplicates["start"],
                    pc.binary_length(duplicates["bytes"]).cast(pa.int32()),
                )
                yield duplicates.select(["doc_id", "start"]).append_column("end", ends)
                for chunks in split_batches(
                    [rows.filter(~is_duplicate)], config.shard_bytes, "bytes"
                ):
                    shard = Shard(chunks, config.window)
                    yield pa.record_batch(
                        shard.spans(*shard.runs(shard.repeats(seen_index)))
                    )

    return (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(process_buckets, _SPAN_COLUMNS)
    )


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_starts = np.flatnonzero(run_start_mask(batch["bucket"].to_numpy()))
        yield from (
            batch[start:end] for start, end in pairwise([*bucket_starts, len(batch)])
        )


def _duplicate_run_mask(runs: pa.RecordBatch) -> np.ndarray:
    """Flag exact duplicates of an earlier document's run, which can skip suffix sorting. Expects ``doc_id`` order."""
    content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
    doc_ids = runs["doc_id"].to_numpy()
    return (
        doc_ids
        > doc_ids[run_start_mask(np.maximum.accumulate(content_ids))][content_ids]
    )
