"""Pack tokenised documents into training sequences using best-fit decreasing.

A document is split only if it is longer than the context window. See Ding et al., "Fewer Truncations Improve Language
Modeling", 2024. Pieces are hash-partitioned into pools of several thousand, and each pool is packed by one task;
larger pools would barely improve packing efficiency. The result is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
)
from tillflow.llm.bpe import Vocabulary
from tillflow.llm.corpus import (
    hash_bucket,
    map_text_batches,
    count_rows_and_bytes,
    select_texts,
    with_unique_ids,
)

WINDOW = 2048
PIECES_PER_POOL = 16_384


class OpenWindows:
    """A segment tree of open windows, indexed by remaining capacity.

    Leaf ``r`` holds ``r`` if some window has exactly that much capacity left and 0 otherwise. Each internal node
    holds the maximum of its subtree.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        self._update(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` and return it with its remaining capacity, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        remaining = node - self._first_leaf
        window = self._windows[remaining].pop()
        self._update(remaining)
        return window, remaining

    def _update(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        value = remaining if self._windows[remaining] else 0
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def best_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Pack ``lengths`` in the given order, yielding the window and offset of each. Lengths must be positive."""
    open_windows, n_windows = OpenWindows(capacity), 0
    for length in lengths:
        window, remaining = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        open_windows.put(window, remaining - length)
        yield window, capacity - remaining


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = WINDOW,
    payload: Sequence[str] = ("ids",),
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Return ``doc_id, start, length, <payload>, doc_tokens, sequence_id, offset`` for each piece of each document.

    ``end_id`` is appended to each document's token ids, so a null or empty text is one token long. ``payload`` lists
    SQL expressions over ``ids``, the piece's token ids as little-endian 32-bit integers; only their results are shuffled.
    Pieces of equal length are packed in document id order. Ids are made unique by ``with_unique_ids``.
    """
    docs = with_unique_ids(select_texts(docs))
    n_docs, text_bytes = count_rows_and_bytes(docs)
    n_pools = (n_docs + text_bytes // window) // pool_pieces + 1
    pieces = _split_into_pieces(docs, vocabulary, end_id, window).selectExpr(
        "doc_id", "start", "length", *payload, "doc_tokens"
    )

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        pool = pool.drop_columns("pool")
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        windows, offsets = np.array(
            list(best_fit(pool["length"].to_pylist(), window))
        ).T
        pool = pool.append_column(
            "sequence_id", pa.array(windows * n_pools + key[0].as_py())
        )
        return pool.append_column("offset", pa.array(offsets))

    output_schema = StructType(
        [
            *pieces.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    return (
        pieces.withColumn("pool", hash_bucket(n_pools, "doc_id", "start"))
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return ``sequence_id, n_tokens, offsets, ids`` for each sequence. ``packed`` must include the ``ids`` payload.

    ``offsets`` holds the start of each piece, for attention masking. ``ids`` is padded to ``window``
    with ``pad_id``, unless the sequence length is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded = rpad(
        concatenated, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, window: int
) -> DataFrame:
    """Tokenise each document and split it into window-sized pieces plus any remainder."""

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, offsets in vocabulary.encoded(batches):
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // window)
            doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
            starts = window * concat_ranges(0, piece_counts)
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary(
                        np.insert(tokens, offsets[1:], end_id).astype("<u4"),
                        lengths_to_offsets(lengths),
                    ),
                    "doc_tokens": doc_lengths[doc_indices],
                }
            )

    return map_text_batches(
        docs,
        tokenise_and_split,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )
