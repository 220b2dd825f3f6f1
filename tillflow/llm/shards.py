"""Per-task text shard: concatenated document chunks and the sliding byte windows over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillflow.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    run_start_mask,
    mix64,
    to_binary,
)
from tillflow.llm.suffix_arrays import (
    FirstOccurrenceIndex,
    build_lcp_array,
    sliding_uint64,
    build_suffix_array,
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Shard:
    """A batch of ``doc_id, start, bytes`` rows, each at least one window long. Windows are indexed by shard offset."""

    def __init__(self, chunks: pa.RecordBatch, window: int):
        self.window = window
        self._data, self._bounds = from_binary(chunks["bytes"])
        self._doc_ids = chunks["doc_id"].to_numpy()
        self._starts = chunks["start"].to_numpy()
        # Mask of the windows that do not cross a chunk boundary.
        self.whole = np.ones(len(self._data), bool)
        self.whole[self._bounds[1:, None] - np.arange(1, window)] = False

    def anchors(self) -> np.ndarray:
        """Return each window's anchor: the minimum hash of its n-grams, where n is 2/5 of the window length.

        Identical windows have the same anchor, and consecutive windows usually share one. See Schleimer,
        Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.
        """
        ngram_size = max(1, 2 * self.window // 5)
        ngrams_per_window = self.window - ngram_size + 1
        words = sliding_uint64(np.pad(self._data, (0, self.window)))
        hashes = np.zeros(len(self._data) + ngrams_per_window - 1, np.uint64)
        for offset in range(0, ngram_size, 8):
            hashes += words[offset : offset + len(hashes)] & (
                256 ** min(8, ngram_size - offset) - 1
            )
            hashes ^= hashes >> 29
            hashes *= _HASH_MULTIPLIER
        covered = 1
        while step := min(covered, ngrams_per_window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def repeats(self, seen_index: FirstOccurrenceIndex | None = None) -> np.ndarray:
        """Flag windows that also occur in a document with a lower ID, in this shard or in ``seen_index``."""
        suffix_array = build_suffix_array(self._data)
        group_ids = np.cumsum(
            build_lcp_array(self._data, suffix_array, self.window) < self.window
        )
        valid_ranks = np.flatnonzero(self.whole[suffix_array])
        positions = suffix_array[valid_ranks]
        group_starts = np.flatnonzero(run_start_mask(group_ids[valid_ranks]))
        doc_ids = np.repeat(self._doc_ids, np.diff(self._bounds))[positions]
        min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
        if seen_index is not None:
            windows = np.ndarray(
                len(self._data) - self.window + 1,
                f"S{self.window}",
                self._data,
                strides=(1,),
            )
            min_doc_ids = seen_index.merge(
                windows[positions[group_starts]], min_doc_ids
            )
        is_repeat = np.zeros(len(self._data), bool)
        is_repeat[positions] = doc_ids > np.repeat(
            min_doc_ids, np.diff(group_starts, append=len(positions))
        )
        return is_repeat

    def runs(
        self, mask: np.ndarray, anchors: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and byte length of each run of flagged windows, optionally split on anchor changes."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self._bounds] = False
        if anchors is not None:
            continues_run[1:-1] &= anchors[1:] == anchors[:-1]
        run_starts = np.flatnonzero(mask & ~continues_run[:-1])
        run_ends = np.flatnonzero(mask & ~continues_run[1:])
        return run_starts, run_ends - run_starts + self.window

    def spans(
        self, positions: np.ndarray, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert runs in the shard to document-relative ``doc_id, start, end`` spans."""
        chunk_indices = np.searchsorted(self._bounds, positions, "right") - 1
        starts = (
            self._starts[chunk_indices] + positions - self._bounds[chunk_indices]
        ).astype(np.int32)
        return {
            "doc_id": self._doc_ids[chunk_indices],
            "start": starts,
            "end": starts + lengths.astype(np.int32),
        }

    def contents(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return to_binary(
            self._data[concat_ranges(positions, lengths)], lengths_to_offsets(lengths)
        )


def anchor_keys(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode anchors as a bucket (upper 32 bits) and a checksum (lower 32). Only the checksum needs to be shuffled."""
    hashes = mix64(anchors)
    return (((hashes >> 32) % num_buckets) << 32 | hashes & 0xFFFFFFFF).view(np.int64)
