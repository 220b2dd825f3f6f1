"""Suffix and LCP arrays for a shard of bytes, and a sorted string index for merging shards."""

from __future__ import annotations

import numpy as np

from tillflow.llm.arrays import run_start_mask

# Each sort key packs two ranks and a position into 63 bits. Sorting packed keys is much faster than an argsort.
_POSITION_BITS = 20
MAX_SHARD_BYTES = 2**_POSITION_BITS
_INITIAL_DEPTH = 5
_LANE_BYTES = 32


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), f"{byte_order}u8", np.pad(data, (0, 8)), strides=(1,)
    ).astype(np.uint64)


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling: suffixes that share their first ``depth`` bytes form a group, and each pass sorts the groups
    that still have ties by the rank of the suffix ``depth`` bytes later. See Larsson and Sadakane,
    "Faster Suffix Sorting", 2007.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    # Key on the prefix, then its unpadded length, so a suffix that ends sorts before one that continues with zeros.
    prefixes = (sliding_uint64(data, ">") >> (64 - 8 * _INITIAL_DEPTH)).view(np.int64)
    keys = prefixes << 3 | np.minimum(size - suffixes, _INITIAL_DEPTH)
    depth = _INITIAL_DEPTH
    while len(slots):
        packed = keys << _POSITION_BITS | suffixes
        packed.sort()
        suffixes = packed & (MAX_SHARD_BYTES - 1)
        is_first = run_start_mask(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(slots * is_first) + 1
        suffix_array[slots], ranks[suffixes] = suffixes, group_ranks
        unsorted = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << (_POSITION_BITS + 1) | ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``limit``.

    In text order, the LCP drops by at most one per position, so each comparison resumes from the previous one.
    See Kasai et al., "Linear-Time Longest-Common-Prefix Computation in Suffix Arrays", 2001.
    This vectorized version splits the text into lanes that advance in lockstep and compares eight bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    lane_lcp = np.zeros(size, np.int64)
    for step in range(_LANE_BYTES):
        positions = np.arange(step, size, _LANE_BYTES)
        prev_positions = predecessors[step::_LANE_BYTES].copy()
        max_lcp = np.minimum(size - np.maximum(positions, prev_positions), limit)
        lane_lcp = np.maximum(lane_lcp[: len(positions)] - 1, 0)
        active_lanes = np.flatnonzero(lane_lcp < max_lcp)
        while len(active_lanes):
            matched = lane_lcp[active_lanes]
            diff_bits = (
                words[positions[active_lanes] + matched]
                ^ words[prev_positions[active_lanes] + matched]
            )
            matched += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            lane_lcp[active_lanes] = matched
            active_lanes = active_lanes[
                (diff_bits == 0) & (matched < max_lcp[active_lanes])
            ]
        lcp[step::_LANE_BYTES] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[suffix_array]


class FirstOccurrenceIndex:
    """Sorted index that maps distinct fixed-length strings to the lowest document ID seen for each."""

    def __init__(self, length: int):
        self._strings = np.empty(0, f"S{length}")
        self._holders = np.empty(0, np.int64)

    def merge(self, strings: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Upsert a shard's sorted, distinct strings by binary search and return the lowest document ID for each."""
        indices = np.searchsorted(self._strings, strings)
        exists = indices < len(self._strings)
        exists[exists] = self._strings[indices[exists]] == strings[exists]
        min_doc_ids = doc_ids.copy()
        self._holders[indices[exists]] = min_doc_ids[exists] = np.minimum(
            doc_ids[exists], self._holders[indices[exists]]
        )
        self._strings = np.insert(self._strings, indices[~exists], strings[~exists])
        self._holders = np.insert(self._holders, indices[~exists], doc_ids[~exists])
        return min_doc_ids
