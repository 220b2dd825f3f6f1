"""Vectorised byte-pair merging over many pieces, using an inverted index from each pair to its positions."""

from __future__ import annotations

import heapq

import numpy as np

from tillflow.llm.arrays import lengths_to_offsets, run_start_mask

_POSITIONS_PER_BATCH = 2**18


class MergeTable:
    """A vocabulary's merges as rows of ``left, right, merged`` ids, ordered by rank.

    Each token must be produced by a single merge, ranked after the merges that produce its parts. A merge then only
    creates pairs with later ranks, so one pass over the ranks is equivalent to merging each piece independently.
    """

    def __init__(self, merges: np.ndarray, vocabulary_size: int):
        ranks = np.arange(len(merges))
        rank_by_token = np.full(vocabulary_size, -1)
        rank_by_token[merges[:, 2]] = ranks
        if (rank_by_token[merges[:, 2]] != ranks).any() or (
            rank_by_token[merges[:, :2]].max(axis=1) >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, after the merges that make its parts"
            )
        self.merges = merges
        # Sentinel id for an empty position; it never matches a merge pair.
        self.blank = vocabulary_size
        keys = self._keys(merges[:, 0], merges[:, 1])
        self._ranks = np.append(np.argsort(keys), -1)
        self._sorted_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if the pair has no merge."""
        keys = self._keys(left, right)
        indices = np.searchsorted(self._sorted_keys, keys)
        return np.where(self._sorted_keys[indices] == keys, self._ranks[indices], -1)

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.blank + 1) + right


class PairIndex:
    """Non-empty pieces stored as linked lists of symbols, with pair positions indexed by merge rank."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable):
        sentinel_index = len(symbols)
        self._table, self._bounds = table, offsets
        self._symbols = np.append(symbols, table.blank).astype(np.int32)
        self._next = np.arange(1, sentinel_index + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel_index, dtype=np.int32)
        self._next[offsets[1:] - 1] = self._next[sentinel_index] = self._previous[
            offsets
        ] = sentinel_index
        self._positions: dict[int, bytearray] = {}
        self._active_ranks: list[int] = []
        for start in range(0, sentinel_index, _POSITIONS_PER_BATCH):
            self._post(
                np.arange(
                    start,
                    min(start + _POSITIONS_PER_BATCH, sentinel_index),
                    dtype=np.int32,
                )
            )

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in rank order and return the resulting tokens and piece offsets."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            self._merge(
                np.frombuffer(self._positions.pop(rank), np.int32),
                *self._table.merges[rank].tolist(),
            )
        is_token = self._symbols != self._table.blank
        return self._symbols[is_token], lengths_to_offsets(is_token)[self._bounds]

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols, next_index = self._symbols, self._next
        # Lazy deletion: entries invalidated by an adjacent merge stay in the index and are skipped here.
        positions = positions[
            (symbols[positions] == left) & (symbols[next_index[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = next_index[positions]
        symbols[positions], symbols[right_positions] = merged, self._table.blank
        next_index[positions] = next_index[right_positions]
        self._previous[next_index[positions]] = positions
        prev_positions = self._previous[positions]
        self._post(
            np.concatenate(
                [positions, prev_positions[symbols[prev_positions] != merged]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _post(self, positions: np.ndarray) -> None:
        ranks = self._table.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        ranks = ranks[order]
        positions = memoryview(positions[order])
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = bytearray()
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank] += positions[start:end]
