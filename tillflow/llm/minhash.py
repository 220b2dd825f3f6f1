"""Shingle sets, MinHash signatures, and an in-memory similarity join that runs within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    factorize,
    slice_by_size,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tillflow.llm.words import LOWER_CASE, split_words

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` is the false negative rate: the probability that a pair exactly at the threshold matches in too few
    signature ``coordinates`` to become a candidate. It drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-7

    def matches_needed(self) -> int:
        """Return how many coordinates a candidate pair must match. The match count is binomial with p = similarity."""
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words forms one shingle."""
        sets = []
        for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            words = split_words(texts[row_slice], LOWER_CASE)
            hashes = np.pad(words.hashes(), (0, self.shingle_words))
            word_counts = words.counts()
            shingle_counts = np.maximum(
                word_counts - self.shingle_words + 1, word_counts > 0
            )
            shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
            text_lengths = np.repeat(word_counts, shingle_counts)
            shingles = np.zeros(len(shingle_starts), np.uint64)
            for offset in range(self.shingle_words):
                shingles = mix64(
                    shingles + hashes[shingle_starts + offset] * (offset < text_lengths)
                )
            sorted_shingles = (
                np.sort(shingles[start:end])
                for start, end in pairwise(lengths_to_offsets(shingle_counts))
            )
            sets += [
                text_shingles[run_start_mask(text_shingles)]
                for text_shingles in sorted_shingles
            ]
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set. Each permutation multiplies the hashes by an odd number."""
        multipliers = mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        min_hashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = np.multiply.outer(
                    multipliers, shingles[start : start + _SHINGLES_PER_BATCH]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return min_hashes.view(np.int64)


class PostingLists:
    """An inverted index from (coordinate, value) pairs to the rows of a signature matrix."""

    def __init__(self, signatures: np.ndarray):
        n_coordinates = signatures.shape[1]
        value_ids = factorize(signatures.ravel()).reshape(signatures.shape)
        list_ids = factorize(
            (value_ids * n_coordinates + np.arange(n_coordinates)).ravel()
        )
        self._lists_of = list_ids.reshape(signatures.shape)
        self._lengths = np.bincount(list_ids)
        self._starts = lengths_to_offsets(self._lengths)
        self._rows = np.argsort(list_ids, kind="stable") // n_coordinates

    def matches(
        self, row: int, min_matches: int, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the eligible rows that match ``row`` in at least ``min_matches`` coordinates, most matches first.

        Uses prefix filtering: any such row must appear in one of the shortest posting lists, so only those are merged.
        The ``min_matches - 1`` longest lists are probed only for the candidates found in the prefix.
        """
        list_ids = self._lists_of[row]
        prefix, suffix = np.split(
            np.argsort(self._lengths[list_ids]), [len(list_ids) - min_matches + 1]
        )
        prefix_rows = self._rows[
            concat_ranges(
                self._starts[list_ids[prefix]], self._lengths[list_ids[prefix]]
            )
        ]
        match_counts = np.bincount(prefix_rows, minlength=len(is_eligible))
        candidates = np.flatnonzero(is_eligible & (match_counts > 0))
        match_counts = match_counts[candidates] + (
            self._lists_of[candidates][:, suffix] == list_ids[suffix]
        ).sum(axis=1)
        sort_order = np.argsort(-match_counts, kind="stable")
        return candidates[sort_order[match_counts[sort_order] >= min_matches]]


class ExactShingleSets:
    """Non-empty shingle sets, indexed for exact Jaccard similarity checks."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingle_ids = factorize(np.concatenate(sets))
        # A shingle unique to one set cannot contribute to an intersection.
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        self._shared = shingle_ids[is_shared]
        self._bounds = lengths_to_offsets(is_shared)[lengths_to_offsets(self._sizes)]
        self._lengths = np.diff(self._bounds)
        self._marks = np.zeros(len(shingle_ids), bool)

    def could_reach(self, row: int, min_percent: int) -> np.ndarray:
        """Return a mask of the sets whose upper bound on Jaccard similarity to ``row`` is at least ``min_percent``."""
        return self._reaches(
            np.minimum(self._lengths, self._lengths[row]),
            self._sizes + self._sizes[row],
            min_percent,
        )

    def similar(self, row: int, candidates: np.ndarray, min_percent: int) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``row`` is at least ``min_percent``."""
        row_shingles = self._shared[self._bounds[row] : self._bounds[row + 1]]
        lengths = self._lengths[candidates]
        self._marks[row_shingles] = True
        in_intersection = self._marks[
            self._shared[concat_ranges(self._bounds[candidates], lengths)]
        ]
        self._marks[row_shingles] = False
        intersection_sizes = np.diff(
            lengths_to_offsets(in_intersection)[lengths_to_offsets(lengths)]
        )
        return candidates[
            self._reaches(
                intersection_sizes,
                self._sizes[candidates] + self._sizes[row],
                min_percent,
            )
        ]

    @staticmethod
    def _reaches(
        intersection_sizes: np.ndarray, size_sums: np.ndarray, min_percent: int
    ) -> np.ndarray:
        return 100 * intersection_sizes >= min_percent * (
            size_sums - intersection_sizes
        )


def merge_similar_groups(
    texts: pa.Array,
    group_ids: np.ndarray,
    config: SimilarityConfig,
    divide: int | None = None,
) -> np.ndarray:
    """Merge groups linked by near-duplicate texts and return the new ``group_ids``, using each group's lowest id.

    Every text must contain at least one word. If ``divide`` is set, texts before that row are compared only with
    texts at or after it. Texts already in the same group are never compared, so a cluster of duplicates costs about
    one comparison per member.
    """
    sets = config.shingle_sets(texts)
    posting_lists = PostingLists(config.signatures(sets))
    exact_sets = ExactShingleSets(sets)
    group_ids = group_ids.copy()
    min_matches = config.matches_needed()
    for row in range(divide or 1, len(sets)):
        is_eligible = (group_ids != group_ids[row]) & exact_sets.could_reach(
            row, config.percent
        )
        is_eligible[divide or row :] = False
        if not is_eligible.any():
            continue
        candidates = posting_lists.matches(row, min_matches, is_eligible)
        batch_size = 1
        while len(candidates):
            ids_to_merge = np.append(
                group_ids[
                    exact_sets.similar(row, candidates[:batch_size], config.percent)
                ],
                group_ids[row],
            )
            group_ids[np.isin(group_ids, ids_to_merge)] = ids_to_merge.min()
            candidates = candidates[batch_size:]
            candidates = candidates[group_ids[candidates] != group_ids[row]]
            batch_size = 8 * batch_size
    return group_ids
