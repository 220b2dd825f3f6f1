"""Exchange clustering: move each unit to the class that maximises the likelihood of a class bigram model.

See Kneser and Ney, "Improved Clustering Techniques for Class-Based Statistical Language Modelling", 1993. As in
Uszkoreit and Brants, "Distributed Word Clustering for Large Scale Class-Based Language Modeling", 2008, tasks reassign
disjoint sets of units in parallel, and the class counts are recomputed after each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.llm.arrays import from_binary, run_start_mask, to_binary
from tillflow.session import Materializer

# The unit that marks the start and end of a text. Class 0 is reserved for it.
BOUNDARY = 0

_NUM_SHARDS = 96
# Update a subset of shards per step; moving all units independently at once would make assignments oscillate.
_STEPS_PER_PASS = 3
_FIELD_DTYPES = {
    "unit": np.int32,
    "neighbour": np.int32,
    "follows": np.bool_,
    "count": np.int64,
}


def cluster_units(
    bigrams: DataFrame,
    n_units: int,
    n_classes: int,
    n_passes: int,
    materializer: Materializer,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram counts, given one ``left, right, count`` row per unit bigram.

    Units are numbered by descending frequency and initially assigned to classes round-robin. The result does not
    depend on partitioning. A task holds the bigrams of at most 1/96 of the units.
    """
    shards = materializer(_pack_neighbours_by_shard(bigrams))
    unit_to_class = np.append(BOUNDARY, 1 + np.arange(n_units - 1) % (n_classes - 1))
    for step in range(n_passes * _STEPS_PER_PASS):
        active_shards = shards.filter(
            col("shard") % _STEPS_PER_PASS == step % _STEPS_PER_PASS
        )
        moves = _propose_moves(
            active_shards,
            unit_to_class,
            _count_class_bigrams(shards, unit_to_class, n_classes),
        )
        unit_to_class[moves["unit"].to_numpy()] = moves["class"].to_numpy()
    return unit_to_class, _count_class_bigrams(shards, unit_to_class, n_classes)


def reassign_unit(
    counts: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> int:
    """Move a unit from ``current_class`` to the best class and return it, updating class bigram ``counts`` in place.

    ``next_counts`` and ``prev_counts`` count the unit's successors and predecessors by class, excluding the unit
    itself. ``self_count`` is how often it follows itself.
    """

    def update_counts(class_id: int, sign: int) -> None:
        counts[class_id, :] += sign * next_counts
        counts[:, class_id] += sign * prev_counts
        counts[class_id, class_id] += sign * self_count

    update_counts(current_class, -1)
    diagonal = counts.diagonal()
    gains = (
        _n_log_n_delta(counts[:, next_counts > 0], next_counts[next_counts > 0]).sum(
            axis=1
        )
        + _n_log_n_delta(
            counts[prev_counts > 0], prev_counts[prev_counts > 0, None]
        ).sum(axis=0)
        + (
            _n_log_n_delta(diagonal, next_counts + prev_counts + self_count)
            - _n_log_n_delta(diagonal, next_counts)
            - _n_log_n_delta(diagonal, prev_counts)
        )
        - _n_log_n_delta(
            counts.sum(axis=1) + prev_counts, next_counts.sum() + self_count
        )
        - _n_log_n_delta(
            counts.sum(axis=0) + next_counts, prev_counts.sum() + self_count
        )
    )
    best_class = 1 + int(np.argmax(gains[1:]))
    update_counts(best_class, 1)
    return best_class


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    """Return the change in n log n when ``increment`` is added to ``counts``."""
    new_counts = counts + increment
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def _pack_neighbours_by_shard(bigrams: DataFrame) -> DataFrame:
    """Return one row per shard, with the left and right neighbours of its units packed into binary columns."""

    def pack_shard(shard_key: tuple[pa.Scalar], pairs: pa.Table) -> pa.Table:
        pairs, offsets = pairs.sort_by("unit"), np.array([0, len(pairs)])
        fields = {
            name: to_binary(pairs[name].to_numpy().astype(dtype), offsets)
            for name, dtype in _FIELD_DTYPES.items()
        }
        return pa.table({"shard": [shard_key[0].as_py()], **fields})

    neighbours = bigrams.selectExpr(
        "stack(2, left, right, true, right, left, false) AS (unit, neighbour, follows)",
        "count",
    )
    by_shard = neighbours.withColumn("shard", col("unit") % _NUM_SHARDS).groupBy(
        "shard"
    )
    return by_shard.applyInArrow(
        pack_shard,
        "shard long, " + ", ".join(f"{name} binary" for name in _FIELD_DTYPES),
    )


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            yield [
                from_binary(batch[name][row : row + 1], dtype)[0]
                for name, dtype in _FIELD_DTYPES.items()
            ]


def _count_class_bigrams(
    shards: DataFrame, unit_to_class: np.ndarray, n_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_classes**2)
        for units, neighbours, is_successor, counts in _unpack_shards(batches):
            total += np.bincount(
                unit_to_class[units] * n_classes + unit_to_class[neighbours],
                counts * is_successor,
                n_classes**2,
            )
        if total.any():
            yield pa.record_batch({"counts": [total.tobytes()]})

    # Safe to collect: at most one small matrix per shard.
    partial_counts, _ = from_binary(
        shards.mapInArrow(count_partition, "counts binary").toArrow()["counts"],
        np.float64,
    )
    return partial_counts.reshape(-1, n_classes, n_classes).sum(axis=0)


def _propose_moves(
    shards: DataFrame, unit_to_class: np.ndarray, class_bigrams: np.ndarray
) -> pa.Table:
    n_classes = len(class_bigrams)

    def reassign_shard_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for units, neighbours, is_successor, counts in _unpack_shards(batches):
            assignments = unit_to_class.copy()
            local_bigrams = class_bigrams.copy()
            self_counts = counts * (units == neighbours) * is_successor
            neighbour_counts = counts * (units != neighbours)
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(units)), len(units)]
            ):
                if (unit := units[start]) != BOUNDARY:
                    bins = (
                        assignments[neighbours[start:end]]
                        + n_classes * is_successor[start:end]
                    )
                    prev_counts, next_counts = np.bincount(
                        bins, neighbour_counts[start:end], 2 * n_classes
                    ).reshape(2, n_classes)
                    assignments[unit] = reassign_unit(
                        local_bigrams,
                        assignments[unit],
                        next_counts,
                        prev_counts,
                        self_counts[start:end].sum(),
                    )
            changed_units = np.flatnonzero(assignments != unit_to_class)
            yield pa.record_batch(
                {"unit": changed_units, "class": assignments[changed_units]}
            )

    return shards.mapInArrow(reassign_shard_units, "unit long, class long").toArrow()
