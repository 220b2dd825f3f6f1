"""Fuzzy name matching by edit distance, using blocking to avoid comparing all pairs.

Each reference name is split into ``max_distance + 2`` segments. After ``max_distance`` edits, at least two
remain intact and appear in the query name, shifted by at most the number of preceding edits. Joining on those
two finds every match with few false positives (based on the partition filter of Li et al., "Pass-Join", 2011).

Names with a common stem share its segments and can form an oversized block (``family``). Such blocks are
re-split where their names differ and probed again. Split points affect only the candidates, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    levenshtein,
    lit,
    log,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from tillflow.operators.joins import lookup, union_all
from tillflow.operators.rules import all_not_null
from tillflow.session import materialize

# A block is re-split when more than this many reference names share its signature.
BLOCK_SIZE_THRESHOLD = 32

_MAX_REBLOCKING_ROUNDS = 2
_PROBE_FIELDS = ("first", "second", "first_shift", "second_shift", "growth")


def find_closest_names(
    queries: DataFrame, references: DataFrame, group_col: str, max_distance: int
) -> DataFrame:
    """For each group and ``name`` in ``queries``, find the ``id`` and ``distance`` of the group's closest reference.

    Ties are broken by the lowest ID. Names with no match within ``max_distance`` edits are omitted.
    """
    keys = [group_col, "name"]
    query_names = queries.filter(all_not_null(*keys)).select(*keys).distinct()
    references = materialize(
        references.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.min("id").alias("id"))
    )
    exact_matches = query_names.join(references, keys).withColumn("distance", lit(0))

    fuzzy_matches = (
        generate_candidate_pairs(
            query_names.join(references, keys, "left_anti"),
            references,
            group_col,
            max_distance,
        )
        .withColumn("distance", levenshtein("name", "listed_name", max_distance))
        .filter("distance >= 0")
        .groupBy(*keys)
        .agg(F.min(struct("distance", "id")).alias("best"))
    )
    return exact_matches.unionByName(fuzzy_matches.select(*keys, "best.*"))


def generate_candidate_pairs(
    queries: DataFrame, references: DataFrame, group_col: str, max_distance: int
) -> DataFrame:
    """Return the distinct candidate pairs to compare, as ``group_col, name, listed_name, id``."""
    num_segments = max_distance + 2
    length = col("length")
    index_specs = [(*pair, 0, 0, 0) for pair in combinations(range(num_segments), 2)]
    probe_specs = list(_generate_probes(max_distance))
    even_split_points = array(
        *(floor(length * i / num_segments).cast("int") for i in range(num_segments + 1))
    )
    initial_block_cols = {
        "family": xxhash64(group_col, length),
        "cuts": even_split_points,
    }
    candidate_lengths = sequence(
        greatest(F.length("name") - max_distance, lit(0)),
        F.length("name") + max_distance,
    )
    blocked_references = (
        references.withColumn("length", F.length("name"))
        .withColumns(initial_block_cols)
        .drop("length")
    )
    blocked_queries = (
        queries.withColumn("length", explode(candidate_lengths))
        .withColumns(initial_block_cols)
        .drop("length")
    )

    def join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
        return lookup(
            probes,
            index.withColumnRenamed("name", "listed_name"),
            [group_col, "signature"],
            "inner",
        )

    candidates = []
    index, probes = _compute_signatures(
        blocked_references, index_specs
    ), _compute_signatures(blocked_queries, probe_specs)
    for _ in range(_MAX_REBLOCKING_ROUNDS):
        # The block ID is a hash of its members, so signatures shared by the same set of names map to one block.
        block_sizes = index.groupBy("signature").agg(
            count("*").alias("size"), bit_xor(xxhash64(group_col, "name"))
        )
        oversized_blocks = materialize(
            block_sizes.filter(col("size") > BLOCK_SIZE_THRESHOLD)
            .drop("size")
            .toDF("signature", "family")
        )
        if oversized_blocks.isEmpty():
            break
        candidates.append(
            join_on_signature(
                probes, lookup(index, oversized_blocks, ["signature"], "left_anti")
            )
        )
        blocked_references, blocked_queries = (
            materialize(
                lookup(side, oversized_blocks, ["signature"], "inner")
                .drop("signature")
                .distinct()
            )
            for side in (index, probes)
        )
        split_points = materialize(
            _compute_split_points(blocked_references, num_segments)
        )
        index = _compute_signatures(
            lookup(blocked_references, split_points, ["family"], "inner"), index_specs
        )
        probes = _compute_signatures(
            lookup(blocked_queries, split_points, ["family"], "inner"), probe_specs
        )
    return (
        union_all(*candidates, join_on_signature(probes, index))
        .drop("signature")
        .distinct()
    )


def _compute_split_points(
    blocked_references: DataFrame, num_segments: int
) -> DataFrame:
    """Compute split points (``cuts``) that give equally selective segments for each block of same-length names."""
    positions = blocked_references.withColumn(
        "position", explode(sequence(lit(1), F.length("name")))
    )
    char_counts = positions.groupBy(
        "family", "position", substring("name", col("position"), 1)
    ).count()
    # Collision entropy: the negative log probability that two names have the same character at a position.
    entropy = log(F.sum("count") ** 2 / F.sum(col("count") ** 2)).alias("information")
    block_window = Window.partitionBy("family")
    entropy_to_midpoint = (
        F.sum("information").over(block_window.orderBy("position"))
        - col("information") / 2
    )
    position_stats = char_counts.groupBy("family", "position").agg(entropy)
    position_stats = position_stats.withColumn(
        "share", entropy_to_midpoint / F.sum("information").over(block_window)
    )
    split_points = array(
        *(count_if(col("share") < i / num_segments) for i in range(num_segments)),
        count("*"),
    )
    return position_stats.groupBy("family").agg(
        split_points.cast("array<int>").alias("cuts")
    )


def _generate_probes(max_distance: int) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PROBE_FIELDS`` tuple for each way ``first`` and ``second`` can be the first two intact segments."""
    last_segment = max_distance + 1
    delta_range = range(-max_distance, max_distance + 1)
    for (first, second), deltas in product(
        combinations(range(last_segment + 1), 2), product(delta_range, repeat=3)
    ):
        # Deltas are length changes before, between and after the pair; each skipped segment costs at least one edit.
        gap_sizes = (first, second - first - 1, last_segment - second)
        min_edits = (
            max(abs(deltas[0]), gap_sizes[0])
            + max(abs(deltas[1]), gap_sizes[1])
            + abs(deltas[2])
        )
        if min_edits <= max_distance and all(
            gap_size or not delta for gap_size, delta in zip(gap_sizes, deltas)
        ):
            yield first, second, deltas[0], deltas[0] + deltas[1], sum(deltas)


def _compute_signatures(
    names: DataFrame, probe_specs: list[tuple[int, ...]]
) -> DataFrame:
    """Return one row per name and length-compatible probe, with a hash of the block ID and the two segments."""
    structs_sql = ", ".join(
        f"struct({', '.join(map(str, spec))})" for spec in probe_specs
    )
    split_points = col("cuts")
    first = col("first")
    second = col("second")

    def extract_segment(index: Column, shift_col: str) -> Column:
        return substr(
            col("name"),
            split_points[index] + col(shift_col) + 1,
            split_points[index + 1] - split_points[index],
        )

    signature = xxhash64(
        "family",
        first,
        second,
        extract_segment(first, "first_shift"),
        extract_segment(second, "second_shift"),
    )
    return (
        names.select("*", inline(expr(f"array({structs_sql})")).alias(*_PROBE_FIELDS))
        .filter(F.length("name") - col("growth") == element_at(split_points, -1))
        .select(*names.drop("family", "cuts").columns, signature.alias("signature"))
    )
