"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping the first.
2. Index the remaining documents by each (coordinate, value) of their signature. Two documents with enough collisions
   must share one of their shortest posting lists, so only that prefix of each document's lists is probed.
3. Merge posting lists with the same minimum document id (the hub) into one candidate group. Each text is then
   shuffled to a few groups instead of once per posting list.
4. Count collisions within each candidate group and verify qualifying pairs against the full shingle sets.
   Each task returns only the components it merged, never the individual pairs.
5. Split candidate groups that are too large for one task into overlapping blocks, which merges a cluster of duplicates
   at linear cost. Then prune texts with too many unique shingles to match any other. Compare everything still
   outside the largest component with all other members, block by block, so no match is missed.

For prefix filtering and skip merging, see Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches", 2008.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.arrays import split_batches, to_list_array
from tillflow.llm.corpus import (
    filter_by_ids,
    find_duplicates_by_digest,
    hash_bucket,
    map_text_batches,
    select_texts,
    with_unique_ids,
    exclude_by_ids,
)
from tillflow.llm.minhash import SimilarityConfig, merge_similar_groups
from tillflow.operators.components import connected_components
from tillflow.operators.joins import broadcast_if_small, lookup
from tillflow.session import Materializer, materialize, scratch_tables

# Number of shingles and signature values per block. A task holds two blocks, at about 50 bytes per value.
BLOCK_SIZE = 500_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each document.

    Words are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum id in the connected
    component of near duplicates, and that document is marked ``kept``. Null, empty and blank texts have no shingles
    and never match. Long texts are not truncated. Ids are made unique by ``with_unique_ids``.
    ``block_size`` limits memory per task and does not affect the result.
    """
    docs = with_unique_ids(select_texts(docs))
    with scratch_tables(docs.sparkSession) as keep:
        signatures = keep(_compute_signatures(docs, similarity))
        duplicates = keep(
            find_duplicates_by_digest(signatures.filter("n_shingles > 0"))
        )
        members = keep(
            _find_candidate_groups(
                exclude_by_ids(signatures.filter("n_shingles > 0"), duplicates),
                similarity,
            )
        )
        components = _find_duplicate_components(
            members, docs, similarity, block_size, keep
        )
        shingle_counts = signatures.select("doc_id", "n_shingles").join(
            duplicates, "doc_id", "left"
        )
        with_components = lookup(
            shingle_counts.withColumn("node", coalesce("original_id", "doc_id")),
            components,
            ["node"],
        )
        result = with_components.select(
            "doc_id", "n_shingles", coalesce("component", "node").alias("component_id")
        )
        return materialize(result).withColumn(
            "kept", col("doc_id") == col("component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each group of near duplicates, preserving all columns."""
    docs = with_unique_ids(docs)
    return exclude_by_ids(
        docs, find_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = similarity.shingle_sets(chunk["text"])
            offsets = np.arange(len(shingle_sets) + 1) * similarity.coordinates
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in shingle_sets
                    ],
                    "signature": to_list_array(
                        similarity.signatures(shingle_sets).ravel(), offsets
                    ),
                }
            )

    return map_text_batches(
        docs,
        minhash_batches,
        "doc_id long, n_shingles long, digest binary, signature array<long>",
    )


def _find_candidate_groups(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``hub, doc_id, weight`` rows such that any two documents with enough collisions share a hub."""
    coordinates = signatures.select(
        "doc_id", posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "doc_id", xxhash64("coordinate", "value").alias("list")
    )
    posting_lists = postings.groupBy("list").agg(
        count("*").alias("length"), F.min("doc_id").alias("hub")
    )
    shared_postings = lookup(
        postings, posting_lists.filter("length > 1"), ["list"], "inner"
    )
    lists_by_length = sort_array(collect_list(struct("length", "list", "hub")))
    doc_lists = shared_postings.groupBy("doc_id").agg(lists_by_length.alias("lists"))
    # Single-document posting lists were filtered out, but they sort first and still count towards the prefix.
    prefix_length = size("lists") - similarity.matches_needed() + 1
    hub = explode(array_distinct(F.slice("lists.hub", 1, prefix_length)))
    members = doc_lists.filter(prefix_length > 0).select(hub.alias("hub"), "doc_id")
    weights = signatures.select(
        "doc_id", (col("n_shingles") + similarity.coordinates).alias("weight")
    )
    return members.join(weights, "doc_id")


def _find_duplicate_components(
    members: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
    keep: Materializer,
) -> DataFrame:
    """Return ``node, component`` for each document that has a near duplicate."""

    def compute_components(assignments: DataFrame) -> DataFrame:
        return connected_components(
            keep(_find_duplicate_edges(assignments, docs, similarity)), keep
        )

    components = compute_components(
        keep(_assign_overlapping_blocks(members, block_size))
    )
    members = members.join(components.toDF("doc_id", "group"), "doc_id", "left")
    members = members.withColumn("group", coalesce("group", "doc_id"))
    unresolved = keep(
        _find_unresolved_members(members, block_size, heavier_than=block_size)
    )
    if not unresolved.isEmpty():
        unresolved = keep(
            _find_unresolved_members(
                keep(_prune_candidates(unresolved, docs, similarity)),
                block_size,
                heavier_than=0,
            )
        )
    if unresolved.isEmpty():
        return components
    merged = compute_components(keep(_remaining_tiles(unresolved)))
    remapped = lookup(components, merged.toDF("component", "merged"), ["component"])
    remapped = remapped.select(
        "node", coalesce("merged", "component").alias("component")
    )
    return keep(remapped.unionByName(merged).distinct())


def _assign_overlapping_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash each candidate group into blocks with two different salts, so overlapping members connect the blocks."""
    hub_sizes = members.groupBy("hub").agg(
        count("*").alias("members"), _block_count(F.sum("weight"), block_size, "blocks")
    )
    candidates = lookup(members, hub_sizes.filter("members > 1"), ["hub"], "inner")
    blocks = array_distinct(
        array(*(hash_bucket(col("blocks"), "doc_id", lit(salt)) for salt in range(2)))
    )
    return candidates.select(
        "hub",
        explode(blocks).alias("tile"),
        lit(0).alias("side"),
        "doc_id",
        col("doc_id").alias("group"),
    )


def _find_unresolved_members(
    members: DataFrame, block_size: int, heavier_than: int
) -> DataFrame:
    """Return members of oversized, multi-component candidate groups, with block counts inside and outside the largest component."""
    weights = members.groupBy("hub", "group").agg(F.sum("weight").alias("weight"))
    hubs = weights.groupBy("hub").agg(
        F.sum("weight").alias("total"), F.max(struct("weight", "group")).alias("main")
    )
    unresolved_hubs = hubs.filter(
        col("total") > greatest("main.weight", lit(heavier_than))
    ).select(
        "hub",
        col("main.group").alias("main_group"),
        _block_count(col("total") - col("main.weight"), block_size, "outer_blocks"),
        _block_count(col("main.weight"), block_size, "main_blocks"),
    )
    return lookup(members, unresolved_hubs, ["hub"], "inner")


def _prune_candidates(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that have too many unique shingles to reach the similarity threshold.

    This avoids pairwise comparison of large sets of templated documents that all fall just below the threshold.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = similarity.shingle_sets(chunk["text"])
            doc_ids = np.repeat(
                chunk["doc_id"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shingle": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    shingles = map_text_batches(
        filter_by_ids(docs, members), explode_shingles, "doc_id long, shingle long"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("unshared"))
    )
    n_shingles = col("weight") - similarity.coordinates
    min_sizes = members.groupBy("hub").agg(F.min(n_shingles).alias("smallest"))
    n_unique = zeroifnull("unshared")
    min_union_size = n_unique + greatest("smallest", n_shingles - n_unique)
    member_stats = lookup(
        members.join(unique_counts, "doc_id", "left"), min_sizes, ["hub"], "inner"
    )
    candidates = member_stats.filter(
        100 * (n_shingles - n_unique) >= similarity.percent * min_union_size
    )
    return candidates.select("hub", "doc_id", "weight", "group")


def _remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign tiles that pair each block outside the largest component with every block in its candidate group."""
    outer_blocks = col("outer_blocks")
    main_blocks = col("main_blocks")
    in_main = col("group") == col("main_group")
    block = when(in_main, outer_blocks + hash_bucket(main_blocks, "doc_id")).otherwise(
        hash_bucket(outer_blocks, "doc_id")
    )
    paired_block = explode(
        sequence(
            lit(0),
            when(in_main, outer_blocks).otherwise(outer_blocks + main_blocks) - 1,
        )
    )
    assignments = unresolved.withColumn("side", block).withColumn(
        "partner", paired_block
    )
    tile = least("side", "partner") * (outer_blocks + main_blocks) + greatest(
        "side", "partner"
    )
    return assignments.select("hub", tile.alias("tile"), "side", "doc_id", "group")


def _block_count(weight: Column, block_size: int, name: str) -> Column:
    return ceil(weight / block_size).alias(name)


def _find_duplicate_edges(
    assignments: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``low, high`` edges between groups with near duplicates in a tile. Two-sided tiles compare across sides."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("side", "ascending"), ("doc_id", "ascending")])
        sides = tile["side"].to_numpy()
        old_groups = tile["group"].to_numpy()
        new_groups = merge_similar_groups(
            tile["text"],
            old_groups,
            similarity,
            divide=int(np.searchsorted(sides, sides[-1])) or None,
        )
        return pa.table(
            {
                "low": new_groups[new_groups < old_groups],
                "high": old_groups[new_groups < old_groups],
            }
        )

    assigned_docs = lookup(docs, broadcast_if_small(assignments), ["doc_id"], "inner")
    return assigned_docs.groupBy("hub", "tile").applyInArrow(
        find_tile_edges, "low long, high long"
    )
