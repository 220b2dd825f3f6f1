from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    lower_words,
    generate_text,
    read_sample_texts,
    table,
)
from tillflow.llm import near_dedup, queries
from tillflow.llm.minhash import PostingLists, SimilarityConfig
from tillflow.llm.near_dedup import find_near_duplicates


def reference_near_dedup(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(lower_words, texts)
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_group, max_group = sorted((groups[left], groups[right]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def make_edge_case_texts() -> list[str | None]:
    """Build variants above and below the similarity threshold, a long transitive chain, and texts sharing a passage."""
    variants = [
        apply_random_edits(generate_text(1, 150), seed, 4 - seed % 5)
        for seed in range(120)
    ]
    chain = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(300, -1, -6)
    ]
    shared_prefix_texts = [
        generate_text(3, 100) + " " + generate_text(seed, seed % 25)
        for seed in range(100, 160)
    ]
    # The first pair has 17 and 20 shingles, for a Jaccard similarity of exactly 85%.
    boundary_texts = [
        generate_text(4, 21),
        generate_text(4, 24),
        generate_text(5, 20),
        generate_text(5, 24),
    ]
    long_texts = [
        generate_text(6, 200_000),
        apply_random_edits(generate_text(6, 200_000), 0, 500),
    ]
    return [
        *variants,
        *chain[::2],
        *shared_prefix_texts,
        *chain[1::2],
        *boundary_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("percent, block_size", [(85, 500_000), (85, 3000), (80, 1500)])
def test_groups_match_brute_force_reference(spark, percent, block_size):
    texts = (
        make_edge_case_texts()
        if block_size > 3000
        else [text for text in make_edge_case_texts() if len(text or "") < 10_000]
    )
    result_df = find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(percent), block_size
    )
    assert collect_sorted_by_id(result_df) == reference_near_dedup(texts, percent)


def test_skips_all_pairs_comparison_for_templated_texts_below_threshold(
    spark, monkeypatch
):
    template_words = generate_text(0, 160).split()
    texts = [
        " ".join(
            f"{word}{doc_id}" if position % 40 == 39 else word
            for position, word in enumerate(template_words)
        )
        for doc_id in range(300)
    ]
    monkeypatch.setattr(
        near_dedup,
        "_remaining_tiles",
        lambda _: pytest.fail("all blocks were made to meet"),
    )
    assert collect_sorted_by_id(
        find_near_duplicates(make_documents(spark, texts), SimilarityConfig(85), 5000)
    ) == reference_near_dedup(texts, 85)


def test_near_dedup_query_matches_reference_on_sample_data(spark, medium_dir):
    assert collect_sorted_by_id(
        queries.near_duplicate_groups(spark, medium_dir)
    ) == reference_near_dedup(read_sample_texts(medium_dir), 85)


def test_prefix_and_skip_merging_finds_all_rows_meeting_collision_threshold():
    signatures = np.random.default_rng(0).integers(0, 2, (200, 16))
    posting_lists = PostingLists(signatures)
    eligible = np.arange(200) % 3 > 0
    for row in range(200):
        expected = np.flatnonzero(
            eligible & ((signatures == signatures[row]).sum(axis=1) >= 11)
        )
        assert sorted(posting_lists.matches(row, 11, eligible)) == list(expected)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    actual = collect_sorted_by_id(
        find_near_duplicates(
            table(spark, [(5, "a b"), (5, "a b"), (None, "A  b"), (-1, None)])
        )
    )
    assert [row[1:] for row in actual] == [(0, -1, True), (1, 5, True), (1, 5, False)]
    assert find_near_duplicates(table(spark, [])).count() == 0
