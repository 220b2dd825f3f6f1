from __future__ import annotations

import os
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    read_sample_texts,
    table,
)
from tillflow.llm import queries
from tillflow.llm.substring_dedup import (
    RepeatSearchConfig,
    drop_repeats,
    remove_repeats,
)
from tillflow.llm.suffix_arrays import build_lcp_array, build_suffix_array


def reference_substring_dedup(texts: list[str | None], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 9, b"\x00" * 7])).map(
        b"".join
    ),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        min(limit, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(50, 1000, 4000),
        RepeatSearchConfig(9, 4000, 20_000),
    ],
)
def test_duplicate_spans_match_reference(spark, search):
    passage = generate_text(0, 40)
    shared_passage_texts = [
        f"{generate_text(seed, 15)} {passage} {generate_text(seed % 7, 12)}"
        for seed in range(1, 90)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(100, 200), seed, 4) for seed in range(10)
    ]
    # The two halves are adjacent in a shard, but a match must not cross a document boundary.
    digits = "".join(map(str, range(100, 150)))
    boundary_texts = [
        passage[:60] + digits[:30],
        digits[30:60] + passage[:60],
        digits[:60],
        digits[:50],
        digits[:49],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *shared_passage_texts,
        *near_duplicates,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "x" * 70,
        generate_text(200, 60_000),
        generate_text(200, 61_000),
    ]
    assert collect_sorted_by_id(
        remove_repeats(make_documents(spark, texts), search)
    ) == reference_substring_dedup(texts, search.window)


def test_repeated_passages_query_matches_reference(spark, medium_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_substring_dedup(
            read_sample_texts(medium_dir), 50
        )
    ]
    assert (
        collect_sorted_by_id(queries.repeated_passages(spark, medium_dir)) == expected
    )


def test_deduplication_preserves_valid_utf8_and_input_columns(spark):
    passage = generate_text(0, 20)
    # These characters share their first or last UTF-8 byte, so the duplicate span splits them.
    docs_df = make_documents(
        spark, [f"é{passage}é", f"before ũ{passage}è after", passage, None, ""]
    )
    deduplicated_df = drop_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        (0, f"é{passage}é"),
        (1, "before  after"),
        (3, None),
        (4, ""),
    ]


def test_handles_duplicate_and_null_ids_and_empty_input(spark):
    text = generate_text(0, 20)
    results = collect_sorted_by_id(
        remove_repeats(table(spark, [(3, text), (3, text), (None, text + "!")]))
    )
    assert [row.kept_bytes for row in results] == [text.encode(), b"!"]
    assert remove_repeats(table(spark, [])).count() == 0
