from __future__ import annotations

import zlib
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_texts,
    table,
)
from tillflow.llm import queries
from tillflow.llm.packing import best_fit, pack_documents, assemble_sequences


@given(st.lists(st.integers(1, 20)))
def test_best_fit_selects_window_with_smallest_sufficient_capacity(lengths):
    remaining_capacity = {}
    for length, (window, offset) in zip(lengths, best_fit(lengths, 20), strict=True):
        min_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=20,
        )
        assert remaining_capacity.get(window, 20) == min_capacity == 20 - offset
        remaining_capacity[window] = min_capacity - length


def test_packing_plan_assigns_every_token_once_with_low_padding(
    spark, medium_dir, tokenizer
):
    chunks = queries.packing_plan(spark, medium_dir).collect()
    expected = []
    for doc_id, encoding in enumerate(
        tokenizer.encode_batch(read_sample_texts(medium_dir), add_special_tokens=False)
    ):
        ids = np.array([*encoding.ids, 1], "<u4")
        doc_chunks = (
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
        expected += [
            (doc_id, start, len(tokens), zlib.crc32(tokens), len(ids))
            for start, tokens in doc_chunks
        ]
    assert sorted(chunk[:5] for chunk in chunks) == expected

    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= 2048
    assert sum(chunk.length for chunk in chunks) > 0.99 * 2048 * len(sequences)


def test_packing_is_lossless_and_independent_of_partitioning(
    spark, vocabulary, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, seed % 9) for seed in range(60)),
    ]
    packed_df = pack_documents(
        make_documents(spark, texts), vocabulary, end_id=1, window=24, pool_pieces=1000
    )
    sequences_by_id = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=70_000, window=24).collect()
    }
    chunks = sorted(packed_df.collect())
    reconstructed_ids = [[] for _ in texts]
    for chunk in chunks:
        sequence = np.frombuffer(sequences_by_id[chunk.sequence_id].ids, "<u4")
        reconstructed_ids[chunk.doc_id] += sequence[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    for row in sequences_by_id.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [70_000] * (24 - row.n_tokens)
        )
    repacked_df = pack_documents(
        make_documents(spark, texts).repartition(3),
        vocabulary,
        end_id=1,
        window=24,
        pool_pieces=1000,
    )
    assert sorted(repacked_df.collect()) == chunks


def test_handles_duplicate_ids_null_ids_and_empty_input(spark, vocabulary):
    packed_df = pack_documents(
        table(spark, [(1, "a"), (1, "a"), (None, None)]), vocabulary, end_id=1
    )
    assert sorted((chunk.offset, chunk.length) for chunk in packed_df.collect()) == [
        (0, 2),
        (2, 1),
    ]
    assert pack_documents(table(spark, []), vocabulary, end_id=1).count() == 0
