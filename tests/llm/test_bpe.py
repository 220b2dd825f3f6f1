from __future__ import annotations

import json
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
    table,
)
from tillflow.llm import bpe, queries

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "aa",
    "a",
    "!!",
    " ",
    "\u0338",
]
WHITE_SPACE = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\u00a0", "\u3000", "à"]


@pytest.fixture(scope="module")
def verbatim_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def verbatim(verbatim_file) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.Vocabulary.load(verbatim_file), Tokenizer.from_file(str(verbatim_file))


def encode_texts(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    encoded_batches = vocabulary.encoded(
        [
            pa.record_batch(
                {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
            )
        ]
    )
    return [
        tokens[start:end].tolist()
        for _, tokens, offsets in encoded_batches
        for start, end in pairwise(offsets)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(vocabulary, tokenizer, texts):
    assert encode_texts(vocabulary, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_matches_reference_for_basic_multilingual_plane(vocabulary, tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"A{char}b {char}{char}'s" for char in characters]
    assert encode_texts(vocabulary, texts) == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_round_trip_matches_reference_for_edge_case_and_long_texts(
    spark, vocabulary, tokenizer
):
    texts = [*EDGE_CASE_TEXTS, "".join(FRAGMENTS), generate_text(0, 250_000)]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = bpe.encode(make_documents(spark, texts), vocabulary)
    assert [row.ids for row in collect_sorted_by_id(encoded_df)] == expected
    decoded = [
        row.decoded for row in collect_sorted_by_id(bpe.decode(encoded_df, vocabulary))
    ]
    assert decoded == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_round_trip_query_matches_reference_on_sample_data(spark, small_dir, tokenizer):
    for row, text in zip(
        collect_sorted_by_id(queries.token_round_trip(spark, small_dir)),
        read_sample_texts(small_dir),
        strict=True,
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (
            row.decoded_sha256
            == sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest()
        )


def test_handles_duplicates_nulls_invalid_token_ids_and_empty_input(spark, vocabulary):
    encoded_df = bpe.encode(
        table(spark, [(1, "a"), (1, "a"), (None, None)]), vocabulary
    )
    assert collect_sorted_by_id(encoded_df) == [(1, [320]), (1, [320]), (None, [])]
    assert bpe.encode(table(spark, []), vocabulary).count() == 0
    invalid_df = spark.createDataFrame(
        [(1, [None, -1, 320, 10**6]), (2, None)], "doc_id long, ids array<int>"
    )
    assert collect_sorted_by_id(bpe.decode(invalid_df, vocabulary)) == [
        (1, "a</w>"),
        (2, ""),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + WHITE_SPACE) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=8,
    )
)
def test_byte_level_bpe_matches_reference_for_arbitrary_text(verbatim, texts):
    vocabulary, tokenizer = verbatim
    assert encode_texts(vocabulary, texts) == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_byte_level_bpe_matches_reference_for_characters_adjacent_to_whitespace(
    verbatim,
):
    vocabulary, tokenizer = verbatim
    texts = [
        f"A{chr(code_point)}  {chr(code_point)}\n\nb"
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert encode_texts(vocabulary, texts) == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


def test_byte_level_bpe_round_trip_is_lossless(spark, verbatim):
    vocabulary, tokenizer = verbatim
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS + WHITE_SPACE),
        generate_text(0, 250_000),
    ]
    decoded_df = bpe.decode(
        bpe.encode(make_documents(spark, texts), vocabulary), vocabulary
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        text or "" for text in texts
    ]
    truncated_utf8_ids = tokenizer.encode("漢字👩").ids[1:-1]
    assert vocabulary.decoded(pa.array([truncated_utf8_ids]))[
        0
    ].as_py() == tokenizer.decode(truncated_utf8_ids)


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"normalizer": {"type": "NFKC"}}, "word ends"),
        ({"model": {"type": "WordPiece"}}, "word ends"),
        (
            {"added_tokens": [{"id": 50256, "content": "<mask>", "lstrip": True}]},
            "white space",
        ),
    ],
)
def test_rejects_unsupported_tokenizer_config(
    verbatim_file, tmp_path, change, complaint
):
    config_path = tmp_path / "changed.json"
    config_path.write_text(json.dumps(json.loads(verbatim_file.read_bytes()) | change))
    with pytest.raises(ValueError, match=complaint):
        bpe.Vocabulary.load(config_path)
