"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary, matching the ``tokenizers`` library's output.

Each task deduplicates the words in its texts, then pre-tokenizes them into distinct pieces. It applies merges to all
pieces at once in rank order (see ``pair_index``), then reassembles the token sequence for each text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col

from tillflow.llm.arrays import (
    lengths_to_offsets,
    split_batches,
    from_binary,
    concat_ranges,
    release_memory,
    to_list_array,
)
from tillflow.llm.corpus import map_text_batches, select_texts
from tillflow.llm.pair_index import MergeTable, PairIndex
from tillflow.llm.spellings import (
    TokenizationScheme,
    Splitter,
    byte_symbols,
    detect_tokenization_scheme,
)

# Number of chunks in a partition that share one pair index. Higher values mean fewer words are encoded repeatedly.
_CHUNKS_PER_INDEX = 32
_WORDS_PER_BATCH = 50_000
# Prefix that distinguishes special tokens from regular pieces, which never contain a space after punctuation.
_SPECIAL_TOKEN_MARKER = "! "

# Unsupported model and special token options in a vocabulary file, which would change the token IDs.
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Its ``spelling`` scheme either preserves text or normalizes it to lowercase words."""

    tokens: pa.Array
    merges: MergeTable
    # Token ID for each byte value, in non-final and final positions of a piece respectively.
    inner_ids: np.ndarray
    final_ids: np.ndarray
    special_ids: dict[str, int]
    spelling: TokenizationScheme

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a ``tokenizers`` JSON file. Raises ``ValueError`` for unsupported tokenizers."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        scheme = detect_tokenization_scheme(config)
        if not scheme or "merges" not in model or any(map(model.get, _MODEL_OPTIONS)):
            raise ValueError(
                f"{path} is neither a verbatim byte-level BPE vocabulary nor one with word ends"
            )
        for token in config["added_tokens"]:
            if re.search(r"\s", token["content"]) or any(
                map(token.get, _TOKEN_OPTIONS)
            ):
                raise ValueError(
                    f"{path} has the special token {token['content']!r}, which depends on white space"
                )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = model["vocab"] | special_ids
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = np.array(
            [
                (ids[left], ids[right], ids[left + right])
                for left, right in model["merges"]
            ],
            np.int32,
        )
        return cls(
            tokens=scheme.contents(sorted(ids, key=ids.get)),
            merges=MergeTable(merges, len(ids)),
            inner_ids=np.array([ids[symbol] for symbol in byte_symbols()], np.int32),
            final_ids=np.array(
                [ids[symbol + word_suffix] for symbol in byte_symbols()], np.int32
            ),
            special_ids=special_ids,
            spelling=scheme,
        )

    def encoded(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode a partition's ``doc_id, text`` batches, yielding document IDs, token IDs and offsets for each chunk."""

        def split_words(
            chunk: pa.RecordBatch,
        ) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
            words = self.spelling.words(chunk["text"])
            # Copy the document IDs, since a slice would keep the entire batch's text in memory.
            return (
                pa.concat_arrays([chunk["doc_id"]]),
                words.vocabulary,
                words.ids,
                words.bounds,
            )

        for chunks in batched(
            map(split_words, split_batches(batches)), _CHUNKS_PER_INDEX
        ):
            dict_encoded = pa.concat_arrays(
                [vocabulary for _, vocabulary, _, _ in chunks]
            ).dictionary_encode()
            tokens, offsets = self._encode_words(dict_encoded.dictionary)
            release_memory()
            word_indices = dict_encoded.indices.to_numpy()
            for doc_ids, vocabulary, local_ids, text_offsets in chunks:
                yield doc_ids, *_gather_tokens(
                    tokens, offsets, word_indices[local_ids], text_offsets
                )
                word_indices = word_indices[len(vocabulary) :]

    def decoded(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text."""
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return self.spelling.joined(
            to_list_array(self.tokens.take(ids.flatten()), offsets)
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split, pieces, counts = self._splitter(), [], []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            pieces_per_word = [
                split(word.decode(errors="replace"))
                for word in words[start : start + _WORDS_PER_BATCH].to_pylist()
            ]
            pieces.append(
                pa.array(list(chain.from_iterable(pieces_per_word)), pa.string())
            )
            counts += map(len, pieces_per_word)
        dict_encoded = (
            pa.chunked_array(pieces, pa.string()).combine_chunks().dictionary_encode()
        )
        release_memory()
        tokens, offsets = PairIndex(
            *self._symbols(dict_encoded.dictionary), self.merges
        ).merge_all()
        return _gather_tokens(
            tokens, offsets, dict_encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    def _splitter(self) -> Splitter:
        """Return a function that splits a word on special tokens, marks them, and pre-tokenizes the remaining text."""
        special_pattern = re.compile(
            "("
            + (
                "|".join(map(re.escape, sorted(self.special_ids, reverse=True)))
                or "(?!)"
            )
            + ")"
        )
        pre_tokenize = self.spelling.splitter()

        def split(word: str) -> list[str]:
            if word in self.special_ids:
                return [_SPECIAL_TOKEN_MARKER + word]
            if special_pattern.search(word):
                return [
                    piece
                    for part in special_pattern.split(word)
                    for piece in split(part)
                ]
            return pre_tokenize(word)

        return split

    def _symbols(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' symbol IDs and offsets before merging: one ID per byte, or a single ID for a special token."""
        data, offsets = from_binary(pieces)
        symbols = self.inner_ids[data]
        keep_mask = np.ones(len(data), bool)
        symbols[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
        for content, special_id in self.special_ids.items():
            if (
                piece_index := pieces.index(_SPECIAL_TOKEN_MARKER + content).as_py()
            ) >= 0:
                symbols[offsets[piece_index]] = special_id
                keep_mask[offsets[piece_index] + 1 : offsets[piece_index + 1]] = False
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids`` without adding tokens or truncating. Null or empty text yields no IDs.

    ``with_decoded`` adds the same ``decoded`` column as :func:`decode`, avoiding a second round trip to Python.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, offsets in vocabulary.encoded(batches):
            batch = pa.record_batch(
                {"doc_id": doc_ids, "ids": to_list_array(tokens, offsets)}
            )
            yield (
                batch.append_column("decoded", vocabulary.decoded(batch["ids"]))
                if with_decoded
                else batch
            )

    output_schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_text_batches(select_texts(docs), encode_partition, output_schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, decoded`` using the vocabulary's tokenization scheme, keeping special tokens.

    Null lists are treated as empty. Null and out-of-vocabulary IDs are skipped.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": vocabulary.decoded(batch["ids"])}
            )

    valid_ids = F.filter(
        coalesce("ids", array()),
        lambda token_id: token_id.between(0, len(vocabulary.tokens) - 1),
    )
    df = encoded.select(col("doc_id").cast("long"), valid_ids.alias("ids"))
    return df.mapInArrow(decode_partition, "doc_id long, decoded string")


def _gather_tokens(
    tokens: np.ndarray,
    offsets: np.ndarray,
    segment_ids: np.ndarray,
    sequence_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the tokens of deduplicated segments by ``segment_ids``, returning the tokens and offsets of the full sequences."""
    lengths = offsets[segment_ids + 1] - offsets[segment_ids]
    return (
        tokens[concat_ranges(offsets[segment_ids], lengths)],
        lengths_to_offsets(lengths)[sequence_offsets],
    )
