"""BPE tokenization schemes: how text is pre-tokenized before merging, and how tokens are decoded.

Both schemes first split texts into ``words`` that no pre-token crosses, so each distinct word is pre-tokenized once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from tillflow.llm.words import TokenizedTexts, split_preserving_whitespace, split_words

Splitter = Callable[[str], list[str]]

# Normalizer config of a lowercasing tokenizer: apply NFC, collapse whitespace and lowercase.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Default pre-tokenization pattern for byte-level tokenizers whose config does not specify one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin letters and symbols, space and line feed, which are stable across Unicode versions and unchanged by NFC.
# Outside this set, Python's Unicode tables sometimes differ from those the tokenizers use.
_PLAIN_WORD_PATTERN = re.compile("[\n -~¡-ɏ]+")


@dataclass(frozen=True)
class LowercaseWordScheme:
    """Scheme that lowercases text and drops whitespace. Decoding joins the raw vocabulary tokens with spaces."""

    pattern: str

    def words(self, texts: pa.Array) -> TokenizedTexts:
        return split_words(texts)

    def splitter(self) -> Splitter:
        fast_split, fallback_split = _compile_splitters(self.pattern)
        normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        return lambda word: (
            fast_split(word.lower())
            if _PLAIN_WORD_PATTERN.fullmatch(word)
            else fallback_split(normalize(word))
        )

    def contents(self, tokens: list[str]) -> pa.Array:
        return pa.array(tokens)

    def joined(self, contents: pa.ListArray) -> pa.Array:
        return pc.binary_join(contents, " ")


@dataclass(frozen=True)
class VerbatimScheme:
    """Lossless byte-level scheme. If the token IDs start or end mid-character, the partial bytes decode to U+FFFD."""

    def words(self, texts: pa.Array) -> TokenizedTexts:
        return split_preserving_whitespace(texts)

    def splitter(self) -> Splitter:
        fast_split, fallback_split = _compile_splitters(_BYTE_LEVEL_PATTERN)
        return lambda word: (
            fast_split(word)
            if _PLAIN_WORD_PATTERN.fullmatch(word)
            else fallback_split(word)
        )

    def contents(self, tokens: list[str]) -> pa.Array:
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        return pa.array(
            [
                (
                    bytes(map(symbol_to_byte.get, token))
                    if symbol_to_byte.keys() >= set(token)
                    else token.encode()
                )
                for token in tokens
            ]
        )

    def joined(self, contents: pa.ListArray) -> pa.Array:
        texts = pc.binary_join(contents, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


TokenizationScheme = LowercaseWordScheme | VerbatimScheme


def detect_tokenization_scheme(config: dict) -> TokenizationScheme | None:
    """Return the scheme described by a parsed ``tokenizers`` config file, or None if it is unsupported."""
    normalizer, pre_tokenizer, decoder = (
        config[key] or {} for key in ("normalizer", "pre_tokenizer", "decoder")
    )
    steps = pre_tokenizer.get("pretokenizers", [])
    if normalizer.get("normalizers") == _LOWERCASE_NORMALIZERS and [
        step["type"] for step in steps
    ] == ["Split", "ByteLevel"]:
        return None if decoder else LowercaseWordScheme(steps[0]["pattern"]["Regex"])
    if (
        not normalizer
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
    ):
        return (
            VerbatimScheme()
            if pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            else None
        )
    return None


def byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: its Latin-1 character if visible, else a substitute from U+0100 upward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _compile_splitters(pattern: str) -> tuple[Splitter, Splitter]:
    """Compile two splitters for a pattern: a fast path for plain words and a fallback that is correct for any input."""
    pre_tokenize = pre_tokenizers.Split(
        Regex(pattern), "removed", invert=True
    ).pre_tokenize_str
    return regex.compile(pattern).findall, lambda word: [
        pre_token for pre_token, _ in pre_tokenize(word)
    ]
