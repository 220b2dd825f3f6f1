"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) * P(word | class).

See Brown et al., "Class-Based n-gram Models of Natural Language", 1992. Texts are split on ASCII whitespace, with A-Z
lowercased and one end token appended. Classes are learned by exchange clustering of units. Each frequent word is its
own unit. Rarer words have too few neighbours to cluster individually and are bucketed into units by suffix, which also
gives out-of-vocabulary words a class. Every word keeps its own count, regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    log10,
    zeroifnull,
)

from tillflow.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    split_batches,
    from_binary,
    mix64,
    to_list_array,
)
from tillflow.llm.corpus import map_text_batches, select_texts, with_unique_ids
from tillflow.llm.exchange import BOUNDARY, cluster_units
from tillflow.llm.words import LOWER_CASE, TokenizedTexts, split_words
from tillflow.operators.joins import lookup
from tillflow.session import materialize, scratch_tables

# Absolute discount subtracted from each word's count and redistributed to the unknown words of its class.
# A class is assumed to have one more unknown word than it has known words.
DISCOUNT = 0.5

_SUFFIX_BYTES = 3
_LOOKUP_BYTES = 4 * CHUNK_BYTES
_CHUNKS_PER_COUNT = 8


@dataclass(frozen=True)
class ModelConfig:
    """Model size settings. Counts for up to ``resident_words`` words are sent to every task; the rest are joined."""

    classes: int = 64
    word_units: int = 6000
    ending_units: int = 1000
    passes: int = 3
    resident_words: int = 250_000


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts, by descending count. The first ``word_units`` get their own units."""

    words: pa.Array
    counts: np.ndarray
    word_units: int
    ending_units: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the unit and count of each word. Words missing from the lexicon have a count of 0."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = from_binary(words)
        suffixes = np.zeros(len(words), np.uint64)
        for offset_from_end in range(1, _SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8
                | data[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
            )
        suffix_units = self.word_units + (mix64(suffixes) % self.ending_units).astype(
            np.int64
        )
        return (
            1 + np.where(indices < self.word_units, indices, suffix_units),
            np.append(self.counts, 0)[indices],
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``rare_words`` holds ``word, count`` for all words missing from the lexicon.

    ``tokens`` and ``distinct_tokens`` describe the training data, including the end token, whose count is ``texts``.
    """

    lexicon: Lexicon
    rare_words: DataFrame
    class_of: np.ndarray
    class_bigrams: np.ndarray
    words_per_class: np.ndarray
    tokens: int
    distinct_tokens: int
    texts: int

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), with Witten-Bell smoothing towards the class unigram distribution."""
        unigram_probs = (self.class_bigrams.sum(axis=0) + 1) / (
            self.tokens + len(self.class_bigrams)
        )
        n_successors = np.count_nonzero(self.class_bigrams, axis=1)[:, None] + 1
        return (self.class_bigrams + n_successors * unigram_probs) / (
            self.class_bigrams.sum(axis=1)[:, None] + n_successors
        )


def train(docs: DataFrame, config: ModelConfig = ModelConfig()) -> ClassModel:
    """Train on the full text of every document. On empty input, classes are equally likely and all words unknown."""
    docs = with_unique_ids(select_texts(docs))
    vocabulary = materialize(_count_words(docs))
    # Safe to collect: N tokens produce at most sqrt(2N) distinct word counts.
    count_histogram = sorted(
        vocabulary.groupBy(col("count").alias("occurrences")).count().collect(),
        reverse=True,
    )
    ranks = accumulate(n_words for _, n_words in count_histogram)
    max_rare_count = next(
        (
            count
            for (count, _), rank in zip(count_histogram, ranks)
            if rank > config.resident_words
        ),
        0,
    )
    frequent_words = vocabulary.filter(col("count") > max_rare_count).toArrow()
    words, counts = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).columns
    lexicon = Lexicon(
        words.combine_chunks(),
        counts.to_numpy(),
        min(config.word_units, len(words)),
        config.ending_units,
    )

    n_units = 1 + lexicon.word_units + lexicon.ending_units
    with scratch_tables(docs.sparkSession) as materializer:
        unit_to_class, class_bigrams = cluster_units(
            _count_unit_bigrams(docs, lexicon),
            n_units,
            config.classes,
            config.passes,
            materializer,
        )
    n_texts = int(class_bigrams[BOUNDARY].sum())
    return ClassModel(
        lexicon=lexicon,
        rare_words=vocabulary.filter(col("count") <= max_rare_count),
        class_of=unit_to_class,
        class_bigrams=class_bigrams,
        words_per_class=_count_words_per_class(
            vocabulary, lexicon, unit_to_class, config.classes
        ),
        tokens=sum(count * n_words for count, n_words in count_histogram) + n_texts,
        distinct_tokens=sum(n_words for _, n_words in count_histogram) + (n_texts > 0),
        texts=n_texts,
    )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each document.

    ``score`` is the model's log10 probability of the whole text; an unknown word is about as likely as one seen once.
    ``base_score`` is the log10 probability under a unigram baseline with add-one smoothing. A null or empty text
    consists of the end token only. Ids are made unique by ``with_unique_ids``.
    """
    partial_scores = materialize(
        _score_with_lexicon(with_unique_ids(select_texts(docs)), model)
    )
    missing_words = lookup(
        partial_scores.select("doc_id", inline("absent")), model.rare_words, ["word"]
    )
    oov_pseudocount = lit(
        ((DISCOUNT * model.words_per_class + 1) / (model.words_per_class + 1)).tolist()
    )[col("class")]
    missing_word_scores = missing_words.select(
        "doc_id",
        lit(1).alias("n_tokens"),
        isnotnull("count").cast("long").alias("n_known"),
        log10(zeroifnull("count") + 1).alias("base_score"),
        log10(coalesce(col("count") - DISCOUNT, oov_pseudocount)).alias("score"),
    )
    score_terms = partial_scores.drop("absent").unionByName(missing_word_scores)
    totals = score_terms.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in missing_word_scores.columns[1:])
    )
    base_score = col("base_score") - col("n_tokens") * log10(
        lit(model.tokens + model.distinct_tokens + 1)
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return totals.withColumns({"base_score": base_score, "perplexity": perplexity})


def _count_words(docs: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        words = split_words(chunk["text"], LOWER_CASE)
        return pa.table({"word": words.vocabulary, "count": np.bincount(words.ids)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in batched(
            map(count_chunk, split_batches(batches, _LOOKUP_BYTES)), _CHUNKS_PER_COUNT
        ):
            yield from pa.concat_tables(tables).group_by("word", False).aggregate(
                [("count", "sum")]
            ).to_batches()

    partial_counts = map_text_batches(
        docs, count_partition, "word binary, count_sum long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count_sum").alias("count"))


def _token_transitions(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous and current label of each token, including end tokens, given each word's unit or class."""
    return np.insert(labels, words.bounds[:-1], BOUNDARY), np.insert(
        labels, words.bounds[1:], BOUNDARY
    )


def _count_unit_bigrams(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    def encode_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        words = split_words(chunk["text"], LOWER_CASE)
        left, right = _token_transitions(
            words, lexicon.look_up(words.vocabulary)[0][words.ids]
        )
        return left << 32 | right

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bigram_chunks in batched(
            map(encode_bigrams, split_batches(batches, _LOOKUP_BYTES)),
            _CHUNKS_PER_COUNT,
        ):
            bigrams, counts = np.unique(
                np.concatenate(bigram_chunks), return_counts=True
            )
            yield pa.record_batch({"pair": bigrams, "count": counts})

    counts = (
        map_text_batches(docs, count_partition, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    return counts.selectExpr(
        "int(pair >> 32) AS left", f"int(pair & {2**32 - 1}) AS right", "count"
    )


def _count_words_per_class(
    vocabulary: DataFrame, lexicon: Lexicon, unit_to_class: np.ndarray, n_classes: int
) -> np.ndarray:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"class": unit_to_class[lexicon.look_up(batch["word"])[0]]}
            )

    counts = dict(
        vocabulary.select("word")
        .mapInArrow(classify, "class long")
        .groupBy("class")
        .count()
        .collect()
    )
    return np.array([counts.get(class_id, 0) for class_id in range(n_classes)])


def _score_with_lexicon(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute each text's partial scores from the lexicon, and list the words missing from it in ``absent``."""
    lexicon = model.lexicon
    unit_to_class = model.class_of
    n_texts = model.texts
    class_totals = model.class_bigrams.sum(axis=0) + 1
    class_totals[BOUNDARY] = 1
    # Include the denominator of P(word | class) in the score of each transition into that class.
    transition_scores = np.log10(model.transitions() / class_totals)

    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _LOOKUP_BYTES):
            words = split_words(chunk["text"], LOWER_CASE)
            units, counts = lexicon.look_up(words.vocabulary)
            classes = unit_to_class[units][words.ids]
            is_missing = (counts == 0)[words.ids]
            transition_totals = np.add.reduceat(
                transition_scores[_token_transitions(words, classes)],
                lengths_to_offsets(words.counts() + 1)[:-1],
            )
            emission_scores = np.log10(np.where(counts > 0, counts - DISCOUNT, 1))
            missing_word_arrays = [
                words.vocabulary.take(words.ids[is_missing]),
                classes[is_missing],
            ]
            n_in_lexicon = words.per_text(~is_missing)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": n_in_lexicon + 1,
                    "n_known": n_in_lexicon + (n_texts > 0),
                    "base_score": words.per_text(np.log10(counts + 1)[words.ids])
                    + np.log10(n_texts + 1),
                    "score": transition_totals
                    + words.per_text(emission_scores[words.ids]),
                    "absent": to_list_array(
                        pa.StructArray.from_arrays(
                            missing_word_arrays, ["word", "class"]
                        ),
                        lengths_to_offsets(words.counts() - n_in_lexicon),
                    ),
                }
            )

    return map_text_batches(
        docs,
        score_chunks,
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "absent array<struct<word: binary, class: long>>",
    )
