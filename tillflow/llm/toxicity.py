"""Detect toxic passages with a model trained only on document-level labels.

Each token is scored by the log-odds that a text containing it is toxic. Dirichlet priors smooth a word's estimate
towards its progressively shorter stems and finally the corpus base rate, so unseen forms of a known slur still count
(after Monroe, Colaresi and Quinn, "Fightin' Words", 2008). Every token also incurs a small penalty. Passages are the
maximal-scoring segments, calibrated for text length with extreme-value statistics, so a long text neither dilutes
one toxic paragraph nor accumulates chance matches. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    greatest,
    lit,
    log,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillflow.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    split_batches,
    offsets_to_row_indices,
    run_start_mask,
    to_list_array,
)
from tillflow.llm.corpus import join_labels, hash_bucket, map_text_batches, select_texts
from tillflow.llm.minhash import SimilarityConfig
from tillflow.llm.segments import ExtremeValueModel, find_maximal_segments
from tillflow.llm.words import WITHOUT_PUNCTUATION, TokenizedTexts, split_words
from tillflow.operators.joins import broadcast_if_small
from tillflow.session import Materializer, scratch_tables

STEM_BYTES = (4, 5, 6, 7)
# Pseudo-count of each Dirichlet prior. Counts are document frequencies: a word counts once per text.
PRIOR_STRENGTH = 4.0
# Terms with a lower odds ratio tend to indicate a topic or language rather than an insult.
MIN_ODDS_RATIO = 8
# Per-token penalty on a segment's score, so a passage ends after a paragraph or two of non-toxic words.
TOKEN_COST = 0.03
# Report a passage if a clean text of the same length is expected to have fewer than this many scoring as high.
SIGNIFICANCE_LEVEL = 0.05

TRAINING_DOCUMENTS = 100_000
LEXICON_TERMS = 100_000

_NUM_FOLDS = 5
_FOLD_LABEL_COLUMNS = [
    f"fold{fold}_label{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
]
_COUNT_CHUNK_BYTES = 4 * CHUNK_BYTES


@dataclass(frozen=True)
class Lexicon:
    """Counts (``term, toxic, clean``) of terms associated with toxicity, and the toxic share of all word counts.

    A term is a stem, or a whole word followed by a space. ``forms`` holds the same counts for words that start with
    these terms, to distinguish a harmless word from an insult with the same stem.
    """

    terms: pa.Table
    forms: pa.Table
    base_rate: float

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Return how much each word raises the log-odds that its text is toxic."""
        word_terms = pc.binary_join_element_wise(words, b"", b" ")
        stems = (pc.binary_slice(words, 0, length) for length in reversed(STEM_BYTES))
        level_counts = [
            _lookup_term_counts(self.terms, terms) for terms in (word_terms, *stems)
        ]
        level_counts.insert(
            0,
            _lookup_term_counts(self.forms, word_terms)
            * np.any(level_counts, axis=(0, 1)),
        )
        probs = np.array([[self.base_rate], [1 - self.base_rate]])
        # Count each observation only once, under the longest matching term.
        for counts in reversed(
            np.diff(np.maximum.accumulate(level_counts), axis=0, prepend=0)
        ):
            probs = (counts + PRIOR_STRENGTH * probs) / (
                counts.sum(axis=0) + PRIOR_STRENGTH
            )
        toxic, clean = probs
        return np.log(toxic / clean * (1 - self.base_rate) / self.base_rate)

    def segments(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, last word index and score of each text's maximal segments, in order."""
        scores = (self.log_odds(words.vocabulary) - TOKEN_COST)[words.ids]
        segments = []
        for text_index in np.unique(words.texts[scores > 0]):
            start, end = words.bounds[text_index : text_index + 2]
            totals = np.append(0, np.cumsum(scores[start:end]))
            positive_indices = np.flatnonzero(scores[start:end] > 0)
            segments += find_maximal_segments(
                zip(
                    (start + positive_indices).tolist(),
                    totals[positive_indices].tolist(),
                    totals[positive_indices + 1].tolist(),
                )
            )
        first_words, last_words, totals = np.array(segments).reshape(-1, 3).T
        return first_words.astype(np.int64), last_words.astype(np.int64), totals.copy()


def _lookup_term_counts(table: pa.Table, terms: pa.Array) -> np.ndarray:
    counts = table.select(["toxic", "clean"]).take(pc.index_in(terms, table["term"]))
    return np.array([column.fill_null(0).to_numpy() for column in counts.columns])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    calibration: ExtremeValueModel


def train(
    docs: DataFrame,
    labels: DataFrame,
    documents: int = TRAINING_DOCUMENTS,
    max_terms: int = LEXICON_TERMS,
) -> ToxicityModel:
    """Fit to ``labels`` (``doc_id, label``; 1 is toxic), using at most ``documents`` texts and ``max_terms`` terms.

    Calibration uses out-of-fold scores, so each text is scored as unseen data would be.
    With no toxic examples, the model finds no passages and scores every text close to 0.
    """
    with scratch_tables(docs.sparkSession) as persist:
        sample = _deduplicate_and_assign_folds(
            persist(join_labels(docs, labels, most=documents)), persist
        )
        word_counts = persist(_count_word_frequencies(sample))
        clean, toxic = word_counts.agg(
            *(
                zeroifnull(F.sum(_sum_label_counts(label, range(_NUM_FOLDS))))
                for label in (0, 1)
            )
        ).first()
        full_lexicon, *fold_lexicons = _build_lexicons(
            word_counts, (toxic + 1) / (clean + toxic + 2), max_terms, persist
        )
        scored = (
            _score_segments_out_of_fold(sample, fold_lexicons)
            .toArrow()
            .sort_by("doc_id")
        )
    if not toxic:
        return ToxicityModel(
            full_lexicon,
            ExtremeValueModel(
                density=1.0, decay=1.0, intercept=-np.log(len(scored) + 1000)
            ),
        )
    scores = scored["scores"].combine_chunks()
    lengths = scored["n_words"].to_numpy()
    text_indices = offsets_to_row_indices(
        lengths_to_offsets(scores.value_lengths().to_numpy())
    )
    calibration = ExtremeValueModel.fit(
        scores.flatten().to_numpy(), text_indices, lengths, scored["label"].to_numpy()
    )
    return ToxicityModel(full_lexicon, calibration)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, passages`` for each row: its toxicity probability and all significant passages.

    Each passage has ``start`` and exclusive ``end`` offsets in the UTF-8 text, its ``log_odds``, and the number of
    passages ``expected`` to score as high by chance. Texts are never truncated. Null and empty texts have no
    passages and get the same score as a text with no matches.
    """

    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = split_words(chunk["text"], WITHOUT_PUNCTUATION)
            first_words, last_words, scores = model.lexicon.segments(words)
            text_indices = words.texts[first_words]
            expected = np.exp(
                -model.calibration.surprises(scores, text_indices, words.counts())
            )
            bounds = [
                offsets - words.text_starts[text_indices]
                for offsets in (words.starts[first_words], words.ends[last_words])
            ]
            passages = pa.StructArray.from_arrays(
                [*bounds, scores, expected], ["start", "end", "log_odds", "expected"]
            )
            passage_counts = np.bincount(
                text_indices[expected < SIGNIFICANCE_LEVEL], minlength=len(chunk)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": model.calibration.probabilities(
                        scores, text_indices, words.counts()
                    ),
                    "passages": to_list_array(
                        passages.filter(expected < SIGNIFICANCE_LEVEL),
                        lengths_to_offsets(passage_counts),
                    ),
                }
            )

    passage_schema = (
        "struct<start: long, end: long, log_odds: double, expected: double>"
    )
    return map_text_batches(
        select_texts(docs),
        score_chunks,
        f"doc_id long, score double, passages array<{passage_schema}>",
    )


def _deduplicate_and_assign_folds(
    sample: DataFrame, persist: Materializer
) -> DataFrame:
    """Keep one text per label and minimum shingle hash, and assign a ``fold`` based on that hash.

    Near-duplicates usually share it. Counting them separately would make every rare word in a toxic text look toxic.
    """

    def compute_min_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            min_shingles = [
                shingles[:1].tobytes()
                for shingles in SimilarityConfig().shingle_sets(chunk["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "label": chunk["label"],
                    "family": min_shingles,
                }
            )

    grouped = map_text_batches(
        sample, compute_min_shingles, "doc_id long, label int, family binary"
    ).groupBy("family", "label")
    representatives = grouped.agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", hash_bucket(_NUM_FOLDS, "family").alias("fold")
    )
    return sample.join(broadcast_if_small(persist(representatives)), "doc_id")


def _count_word_frequencies(sample: DataFrame) -> DataFrame:
    """Return the document frequency of each ``word`` by fold and label."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
            words = split_words(chunk["text"], WITHOUT_PUNCTUATION)
            pairs = np.sort(words.ids.astype(np.int64) * len(chunk) + words.texts)
            word_ids, text_indices = np.divmod(pairs[run_start_mask(pairs)], len(chunk))
            column_indices = (2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy())[
                text_indices
            ]
            counts = np.zeros(
                (len(_FOLD_LABEL_COLUMNS), len(words.vocabulary)), np.int32
            )
            np.add.at(counts, (column_indices, word_ids), 1)
            yield pa.record_batch(
                [words.vocabulary, *counts], ["word", *_FOLD_LABEL_COLUMNS]
            )

    counts = map_text_batches(
        sample,
        count_words,
        "word binary, " + ", ".join(f"{column} int" for column in _FOLD_LABEL_COLUMNS),
    )
    return counts.groupBy("word").agg(
        *(F.sum(column).alias(column) for column in _FOLD_LABEL_COLUMNS)
    )


def _count_term_frequencies(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by ``term``, keeping terms with a toxic count greater than one."""
    by_term = word_counts.withColumn("term", explode(_expand_word_to_terms())).groupBy(
        "term"
    )
    return by_term.agg(
        *(F.sum(column).alias(column) for column in _FOLD_LABEL_COLUMNS)
    ).filter(_sum_label_counts(1, range(_NUM_FOLDS)) > 1)


def _expand_word_to_terms() -> Column:
    """Return an array of the whole-word term followed by the word's stems."""
    stems = (substring("word", 1, length) for length in STEM_BYTES)
    return array_distinct(array(concat("word", lit(b" ")), *stems))


def _sum_label_counts(label: int, folds: Iterable[int]) -> Column:
    return sum(col(_FOLD_LABEL_COLUMNS[2 * fold + label]) for fold in folds)


def _build_lexicons(
    word_counts: DataFrame, base_rate: float, max_terms: int, persist: Materializer
) -> list[Lexicon]:
    """Return the lexicon built from all folds, followed by one with each fold held out.

    To correct for multiple testing, a term's likelihood ratio over the base rate must exceed the number of terms tested.
    """
    term_counts = persist(_count_term_frequencies(word_counts))
    min_evidence = float(np.log(term_counts.count() + 1))
    views = [
        _compute_term_stats(
            [fold for fold in range(_NUM_FOLDS) if fold != held_out], base_rate
        )
        for held_out in (None, *range(_NUM_FOLDS))
    ]
    views = [view.alias(f"view{index}") for index, view in enumerate(views)]
    terms = term_counts.select(*views)
    best_stats = greatest(*terms.columns)
    top_terms = persist(
        terms.filter(best_stats["evidence"] > min_evidence)
        .orderBy(best_stats.desc())
        .limit(max_terms)
    )

    word_terms = word_counts.withColumn("term", explode(_expand_word_to_terms()))
    word_terms = word_terms.join(
        broadcast_if_small(top_terms.select("view0.term")), "term", "left_semi"
    )
    words_by_frequency = (
        word_terms.withColumn("term", _expand_word_to_terms()[0])
        .distinct()
        .orderBy(-sum(map(col, _FOLD_LABEL_COLUMNS)), "term")
    )
    forms = words_by_frequency.limit(max_terms).select(*views)
    return [
        Lexicon(
            terms.filter(pc.greater(terms["evidence"], min_evidence)), forms, base_rate
        )
        for terms, forms in zip(
            _collect_view_tables(top_terms), _collect_view_tables(forms)
        )
    ]


def _collect_view_tables(views: DataFrame) -> list[pa.Table]:
    return [
        pa.Table.from_struct_array(view.combine_chunks())
        for view in views.toArrow().columns
    ]


def _compute_term_stats(folds: list[int], base_rate: float) -> Column:
    """Return a struct of ``evidence`` (the log-likelihood ratio) and ``term, toxic, clean`` over the given folds."""
    clean = _sum_label_counts(0, folds)
    toxic = _sum_label_counts(1, folds)
    total = clean + toxic
    log_likelihood_ratio = toxic * log(toxic / total / base_rate) + zeroifnull(
        clean * log(clean / total / (1 - base_rate))
    )
    exceeds_min_odds = toxic * (1 - base_rate) > MIN_ODDS_RATIO * clean * base_rate
    in_multiple_folds = (
        greatest(*(_sum_label_counts(1, [fold]) for fold in folds)) < toxic
    )
    evidence = when(
        exceeds_min_odds & in_multiple_folds, log_likelihood_ratio
    ).otherwise(0.0)
    return struct(
        evidence.alias("evidence"), "term", toxic.alias("toxic"), clean.alias("clean")
    )


def _score_segments_out_of_fold(
    sample: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _COUNT_CHUNK_BYTES):
            for fold, lexicon in enumerate(lexicons):
                fold_rows = chunk.filter(pc.equal(chunk["fold"], fold))
                words = split_words(fold_rows["text"], WITHOUT_PUNCTUATION)
                first_words, _, scores = lexicon.segments(words)
                score_columns = {
                    "n_words": words.counts(),
                    "scores": to_list_array(
                        scores, np.searchsorted(first_words, words.bounds)
                    ),
                }
                yield pa.record_batch(
                    {
                        "doc_id": fold_rows["doc_id"],
                        "label": fold_rows["label"],
                        **score_columns,
                    }
                )

    return map_text_batches(
        sample,
        score_chunks,
        "doc_id long, label int, n_words long, scores array<double>",
    )
