from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    lower_words,
    read_sample_texts,
    table,
)
from tillflow.llm import class_lm, queries
from tillflow.llm.exchange import reassign_unit

# Synthetic grammar: each sentence has one word from each part of speech, in this order.
PARTS_OF_SPEECH = [[f"{stem}{i}" for i in range(8)] for stem in ("the", "cat", "eats")]
MODEL_CONFIG = class_lm.ModelConfig(
    classes=6, word_units=24, ending_units=4, passes=3, resident_words=26
)


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(count) for words in PARTS_OF_SPEECH
    )


TRAINING_TEXTS = [
    *(generate_sentences(seed, 10) for seed in range(60)),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark) -> class_lm.ClassModel:
    return class_lm.train(make_documents(spark, TRAINING_TEXTS), MODEL_CONFIG)


def test_reassign_unit_selects_maximum_likelihood_class():
    bigrams = np.random.default_rng(0).poisson(1.5, (12, 12)).astype(float)
    unit_classes = np.append(0, 1 + np.arange(11) % 3)

    def count_class_bigrams(unit: int, target: int) -> np.ndarray:
        membership = np.eye(4)[np.where(np.arange(12) == unit, target, unit_classes)]
        return membership.T @ bigrams @ membership

    def compute_log_likelihood(counts: np.ndarray) -> float:
        cells, row_sums, column_sums = (
            values[values > 0]
            for values in (counts, counts.sum(axis=1), counts.sum(axis=0))
        )
        return (
            cells @ np.log(cells)
            - row_sums @ np.log(row_sums)
            - column_sums @ np.log(column_sums)
        )

    for unit in range(1, 12):
        counts, other_units_mask = (
            count_class_bigrams(unit, unit_classes[unit]),
            np.arange(12) != unit,
        )
        successor_counts, predecessor_counts = (
            np.bincount(unit_classes, weights * other_units_mask)
            for weights in (bigrams[unit], bigrams[:, unit])
        )
        best_class = reassign_unit(
            counts,
            unit_classes[unit],
            successor_counts,
            predecessor_counts,
            bigrams[unit, unit],
        )
        assert best_class == max(
            (1, 2, 3),
            key=lambda target: compute_log_likelihood(
                count_class_bigrams(unit, target)
            ),
        )
        assert (counts == count_class_bigrams(unit, best_class)).all()


def test_no_class_mixes_parts_of_speech(model):
    units = [
        model.lexicon.look_up(pa.array(words, pa.binary()))[0]
        for words in PARTS_OF_SPEECH
    ]
    classes = [set(model.class_of[unit_ids]) for unit_ids in units]
    assert len(set.union(*classes)) == sum(map(len, classes))


def test_scores_are_products_of_transitions_and_emissions(spark, model):
    def get_word_class(word: str) -> int:
        return model.class_of[model.lexicon.look_up(pa.array([word.encode()]))[0][0]]

    counts = Counter(word for text in TRAINING_TEXTS for word in lower_words(text))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentences(99, 5) + " unheard of",
        generate_sentences(100, 5000),
    ]
    classes = {
        word: get_word_class(word)
        for word in {*counts, *(word for text in texts for word in lower_words(text))}
    }
    class_token_counts = Counter(map(classes.get, counts.elements()))
    class_vocab_sizes = Counter(map(classes.get, counts))
    transitions = model.transitions()
    assert np.allclose(transitions.sum(axis=1), 1) and model.rare_words.count() > 0

    def compute_emission_prob(word: str) -> float:
        vocab_size = class_vocab_sizes[classes[word]]
        smoothed_count = (
            counts[word] - class_lm.DISCOUNT
            if word in counts
            else (class_lm.DISCOUNT * vocab_size + 1) / (vocab_size + 1)
        )
        return smoothed_count / (class_token_counts[classes[word]] + 1)

    for row, text in zip(
        collect_sorted_by_id(class_lm.score(make_documents(spark, texts), model)),
        texts,
        strict=True,
    ):
        words = lower_words(text)
        class_sequence = [0, *map(classes.get, words), 0]
        expected = np.log10(
            transitions[class_sequence[:-1], class_sequence[1:]]
        ).sum() + sum(math.log10(compute_emission_prob(word)) for word in words)
        assert row.score == pytest.approx(expected)
        assert (row.n_tokens, row.n_known) == (
            len(words) + 1,
            sum(word in counts for word in words) + 1,
        )


def test_reversed_word_order_increases_perplexity(spark, model):
    text = generate_sentences(99, 30)
    original_row, reversed_row = collect_sorted_by_id(
        class_lm.score(
            make_documents(spark, [text, " ".join(reversed(text.split()))]), model
        )
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.perplexity < 10 and reversed_row.perplexity > 100


def test_query_returns_exact_counts_and_outperforms_unigram_baseline(spark, medium_dir):
    tokenized_docs = [
        [*lower_words(text), None] for text in read_sample_texts(medium_dir)
    ]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in range(len(tokenized_docs))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    actual = collect_sorted_by_id(queries.language_model_scores(spark, medium_dir))
    total = counts.total()
    for row, tokens, is_held_out in zip(actual, tokenized_docs, held_out, strict=True):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        unigram_probs = (
            (counts[token] + 1) / (total + len(counts) + 1) for token in tokens
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, unigram_probs)))
    assert sum(
        row.score > row.base_score for row in actual if row.held_out
    ) > 0.95 * sum(held_out)


def test_surrogate_ids_do_not_leak_held_out_documents_into_training(spark, tmp_path):
    rows = [(None if i % 2 else 0, f"word{i}") for i in range(60)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows)
    assert {(row.held_out, row.n_known) for row in actual} == {(True, 1), (False, 2)}


def test_gibberish_has_higher_perplexity_than_held_out_prose(spark, medium_dir):
    texts = read_sample_texts(medium_dir)
    rng = random.Random(0)
    gibberish = " ".join("".join(rng.choices("qwzxkvj", k=8)) for _ in range(200))
    trained_model = class_lm.train(make_documents(spark, texts[20:]))
    *prose_rows, gibberish_row = collect_sorted_by_id(
        class_lm.score(make_documents(spark, [*texts[:20], gibberish]), trained_model)
    )
    assert gibberish_row.perplexity > 5 * np.median(
        [row.perplexity for row in prose_rows]
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark, model):
    empty_model = class_lm.train(table(spark, []), MODEL_CONFIG)
    actual = collect_sorted_by_id(
        class_lm.score(
            table(spark, [(1, "a b"), (1, "a b"), (None, None)]), empty_model
        )
    )
    assert [(row.n_tokens, row.n_known, round(row.perplexity)) for row in actual] == [
        (3, 0, 6),
        (1, 0, 6),
    ]
    assert class_lm.score(table(spark, []), model).count() == 0
