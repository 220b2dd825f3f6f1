from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    table,
)
from tillflow.llm import quality_classifier, queries
from tillflow.llm.attention import ForwardPass, init_weights

LABEL_SCHEMA = "doc_id long, label int"


def generate_text_with_junk(
    seed: int, num_passages: int, junk_index: int | None
) -> str:
    """Generate synthetic text, corrupting the passage at ``junk_index`` if one is given."""
    passages = [generate_text(1000 * seed + i, 64) for i in range(num_passages)]
    return " ".join(
        passage.replace(" ", "$$ ") if i == junk_index else passage
        for i, passage in enumerate(passages)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in init_weights(5, rng).items()
    }
    instances = rng.normal(size=(9, 5))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides: dict) -> float:
        scores = ForwardPass(weights | overrides, instances, bounds).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(weights, instances, bounds).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4), name


def test_attention_locates_junk_passage_from_document_labels(spark):
    texts = [
        generate_text_with_junk(seed, 3 + seed % 9, None if seed % 2 else seed % 3)
        for seed in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(200)], LABEL_SCHEMA
    )
    weights = quality_classifier.train(
        make_documents(spark, texts), labels_df, documents=150, passages=900
    )
    held_out_texts = [
        generate_text_with_junk(500, 20, None),
        generate_text_with_junk(501, 20, 19),
        generate_text(0, 300_000),
        *EDGE_CASE_TEXTS,
    ]
    clean_row, junk_row, *other_rows = collect_sorted_by_id(
        quality_classifier.score(make_documents(spark, held_out_texts), weights)
    )
    assert (
        clean_row.score > 0.9
        and junk_row.score < 0.1
        and np.argmax(junk_row.attention) == 19
    )
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1)
        for row in other_rows
    )


def test_oversized_first_document_does_not_empty_training_sample(spark):
    texts = [
        generate_text_with_junk(seed, 2, None if seed % 2 else 0) for seed in range(40)
    ]
    texts[spark.range(40).orderBy(xxhash64("id")).first().id] = generate_text(
        0, 64 * 200
    )
    labels_df = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(40)], LABEL_SCHEMA
    )
    weights = quality_classifier.train(
        make_documents(spark, texts), labels_df, passages=100
    )
    held_out_df = make_documents(
        spark, [generate_text_with_junk(50, 2, None), generate_text_with_junk(51, 2, 0)]
    )
    clean_row, junk_row = collect_sorted_by_id(
        quality_classifier.score(held_out_df, weights)
    )
    assert clean_row.score > 0.9 and junk_row.score < 0.1


def test_quality_scores_query_is_accurate_on_held_out_samples(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    labeled_rows = scored_df.join(
        queries.read_labels(spark, medium_dir, "quality"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in labeled_rows if row.label == label]
            )
            > 0.9
        )


def test_handles_duplicate_and_null_ids_missing_labels_and_empty_input(spark):
    docs_df = table(spark, [(1, "a"), (1, "a"), (None, None)])
    weights = quality_classifier.train(
        docs_df, spark.createDataFrame([(1, None)], LABEL_SCHEMA)
    )
    assert [
        row[:2]
        for row in collect_sorted_by_id(quality_classifier.score(docs_df, weights))
    ] == [(1, 0.5), (1, 0.5), (None, 0.5)]
    assert quality_classifier.score(table(spark, []), weights).count() == 0
