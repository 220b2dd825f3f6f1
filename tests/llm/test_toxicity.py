from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    table,
)
from tillflow.llm import queries, toxicity
from tillflow.llm.segments import ExtremeValueModel, find_maximal_segments

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic stand-ins for toxic words.
INSULTS = ["zorkhead", "zorkface", "zorkbrain", "blighter", "gribble"]


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    spans = [
        (low, high) for low in range(start, end) for high in range(low + 1, end + 1)
    ]
    low, high = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[low:high])) <= 0:
        return []
    left = reference_maximal_segments(scores, start, low)
    right = reference_maximal_segments(scores, high, end)
    return [*left, (low, high - 1, total), *right]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    def sample_insults(seed: int) -> str:
        return " ".join(random.Random(seed).sample(INSULTS, 2)) if seed % 8 == 0 else ""

    texts = [
        f"{generate_text(seed, 60)} {sample_insults(seed)} {generate_text(-seed - 1000, 60)}"
        for seed in range(400)
    ]
    # Duplicates of one toxic document must not cause its benign words to be scored as toxic.
    texts += [f"{texts[0]} marmalade"] * 20
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 8 == 0 or seed >= 400)) for seed in range(420)], LABEL_SCHEMA
    )
    return toxicity.train(make_documents(spark, texts), labels_df)


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (position, *prefix_sums[position : position + 2])
        for position, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_extreme_value_model_is_calibrated_on_background_scores():
    rng = np.random.default_rng(0)
    lengths = rng.integers(100, 5000, 4000)
    sequence_ids = np.repeat(np.arange(4000), rng.poisson(0.01 * lengths))
    scores = rng.exponential(2, len(sequence_ids))
    background_model = ExtremeValueModel.fit(
        scores, sequence_ids, lengths, np.zeros(4000)
    )
    assert (background_model.density, background_model.decay) == pytest.approx(
        (0.01, 0.5), rel=0.03
    )
    assert (
        background_model.surprises(scores, sequence_ids, lengths) > -np.log(0.05)
    ).sum() == pytest.approx(0.05 * 4000, rel=0.2)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first_passage = "Zorkhead, you gribble"
    second_passage = "blighter of a ZORKNOSE"
    text = f"é {generate_text(1, 100_000)} {first_passage}! {generate_text(2, 100_000)} {second_passage}"
    _, row = collect_sorted_by_id(
        toxicity.score(make_documents(spark, ["before", text]).coalesce(1), model)
    )
    assert [
        text.encode()[passage.start : passage.end].decode() for passage in row.passages
    ] == [first_passage, second_passage]
    assert row.score > 0.9


def test_clean_and_edge_case_texts_are_not_flagged(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 200_000),
        generate_text(0, 60) + " marmalade",
    ]
    results = collect_sorted_by_id(toxicity.score(make_documents(spark, texts), model))
    assert len(results) == len(texts) and all(
        0 <= row.score < 0.1 and not row.passages for row in results
    )


def test_toxicity_scores_query_is_accurate_on_held_out_samples(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_rows = scored_df.join(
        queries.read_labels(spark, large_dir, "toxic"), "doc_id"
    ).collect()
    # 5% of the samples labeled toxic contain no toxic words.
    for label, min_recall in ((0, 0.99), (1, 0.95)):
        assert (
            np.mean(
                [row.predicted == label for row in labeled_rows if row.label == label]
            )
            >= min_recall
        )


def test_handles_duplicate_and_null_ids_missing_labels_and_empty_input(spark, model):
    docs_df = table(spark, [(1, "gribble"), (1, "gribble"), (None, None)])
    untrained_model = toxicity.train(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    results = collect_sorted_by_id(toxicity.score(docs_df, untrained_model))
    assert [(row.doc_id, round(row.score, 2)) for row in results] == [
        (1, 0),
        (1, 0),
        (None, 0),
    ]
    assert toxicity.score(table(spark, []), model).count() == 0
