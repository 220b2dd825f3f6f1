from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run_pipeline, run
from tests.llm.texts import (
    collect_sorted_by_id,
    apply_random_edits,
    generate_text,
    table,
)
from tillflow.llm.corpus import FIRST_SURROGATE_ID
from tillflow.session import materialize


def test_each_stage_removes_only_its_target_content(spark, medium_dir, tokenizer):
    clean_text = generate_text(1, 300)
    shared_passage = generate_text(2, 60)
    rows = [
        (0, clean_text),
        # Synthetic abusive text, using words that the sample labels mark as toxic.
        (
            1,
            f"{generate_text(3, 40)} you stupid worthless idiot {generate_text(4, 40)}",
        ),
        (2, clean_text.replace(" ", "  ")),
        (3, apply_random_edits(clean_text, 0, 3)),
        (4, f"{generate_text(5, 100)} ({shared_passage})"),
        (5, f"{generate_text(6, 100)} [{shared_passage}]"),
        (6, None),
        (0, clean_text),
        (None, generate_text(7, 80)),
    ]
    docs = table(spark, rows).withColumn("n_chars", length("text").cast("long"))
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_dir))
        assert docs.dtypes == expected_dtypes
        ids_by_stage.append(
            [min(row.doc_id, FIRST_SURROGATE_ID) for row in collect_sorted_by_id(docs)]
        )
    retained_ids = [4, 5, 6, FIRST_SURROGATE_ID]
    assert ids_by_stage == [
        [0, 2, 3, *retained_ids],
        [0, 3, *retained_ids],
        [0, *retained_ids],
        [0, *retained_ids],
    ]

    expected_texts = [
        clean_text,
        rows[4][1],
        f"{generate_text(6, 100)} []",
        None,
        generate_text(7, 80),
    ]
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(docs)] == [
        (text, text and len(text)) for text in expected_texts
    ]
    token_counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        for text in expected_texts
    ]
    assert [
        chunk.length
        for chunk in collect_sorted_by_id(STAGES[-1][1](spark, docs, medium_dir))
    ] == token_counts


def test_every_stage_handles_empty_input(spark, small_dir):
    assert [
        stage(spark, table(spark, []), small_dir).count() for _, stage in STAGES
    ] == [0] * len(STAGES)


def test_pipeline_packs_sample_data_into_sequences(spark, small_dir):
    packed_df = run(spark, small_dir)
    assert 120 < packed_df.select("doc_id").distinct().count() < 190
    assert (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("filled"))
        .filter("filled > 2048")
        .isEmpty()
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    def run_with_filters(*conditions: str) -> list[int]:
        stages = [
            lambda _, docs, __, condition=condition: docs.filter(condition)
            for condition in conditions
        ]
        monkeypatch.setattr(
            "corpus_pipeline.STAGES", list(zip(["first", "second"], stages))
        )
        return [
            row.doc_id
            for row in collect_sorted_by_id(
                run_pipeline(spark, small_dir, str(tmp_path))
            )
        ]

    failing_condition = "doc_id < 3 OR raise_error('stopped') IS NULL"
    with pytest.raises(PySparkException, match="stopped"):
        run_with_filters("doc_id BETWEEN 1 AND 5", failing_condition)
    assert run_with_filters(failing_condition, "doc_id > 2") == [3, 4, 5]
    with pytest.raises(ValueError, match="was begun with"):
        run_pipeline(spark, medium_dir, str(tmp_path))
