from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
    table,
)
from tillflow.llm import queries
from tillflow.llm.exact_dedup import (
    DOCUMENT_COLUMNS,
    VERDICTS,
    dedup_job,
    drop_duplicates,
    read_duplicate_groups,
)
from tillflow.sources.tables import ParquetTable


def reference_exact_dedup(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_exact_dedup_query_matches_reference_on_sample_data(spark, medium_dir):
    assert collect_sorted_by_id(
        queries.exact_duplicate_groups(spark, medium_dir)
    ) == reference_exact_dedup(read_sample_texts(medium_dir))


def test_recovers_state_after_restarts_and_handles_hash_collisions(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a b",
        "a \t\r\nb",
        " a b",
        generate_text(0, 200_000),
        generate_text(0, 200_000).replace("\n", "  "),
    ]
    texts += [f"text {i % 400}" for i in range(900)]
    rows = list(enumerate(texts))
    source = ParquetTable(f"{tmp_path}/in put", DOCUMENT_COLUMNS)

    def append_and_build_job(new_rows: list[tuple]):
        table(spark, new_rows).coalesce(2).write.mode("append").parquet(source.path)
        return dedup_job(spark, source, f"{tmp_path}/job", digest_bytes=1)

    initial_first_ids = {
        row.doc_id: row.first_id
        for row in read_duplicate_groups(
            append_and_build_job(rows[500:]).run()
        ).collect()
    }
    job = append_and_build_job(rows[:500])

    def fail_after_step(batch, commit) -> None:
        job.flows[1].step(batch, commit)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(
            job, flows=[job.flows[0], replace(job.flows[1], step=fail_after_step)]
        ).run()
    actual = collect_sorted_by_id(read_duplicate_groups(job.run()))
    assert [row[:5] for row in actual] == reference_exact_dedup(texts)
    assert {row.doc_id: row.first_id for row in actual[500:]} == initial_first_ids
    assert job.store.read(VERDICTS).filter("other_text IS NOT NULL").count() > 100


def test_fetches_first_text_of_large_duplicate_group_only_once(
    spark, tmp_path, monkeypatch
):
    texts = [*["same"] * 200, "other"]
    lookup_keys = []

    def capture_lookup_keys(df):
        if df.columns == ["file", "row"]:
            lookup_keys.extend(df.collect())
        return df

    monkeypatch.setattr(
        "tillflow.llm.exact_dedup.broadcast_if_small", capture_lookup_keys
    )
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_by_id(
        queries.exact_duplicate_groups(spark, str(tmp_path))
    ) == reference_exact_dedup(texts)
    assert len(lookup_keys) == len(set(lookup_keys)) == 200


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark, tmp_path):
    table(spark, [(2, "a"), (2, "a"), (None, "a"), (None, "b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = [
        row[:4]
        for row in queries.exact_duplicate_groups(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual, key=str) == [
        (2, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]


def test_drop_duplicates_preserves_columns_and_handles_empty_input(spark):
    docs = make_documents(spark, [None, "", "a  b", "a\nb", "A b"])
    assert collect_sorted_by_id(drop_duplicates(docs)) == [
        row for row in collect_sorted_by_id(docs) if row.doc_id in (0, 2, 4)
    ]
    assert drop_duplicates(table(spark, [])).count() == 0
