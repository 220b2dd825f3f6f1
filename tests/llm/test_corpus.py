from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import collect_sorted_by_id, make_documents, table, words
from tillflow.llm.corpus import FIRST_SURROGATE_ID, join_labels, with_unique_ids
from tillflow.llm.words import split_words


@given(st.lists(st.text("ab \n\x00é\x1c")))
def test_split_words_matches_reference_regex(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        word.decode() for word in tokenized.vocabulary.take(tokenized.ids).to_pylist()
    ]
    assert [
        actual[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == list(map(words, texts))


def test_with_unique_ids_preserves_texts_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
        (None, None),
        (3, None),
        (3, ""),
    ]
    docs = table(spark, rows)
    result_df = with_unique_ids(docs)
    actual = collect_sorted_by_id(result_df)
    assert result_df.columns == docs.columns
    assert sorted(row.text or "" for row in actual) == ["", "", "a", "b", "c", "d"]
    assert [row.doc_id for row in actual[:3]] == [1, 2, 3]
    assert len({row.doc_id for row in actual if row.doc_id >= FIRST_SURROGATE_ID}) == 3
    assert (
        collect_sorted_by_id(
            with_unique_ids(table(spark, reversed(rows)).repartition(3))
        )
        == actual
    )


def test_join_labels_handles_null_duplicate_conflicting_and_unmatched_labels(spark):
    label_rows = [(0, 1), (0, 0), (1, None), (2, 0), (2, 0), (9, 1), (None, 1)]
    docs = make_documents(spark, "abcd")
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    assert collect_sorted_by_id(join_labels(docs, labels_df, most=2)) == [
        (0, "a", 1),
        (2, "c", 0),
    ]
    assert join_labels(docs, labels_df, most=1).count() == 1
