from __future__ import annotations

from hashlib import sha256
from itertools import groupby, product

from pyspark.sql.functions import lit

from tests.llm.texts import collect_sorted_by_id
from tillflow.llm import chat, queries

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
# All turns in this file are synthetic. These fragments test escaping of the chat template's delimiters.
EDGE_CASE_FRAGMENTS = [
    "\\",
    "\\b",
    "\\s",
    "e",
    "#",
    "### assistant: ",
    "</turn>",
    "</turn",
    "\n",
    ": ",
    "😀",
]


def expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [("user", "Hi"), ("assistant", "Hé"), ("assistant", "###"), ("user", "Bye")]
    turns_df = spark.createDataFrame(
        [(1, index, *turn) for index, turn in enumerate(turns)], CONVERSATION_SCHEMA
    )
    first, second, full_conversation = sorted(
        chat.build_training_examples(turns_df).collect()
    )
    assert first == (
        1,
        2,
        False,
        "### user: Hi</turn>\n### assistant: Hé</turn>\n",
        35,
        2,
    )
    assert second.text == first.text + "### assistant: \\s</turn>\n"
    assert second.text[second.loss_start :][: second.loss_length] == "\\s"
    assert full_conversation == (
        1,
        4,
        True,
        second.text + "### user: Bye</turn>\n",
        None,
        None,
    )


def test_round_trip_preserves_control_strings(spark):
    texts = ["".join(fragments) for fragments in product(EDGE_CASE_FRAGMENTS, repeat=3)]
    conversations = [[(text, text), ("assistant", text)] for text in texts]
    conversations.append(
        [(("user", "assistant")[turn % 2], f"turn {turn} " * 40) for turn in range(300)]
    )
    rows = [
        (conv_id, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn in zip(range(300), *zip(*turns))
    ]
    actual = collect_sorted_by_id(
        queries.chat_digests(spark.createDataFrame(rows, CONVERSATION_SCHEMA))
    )
    assert [row[:5] for row in actual] == [
        expected_digests(*id_and_turns) for id_and_turns in enumerate(conversations)
    ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, "x"),
    ]
    rows.append((None, 0, "user", None))
    turns_df = spark.createDataFrame(
        rows + [(1, 2, "assistant", None), (1, 3, "assistant", "ok")] * 2,
        CONVERSATION_SCHEMA,
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(["turns", "n_turns", "written", "replies"], lit(0))
    )
    ordered_turns = [
        ("user", "a"),
        ("user", "b"),
        ("", "x"),
        *[("assistant", "")] * 2,
        *[("assistant", "ok")] * 2,
    ]
    expected = [
        expected_digests(1, [*ordered_turns, ("user", "last")]),
        expected_digests(None, [("user", "")]),
    ]
    assert [
        row[:5] for row in collect_sorted_by_id(queries.chat_digests(turns_df))
    ] == expected
    assert queries.chat_digests(turns_df.limit(0)).count() == 0


def test_sample_digests_match_reference_with_one_shuffle_and_no_python_udfs(
    spark, small_dir
):
    turns_df = queries.read_table(spark, small_dir, "conversations")
    result_df = queries.chat_digests(turns_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    grouped = groupby(sorted(turns_df.collect()), lambda row: row.conv_id)
    assert [row[:5] for row in collect_sorted_by_id(result_df)] == [
        expected_digests(conv_id, [row[2:] for row in rows])
        for conv_id, rows in grouped
    ]
