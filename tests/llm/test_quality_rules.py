from __future__ import annotations

from collections import Counter

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
    table,
    words,
)
from tillflow.llm import queries
from tillflow.llm.quality_rules import RULES, apply_rules, plan_cascade

CLEAN_TEXT = generate_text(0, 120)
# Synthetic low-quality texts, keyed by the rule each one violates.
JUNK_TEXT_BY_RULE = {
    "odd_word_length": " ".join(word * 4 for word in words(CLEAN_TEXT)),
    "many_symbols": CLEAN_TEXT.replace("a ", "a## "),
    "repeated_lines": CLEAN_TEXT.replace("\n", "\nshare\n"),
    "shouting": CLEAN_TEXT.upper(),
    "words_without_letters": CLEAN_TEXT + " " + " ".join(map(str, range(1000, 1060))),
    "cut_off_lines": CLEAN_TEXT.replace("\n", "...\n"),
    "bullet_list": "• " + CLEAN_TEXT.replace("\n", "\n• "),
    "placeholder_text": CLEAN_TEXT + " Lorem ipsum dolor sit amet",
}


def measures(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * repeated_word_count > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *JUNK_TEXT_BY_RULE.values(),
        "a b c",
        "a b c",
        generate_text(1, 49),
        generate_text(1, 50),
    ]
    texts.append(generate_text(2, 300_000, vocabulary=100))
    assert [
        row[1:7]
        for row in collect_sorted_by_id(apply_rules(make_documents(spark, texts)))
    ] == list(map(measures, texts))


def test_each_rule_rejects_matching_junk_and_keeps_clean_text(spark):
    results = collect_sorted_by_id(
        apply_rules(
            make_documents(spark, [CLEAN_TEXT, "short", *JUNK_TEXT_BY_RULE.values()])
        )
    )
    assert [row.rejected_by for row in results] == [None, "base", *RULES]
    assert [row.doc_id for row in results if row.kept] == [0]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    slow_predicate = "length(sha2(repeat(text, 2000), 512)) > 0"
    rules = {
        "idle": "false",
        "slow": f"{slow_predicate} AND n_words >= 60",
        "lesser": f"{slow_predicate} AND n_words >= 80",
    }
    docs_df = make_documents(
        spark, [generate_text(seed, 50 + seed) for seed in range(40)]
    )
    plan = plan_cascade(docs_df, rules | {"cheap": "n_words >= 70"})
    assert [step.rule for step in plan] == ["cheap", "slow", "idle", "lesser"]
    assert [step.rejected_share for step in plan] == [0.5, 0.5, 0, 0]


def test_rejection_short_circuits_later_rules(spark):
    docs_df = make_documents(spark, [generate_text(seed, 60) for seed in range(200)])
    raise_outside_sample_expr = (
        "pmod(xxhash64(doc_id), 3) != 0 AND raise_error('reached') IS NULL"
    )
    results_df = apply_rules(
        docs_df,
        {"never": raise_outside_sample_expr, "always": "n_words > 0"},
        sample_rows=100,
    )
    assert {row.rejected_by for row in results_df.collect()} == {"always"}


def test_rule_verdicts_query_matches_reference_metrics_and_labels(spark, medium_dir):
    results_df = queries.rule_verdicts(spark, medium_dir)
    assert [row[1:7] for row in collect_sorted_by_id(results_df)] == list(
        map(measures, read_sample_texts(medium_dir))
    )
    labels_df = queries.read_labels(spark, medium_dir, "quality")
    labeled_rows = (
        results_df.filter("NOT base_failed").join(labels_df, "doc_id").collect()
    )
    assert sum(row.kept == row.label for row in labeled_rows) > 0.98 * len(labeled_rows)


def test_handles_duplicate_and_null_ids_no_rules_and_empty_input(spark):
    docs_df = table(spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, None)])
    assert [
        (row.doc_id, row.kept) for row in collect_sorted_by_id(apply_rules(docs_df, {}))
    ] == [(1, True), (1, True), (None, False)]
    assert apply_rules(table(spark, [])).collect() == []
