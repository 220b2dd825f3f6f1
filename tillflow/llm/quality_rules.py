"""Filter low-quality text with a cascade of rules, ordered to minimise evaluation cost.

Each rule is a SQL predicate, profiled on a sample to measure its run time and which texts it rejects. The rules then
become the branches of a single ``CASE`` expression, which short-circuits at the first rule that rejects a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, isnull, struct, when

from tillflow.llm.arrays import lengths_to_offsets, split_batches, from_binary
from tillflow.llm.corpus import hash_bucket, map_text_batches, select_texts
from tillflow.llm.words import flag_repeated_ngrams, repeated_lines, split_words
from tillflow.session import overridden

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Texts that are too short or too repetitive are rejected before any rule runs.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Rejection predicates over ``text`` and the metric columns. Most thresholds follow Rae et al., "Scaling Language
# Models: Methods, Analysis & Insights from Training Gopher", 2021. All rules are language-independent.
RULES = {
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": r"n_dup_lines > 0 AND 10 * n_dup_lines > 3 * regexp_count(text, r'\S[^\n]*')",
    "shouting": r"2 * regexp_count(text, r'\p{Lu}{2,}') > n_words",
    "words_without_letters": r"5 * regexp_count(text, r'(?<!\S)[^\s\p{L}]++(?!\S)') > n_words",
    "cut_off_lines": r"10 * regexp_count(text, r'(?m)(\.\.\.|…)$') > 3 * size(split(text, r'\n'))",
    "bullet_list": r"10 * regexp_count(text, r'(?m)^ *[-*•] ') > 9 * size(split(text, r'\n'))",
    "placeholder_text": "contains(text, 'orem ipsum dolor')",
}

SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's cost per text and its rejection rate among texts that passed all earlier rules."""

    rule: str
    nanoseconds: float
    rejected_share: float


def apply_rules(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return ``doc_id``, the metric columns and ``base_failed, kept, rejected_by`` for each row.

    A text is kept if it passes the base check and no rule rejects it; a predicate that evaluates to null does not reject.
    Null and empty texts fail the base check. Long texts are not truncated. Sampling affects only the rule order:
    it can change which of several failed rules ``rejected_by`` reports, but never ``kept``.
    """
    cascade = when(col("base_failed"), "base")
    for estimate in plan_cascade(docs, rules, sample_rows):
        cascade = cascade.when(expr(rules[estimate.rule]), estimate.rule)
    evaluated = compute_text_metrics(docs).withColumn("rejected_by", cascade)
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        isnull("rejected_by").alias("kept"),
        "rejected_by",
    )


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Return rule estimates in evaluation order, based on a sample of about ``sample_rows`` texts.

    Rules are chosen greedily by rejections per unit cost on the remaining texts, so a rule that is
    redundant with a cheaper one moves to the end.
    """
    remaining = _profile_rules(
        select_texts(docs).filter(
            hash_bucket(docs.count() // sample_rows + 1, "doc_id") == 0
        ),
        rules,
    )
    n_texts = max(1, sum(outcome.texts for outcome in remaining))
    costs = {
        rule: max(1, sum(outcome.spent[rule] for outcome in remaining)) / n_texts
        for rule in rules
    }
    plan = []
    while costs:
        rejection_counts = {
            rule: sum(outcome.texts for outcome in remaining if outcome.rejects[rule])
            for rule in costs
        }
        best_rule = max(
            costs, key=lambda rule: (rejection_counts[rule] / costs[rule], -costs[rule])
        )
        plan.append(
            RuleEstimate(
                best_rule,
                costs.pop(best_rule),
                rejection_counts[best_rule]
                / max(1, sum(outcome.texts for outcome in remaining)),
            )
        )
        remaining = [outcome for outcome in remaining if not outcome.rejects[best_rule]]
    return plan


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text``, the metric columns and ``base_failed``. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = split_words(chunk["text"])
            data, offsets = from_binary(words.vocabulary)
            symbol_counts = np.diff(
                lengths_to_offsets(np.isin(data, list(SYMBOLS)))[offsets]
            )
            char_counts = pc.utf8_length(words.vocabulary.view(pa.string())).to_numpy()
            line_starts, _ = repeated_lines(chunk["text"], words)
            metrics = (
                words.counts(),
                words.per_text(char_counts[words.ids]),
                words.per_text(symbol_counts[words.ids]),
                np.bincount(words.texts[line_starts], minlength=len(chunk)),
                words.per_text(flag_repeated_ngrams(words, REPEAT_WINDOW_WORDS)),
            )
            yield pa.record_batch(
                [*chunk.columns, *metrics], [*chunk.column_names, *METRIC_COLUMNS]
            )

    schema = "doc_id long, text string, " + ", ".join(
        f"{name} long" for name in METRIC_COLUMNS
    )
    return map_text_batches(
        select_texts(docs), compute_batch_metrics, schema
    ).withColumn("base_failed", expr(BASE_FAILURE_CONDITION))


def _profile_rules(sample: DataFrame, rules: Mapping[str, str]) -> list[Row]:
    """Run every rule on the sample and return ``rejects, texts, spent`` for each combination of rule outcomes."""
    if not rules:
        return []
    # Struct fields are evaluated in order, so the executor's clock is read immediately before and after the rule.
    clock_expr = "reflect('java.lang.System', 'nanoTime')::long"
    timed_exprs = [
        f"struct({clock_expr} AS before, ({rule}) IS TRUE AS rejects, {clock_expr} AS after)"
        for rule in rules.values()
    ]
    timings = (
        compute_text_metrics(sample)
        .filter("NOT base_failed")
        .select(array(*map(expr, timed_exprs)).alias("runs"))
    )
    runs_by_rule = {name: col("runs")[index] for index, name in enumerate(rules)}
    rejects = struct(
        *(run["rejects"].alias(name) for name, run in runs_by_rule.items())
    )
    elapsed_ns = struct(
        *(
            F.sum(run["after"] - run["before"]).alias(name)
            for name, run in runs_by_rule.items()
        )
    )
    # Disable subexpression elimination, which would evaluate expressions shared by rules before their timers start.
    with overridden(
        sample.sparkSession, {"spark.sql.subexpressionElimination.enabled": "false"}
    ):
        return (
            timings.groupBy(rejects.alias("rejects"))
            .agg(count("*").alias("texts"), elapsed_ns.alias("spent"))
            .collect()
        )
