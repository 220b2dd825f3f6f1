"""Validation rules, evaluated in a single pass over rows already enriched with their lookup values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillflow.functions import alias_columns

REASON_SEPARATOR = "; "


class Rule(NamedTuple):
    """A validation rule for one failure type. ``broken`` is never null; ``reason`` applies only where it is true."""

    invalidation_type: str
    broken: Column
    reason: Column


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def rule(
    invalidation_type: str,
    *checks: tuple[Column, str | Column],
    given: Column | None = None,
) -> Rule:
    """Build a rule that fails when ``given`` and any check's condition are true, listing all matching reasons."""
    is_violated = checks[0][0]
    for condition, _ in checks[1:]:
        is_violated = is_violated | condition
    reason = concat_ws(
        REASON_SEPARATOR, *(when(condition, message) for condition, message in checks)
    )
    return Rule(
        invalidation_type,
        holds(is_violated if given is None else given & is_violated),
        reason,
    )


def count_violations(rules: Sequence[Rule]) -> Column:
    """Count the rules that each row violates."""
    return sum((r.broken.cast("int") for r in rules), lit(0))


def findings(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with ``invalidation_type`` and ``reason`` added."""
    rule_results = [
        struct(
            *alias_columns(
                invalidation_type=lit(r.invalidation_type),
                reason=when(r.broken, r.reason),
            )
        )
        for r in rules
    ]
    return (
        rows.filter(count_violations(rules) > 0)
        .select("*", inline(array(*rule_results)))
        .filter("reason IS NOT NULL")
    )
