"""Convert conversations into training examples, one per assistant reply, using only built-in Spark functions.

A turn is formatted as ``### <role>: <text></turn>`` plus a newline. Control strings in the role and text are escaped,
so message content cannot open or close a turn, and :func:`parse` recovers the input exactly.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    instr,
    isnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"

# (control string, escape sequence) pairs. Backslashes are escaped first, so every remaining one starts an escape.
_TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\s"), ("</turn>", "\\e"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, (":", "\\c"))


def build_training_examples(conversations: DataFrame) -> DataFrame:
    """Build ``conv_id, n_turns, is_whole, text, loss_start, loss_length`` from ``conv_id, turn, role, text`` rows.

    An example contains the first ``n_turns`` turns of a conversation and ends with a reply. The loss mask covers only
    that reply's text: ``loss_length`` code points from zero-based offset ``loss_start``. A conversation that does not
    end with a reply gets an extra example with no mask (both null), so every conversation has an ``is_whole`` example.

    Null texts and roles are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    Nothing is truncated: the last example contains the whole conversation, which must fit in one row.
    """
    turn_struct = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    grouped = conversations.groupBy("conv_id").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    reply_positions = transform(
        "turns", lambda turn, index: when(turn.role == TRAINED_ROLE, index + 1)
    )
    formatted = grouped.select(
        "conv_id",
        transform("turns", _format_turn).alias("written"),
        array_compact(reply_positions).alias("replies"),
    )
    prefixes = formatted.withColumn(
        "n_turns", explode(array_union("replies", array(size("written"))))
    )
    template_length = len(TURN_START + TRAINED_ROLE + ROLE_END + TURN_END)
    reply_length = length(element_at("written", col("n_turns"))) - template_length
    examples = prefixes.select(
        "conv_id",
        col("n_turns").cast("long"),
        (col("n_turns") == size("written")).alias("is_whole"),
        array_join(F.slice("written", 1, "n_turns"), "").alias("text"),
        when(array_contains("replies", col("n_turns")), reply_length).alias(
            "loss_length"
        ),
    )
    loss_start = length("text") - len(TURN_END) - col("loss_length")
    return examples.select(
        "conv_id",
        "n_turns",
        "is_whole",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
    )


def parse(text: Column) -> Column:
    """Parse an example's text into an array of ``role, text`` structs, one per turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        role_length = instr(formatted_turn, ROLE_END) - len(TURN_START) - 1
        role = substring(formatted_turn, len(TURN_START) + 1, role_length)
        content = substr(formatted_turn, role_length + len(TURN_START + ROLE_END) + 1)
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(content, _TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def parse_training_examples(examples: DataFrame) -> DataFrame:
    """Parse examples back into one ``conv_id, turns, trained_text, formatted_chars`` row per conversation.

    ``trained_text`` is the text covered by the loss masks, unescaped and concatenated in turn order.
    """
    loss_text = substring("text", col("loss_start") + 1, col("loss_length"))
    reply = struct("n_turns", _unescape(loss_text, _TEXT_ESCAPES).alias("text"))
    return examples.groupBy("conv_id").agg(
        flatten(collect_list(when(col("is_whole"), parse(col("text"))))).alias("turns"),
        array_join(sort_array(collect_list(reply))["text"], "").alias("trained_text"),
        F.sum(length("text")).alias("formatted_chars"),
    )


def _format_turn(turn: Column) -> Column:
    role = _replace_all(turn.role, _ROLE_ESCAPES)
    text = _replace_all(turn.text, _TEXT_ESCAPES)
    return concat(lit(TURN_START), role, lit(ROLE_END), text, lit(TURN_END))


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _replace_all(
        text, [(escape, control) for control, escape in reversed(escapes)]
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )
