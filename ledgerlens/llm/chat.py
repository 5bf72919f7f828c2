r"""Formatting of conversations as training text, and reading that text back.

A conversation becomes one string.  Consecutive turns of one role share a block::

    <|turn|>user<|text|>first turn<|next|>second turn<|end|>
    <|turn|>assistant<|text|>answer<|end|>

Inside roles and texts every ``<|`` gets a backslash between its two characters,
and every ``<\|``, ``<\\|`` and so on one more, so control strings never occur
in them and taking one backslash away restores the original.  The loss mask is a
list of spans that cover the text of assistant turns and nothing else.  All of it
is built-in Spark expressions over the sorted turns of each conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
_TURN, _TEXT, _NEXT, _END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Text in which no control string occurs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by ``turn``, nulls first; turns of equal number by role and text;
    repeated rows stay.  Null roles and texts count as empty.  ``loss_spans``
    holds ``start`` and ``length``, in characters, of every text by
    ``trained_role``.  An empty table gives an empty result; other columns are
    not read.  A conversation is one string, so it must fit into one task.
    """
    # A block starts wherever the role differs from the turn before.
    opens = "t.role <> coalesce(get(_turns, i - 1).role, concat(t.role, 'x'))"
    closes = "t.role <> coalesce(get(_turns, i + 1).role, concat(t.role, 'x'))"
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ))).alias("_turns")
    )
    trained = F.lit(trained_role)
    pieces = ordered.select(
        "conv_id",
        F.transform("_turns", lambda t, i: F.struct(
            t["role"].alias("role"), escape(t["text"]).alias("text"),
            (t["role"] == trained).alias("trained"),
        )).alias("_escaped"),
        F.expr(f"transform(_turns, (t, i) -> struct({opens} AS opens, {closes} AS closes))").alias("_edges"),
    ).select(
        "conv_id",
        F.zip_with("_escaped", "_edges", lambda t, edge: F.struct(
            F.when(edge["opens"], F.concat(F.lit(_TURN), escape(t["role"]), F.lit(_TEXT))).otherwise(F.lit(_NEXT)).alias("before"),
            t["text"].alias("text"),
            F.when(edge["closes"], F.lit(_END)).otherwise(F.lit("")).alias("after"),
            t["trained"].alias("trained"),
        )).alias("_pieces"),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start: int, length: int>>)").alias("spans"))

    def add_span(state: Column, piece: Column) -> Column:
        at = state["at"] + F.char_length(piece["before"])
        length = F.char_length(piece["text"])
        span = F.struct(at.alias("start"), length.alias("length"))
        return F.struct(
            (at + length + F.char_length(piece["after"])).alias("at"),
            F.when(piece["trained"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("_pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("_pieces", start, add_span, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = unescape(F.substring_index(block, _TEXT, 1))
        body = F.substring(block, F.lit(1), F.char_length(block) - len(_END))
        texts = F.split(F.substring_index(body, _TEXT, -1), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns_of))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between its parts."""
    parts = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(parts, "")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format every conversation and summarize what can be read back from the result.

    Returns ``conv_id``; ``n_turns``; ``turns_sha256`` over role, line feed,
    text, line feed of every turn; ``loss_chars`` and ``loss_sha256`` of the
    text under the loss mask; and ``formatted_chars``.
    """
    formatted = format_conversations(turns)
    read = formatted.select(
        "conv_id", F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("_turns"),
        read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("_trained"),
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("_trained").cast("bigint").alias("loss_chars"), F.sha2("_trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
