"""Conversations as single training strings with a loss mask.

A conversation becomes a row of blocks, one for each run of turns of the same
role::

    <|role:user|>first text<|next|>second text<|end|>

Marks begin with ``<|`` and end with ``|>``.  Inside texts and roles a
backslash is doubled and the two signs of a mark are parted by one, so a text
can never end its turn or open another, and :func:`read_turns` gives back
exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.columns import text_or_empty

ROLE, ROLE_END, NEXT, END = "<|role:", "|>", "<|next|>", "<|end|>"
LEARNED_ROLE = "assistant"
PROGRESS = "struct<role:string,at:int,parts:array<string>,spans:array<struct<begin:int,end:int>>>"


def escaped(text: Column) -> Column:
    for plain, safe in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def add_turn(done: Column, turn: Column) -> Column:
    """The conversation so far with one more turn, in the open block if the role is the same."""
    opened = F.concat(F.lit(ROLE), turn["role"], F.lit(ROLE_END))
    mark = (
        F.when(done["role"].isNull(), opened)
        .when(done["role"] == turn["role"], F.lit(NEXT))
        .otherwise(F.concat(F.lit(END), opened))
    )
    begin = done["at"] + F.length(mark)
    end = begin + F.length(turn["text"])
    span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
    learned = F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], span)).otherwise(done["spans"])
    parts = F.concat(done["parts"], F.array(mark, turn["text"]))
    return F.struct(turn["role"].alias("role"), end.alias("at"), parts.alias("parts"), learned.alias("spans")).cast(PROGRESS)


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the code points ``begin`` to ``end`` (exclusive) of
    ``formatted`` that hold assistant texts, without any mark.  Turns are
    ordered by number, null first; rows with the same number by role and
    text, repeated rows included.  A null role or text counts as empty, rows
    with a null id are one conversation, and an empty table gives an empty
    one.  Other columns of ``turns`` are not read.
    """
    row = F.struct(
        F.col(turn).alias("turn"),
        escaped(text_or_empty(role)).alias("role"),
        escaped(text_or_empty(text)).alias("text"),
    )
    start = F.struct(
        F.lit(None).alias("role"), F.lit(0).alias("at"), F.array().alias("parts"), F.array().alias("spans")
    ).cast(PROGRESS)
    whole = (
        turns.select(F.col(conversation), row.alias("row"))
        .groupBy(conversation)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(conversation, F.aggregate("rows", start, add_turn).alias("whole"))
    )
    return whole.select(
        conversation,
        F.concat(F.array_join("whole.parts", ""), F.lit(END)).alias("formatted"),
        F.col("whole.spans").alias("loss_spans"),
    )


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted

    def of_block(block: Column) -> Column:
        role_end = F.instr(block, ROLE_END)
        role = unescaped(F.substring(block, F.lit(len(ROLE) + 1), role_end - len(ROLE) - 1))
        texts = F.split(F.substring(block, role_end + len(ROLE_END), F.length(block)), r"<\|next\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), of_block))


def learned_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask, as it was before formatting, with nothing between the texts."""
    texts = F.transform(
        spans, lambda s: unescaped(F.substring(F.col(formatted), s["begin"] + 1, s["end"] - s["begin"]))
    )
    return F.array_join(texts, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and describes what a reader of the formatted strings gets back.

    ``turns_sha256`` covers role, newline, text and newline of each turn;
    ``loss_sha256`` the text a model learns to write.
    """
    read = format_conversations(turns).select(
        "conv_id",
        read_turns("formatted").alias("turns"),
        learned_text("formatted", "loss_spans").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
